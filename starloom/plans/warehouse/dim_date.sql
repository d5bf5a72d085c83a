SELECT date_id, full_timestamp,
       full_timestamp::DATE AS review_date,
       weekofyear(full_timestamp)::INT AS week_of_year,
       year(full_timestamp)::INT AS year,
       month(full_timestamp)::INT AS month,
       day(full_timestamp)::INT AS day_of_month,
       dayname(full_timestamp) AS day_of_week_name,
       hour(full_timestamp)::INT AS hour
FROM (
    SELECT DISTINCT review_time AS date_id,
           CASE WHEN review_time BETWEEN -62135596800000 AND 253402300799999
                THEN make_timestamp((review_time - review_time % 1000) * 1000) END AS full_timestamp
    FROM review_records
)
