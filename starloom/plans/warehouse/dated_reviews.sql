-- Review records with their time if it is within the years 1 to 9999, and their rating if 1 to 5.
SELECT *,
       CASE WHEN review_time BETWEEN -62135596800000 AND 253402300799999
            THEN make_timestamp(review_time * 1000) END AS written_at,
       CASE WHEN rating BETWEEN 1 AND 5 THEN rating END AS stars,
       coalesce(resp.text <> '', false) AS is_answered
FROM review_records
