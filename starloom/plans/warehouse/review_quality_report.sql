WITH counts AS (
    SELECT 'review_records' AS table_name, count(*) AS total_rows, [
        ('not_null', 'gmap_id', count(*) - count(gmap_id)),
        ('not_null', 'user_id', count(*) - count(user_id)),
        ('not_null', 'review_time', count(*) - count(review_time)),
        ('not_null', 'rating', count(*) - count(rating)),
        ('range', 'rating', count(*) FILTER (rating < 1 OR rating > 5)),
        ('foreign_key', 'gmap_id', count(gmap_id) - count(known_id))
    ] AS checks
    FROM review_records
    LEFT JOIN (SELECT DISTINCT gmap_id AS known_id FROM business_records) ON gmap_id = known_id
    UNION ALL
    SELECT 'business_records', count(*), [
        ('not_null', 'gmap_id', count(*) - count(gmap_id)),
        ('not_null', 'name', count(*) - count(name)),
        ('unique', 'gmap_id', count(gmap_id) FILTER (copies > 1)),
        ('range', 'latitude', count(*) FILTER (abs(latitude) > 90)),
        ('range', 'longitude', count(*) FILTER (abs(longitude) > 180)),
        ('range', 'avg_rating', count(*) FILTER (avg_rating < 1 OR avg_rating > 5))
    ]
    FROM (SELECT *, count(*) OVER (PARTITION BY gmap_id) AS copies FROM business_records)
)
SELECT table_name, c[1] AS check_name, c[2] AS column_name, c[3] AS failed_rows, total_rows
FROM (SELECT *, unnest(checks) AS c FROM counts)
