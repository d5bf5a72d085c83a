-- uses: current_businesses
SELECT state, label AS category,
       (row_number() OVER (PARTITION BY state, label ORDER BY mean DESC, rated_count DESC, gmap_id))
           ::INT AS place,
       gmap_id, name AS business_name, rated_count, mean AS avg_rating
FROM (SELECT *, unnest(list_distinct(category)) AS label FROM current_businesses)
JOIN (
    SELECT gmap_id, count(*) AS rated_count, avg(rating) AS mean
    FROM review_records
    WHERE rating BETWEEN 1 AND 5
    GROUP BY gmap_id
) USING (gmap_id)
WHERE rated_count >= 10 AND label IS NOT NULL
QUALIFY place <= 5
