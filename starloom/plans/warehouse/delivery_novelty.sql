-- uses: delivered_reviews
WITH judged AS (
    SELECT file_name,
           CASE WHEN gmap_id IS NULL OR user_id IS NULL OR review_time IS NULL THEN 'unidentified'
                WHEN row_number() OVER (PARTITION BY file_name, gmap_id, user_id, review_time) > 1
                THEN 'repeated'
                WHEN EXISTS (FROM review_records s
                             WHERE s.gmap_id = d.gmap_id AND s.user_id = d.user_id
                               AND s.review_time = d.review_time) THEN 'stored'
                ELSE 'new' END AS kind
    FROM delivered_reviews d
)
SELECT file_name, count(*) AS review_rows,
       count(*) FILTER (kind = 'unidentified') AS unidentified_rows,
       count(*) FILTER (kind = 'repeated') AS repeated_rows,
       count(*) FILTER (kind = 'stored') AS stored_reviews,
       count(*) FILTER (kind = 'new') AS new_reviews
FROM judged
GROUP BY file_name
