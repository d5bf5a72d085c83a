-- uses: typed_reviews, delivered_reviews
WITH stored AS (
    SELECT DISTINCT ON (gmap_id, user_id, review_time) gmap_id, user_id, review_time,
           struct_pack(rating, text, has_response, has_picture) AS earlier
    FROM typed_reviews
    ORDER BY loaded_at DESC, rating DESC NULLS LAST, text DESC NULLS LAST, has_response DESC,
             has_picture DESC
), delivered AS (
    SELECT DISTINCT ON (gmap_id, user_id, review_time) gmap_id, user_id, review_time,
           struct_pack(rating, text, has_response, has_picture) AS later
    FROM delivered_reviews
    ORDER BY landed_at DESC, file_name DESC, line_no DESC
)
SELECT gmap_id, user_id, review_time, unnest(coalesce(later, earlier)),
       CASE WHEN earlier IS NULL THEN 'inserted'
            WHEN later IS NULL THEN 'kept'
            WHEN later IS NOT DISTINCT FROM earlier THEN 'unchanged'
            ELSE 'updated' END AS action
FROM stored FULL JOIN delivered USING (gmap_id, user_id, review_time)
WHERE gmap_id IS NOT NULL AND user_id IS NOT NULL AND review_time IS NOT NULL
