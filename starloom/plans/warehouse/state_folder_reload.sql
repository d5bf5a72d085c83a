-- uses: typed_reviews, delivered_reviews
WITH reloaded AS (
    SELECT state, true AS was_reloaded, user_id, gmap_id, rating
    FROM delivered_reviews
    WHERE state IN ('Alabama', 'Alaska', 'Arizona')
)
SELECT state, was_reloaded, count(*) AS review_count, count(DISTINCT user_id) AS reviewer_count,
       count(DISTINCT gmap_id) AS business_count, count(rating) AS rated_count
FROM (
    SELECT * FROM reloaded
    UNION ALL
    SELECT state, false, user_id, gmap_id, rating
    FROM typed_reviews ANTI JOIN reloaded USING (state)
)
GROUP BY ALL
