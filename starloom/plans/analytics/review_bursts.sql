-- uses: dated_reviews
WITH days AS (
    SELECT gmap_id, written_at::DATE AS review_date, count(DISTINCT user_id) AS reviewer_count,
           avg(stars) AS avg_rating
    FROM dated_reviews
    WHERE gmap_id IS NOT NULL AND user_id IS NOT NULL AND written_at IS NOT NULL
    GROUP BY ALL
)
SELECT * FROM (
    SELECT gmap_id, review_date, reviewer_count, (
        SELECT coalesce(sum(reviewer_count), 0)::BIGINT
        FROM days
        WHERE gmap_id = today.gmap_id AND today.review_date - review_date BETWEEN 1 AND 28
    ) AS prior_count, avg_rating
    FROM days today
    WHERE reviewer_count >= 5
)
WHERE 28 * reviewer_count >= 5 * prior_count
