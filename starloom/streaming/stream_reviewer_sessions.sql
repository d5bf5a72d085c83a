-- uses: dated_reviews
SELECT user_id, min(review_time) AS start_time, max(review_time) AS end_time,
       count(*) AS review_count, count(DISTINCT gmap_id) AS business_count
FROM (
    SELECT *, count(*) FILTER (silence > 1800000) OVER (PARTITION BY user_id ORDER BY review_time)
              AS session_no
    FROM (
        SELECT *, review_time - lag(review_time) OVER (PARTITION BY user_id ORDER BY review_time)
                  AS silence
        FROM dated_reviews
        WHERE user_id IS NOT NULL AND written_at IS NOT NULL
    )
)
GROUP BY user_id, session_no
