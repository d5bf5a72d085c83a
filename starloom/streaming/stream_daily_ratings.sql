-- uses: dated_reviews
SELECT state, written_at::DATE AS review_date, count(*) AS review_count, avg(stars) AS avg_rating,
       count(*) FILTER (is_answered) AS answered_count,
       count(*) FILTER (loaded_at > written_at + INTERVAL 168 HOUR) AS late_count
FROM dated_reviews
WHERE written_at IS NOT NULL
GROUP BY ALL
