-- uses: dated_reviews
WITH cells AS (
    SELECT state, count(*) AS total, TIMESTAMP '2024-01-01' + to_hours(unnest(range(168))) AS moment
    FROM dated_reviews
    WHERE written_at IS NOT NULL
    GROUP BY state
)
SELECT c.state, dayname(moment) AS day_of_week_name, hour(moment)::INT AS hour,
       count(written_at) AS review_count, count(written_at) / total AS share,
       avg(stars) AS avg_rating
FROM cells c
LEFT JOIN dated_reviews r
    ON r.state = c.state AND dayname(written_at) = dayname(moment)
       AND hour(written_at) = hour(moment)
GROUP BY c.state, moment, total
