-- uses: delivered_reviews
WITH reviews AS (
    SELECT file_name, state, rating, text, has_response, has_picture FROM delivered_reviews
    UNION ALL
    SELECT NULL, state, rating, text, coalesce(resp.text <> '', false),
           coalesce(len(pics) > 0, false)
    FROM review_records
), measured AS (
    SELECT file_name, state,
           unnest(['rating', 'is_rated', 'has_text', 'has_response', 'has_picture']) AS measure,
           unnest([CASE WHEN rating BETWEEN 1 AND 5 THEN rating END,
                   coalesce(rating BETWEEN 1 AND 5, false)::DOUBLE,
                   coalesce(text <> '', false)::DOUBLE,
                   has_response::DOUBLE, has_picture::DOUBLE]) AS value
    FROM reviews
), figures AS (
    SELECT file_name, state, measure, count(value) AS n, avg(value) AS mean,
           stddev_pop(value) AS spread
    FROM measured
    GROUP BY ALL
)
SELECT f.file_name, f.state, f.measure, f.n AS value_count, f.mean AS delivered_mean,
       s.mean AS stored_mean,
       CASE WHEN s.spread > 1e-9 THEN (f.mean - s.mean) * sqrt(f.n) / s.spread END AS z_score,
       coalesce(abs(z_score) > 4, false) AS has_drifted
FROM figures f
LEFT JOIN figures s ON s.file_name IS NULL AND s.state = f.state AND s.measure = f.measure
WHERE f.file_name IS NOT NULL
