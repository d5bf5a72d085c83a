-- uses: dated_reviews
SELECT * EXCLUDE (delays),
       delays[ceil(timed_count * 0.5)::BIGINT] AS median_delay_ms,
       delays[ceil(timed_count * 0.9)::BIGINT] AS p90_delay_ms
FROM (
    SELECT state, stars, count(*) AS review_count, count(*) FILTER (is_answered) AS answered_count,
           avg(is_answered::INT) AS response_rate, count(delay) AS timed_count,
           list(delay ORDER BY delay) FILTER (delay IS NOT NULL) AS delays
    FROM (
        SELECT state, floor(stars)::INT AS stars, is_answered,
               CASE WHEN is_answered AND written_at IS NOT NULL
                     AND resp.time BETWEEN review_time AND 253402300799999
                    THEN resp.time - review_time END AS delay
        FROM dated_reviews
        WHERE stars IS NOT NULL
    )
    GROUP BY ALL
)
