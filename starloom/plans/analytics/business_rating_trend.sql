-- uses: dated_reviews
WITH months AS (
    SELECT gmap_id, date_trunc('month', written_at)::DATE AS month_start, count(*) AS n,
           sum(stars) AS total
    FROM dated_reviews
    WHERE stars IS NOT NULL
    GROUP BY ALL
)
SELECT gmap_id, month_start,
       (sum(n) FILTER (ago = 0))::BIGINT AS rated_count,
       sum(total) FILTER (ago = 0) / sum(n) FILTER (ago = 0) AS avg_rating,
       sum(total) FILTER (ago = 1) / sum(n) FILTER (ago = 1) AS previous_avg,
       sum(total) FILTER (ago <= 2) / sum(n) FILTER (ago <= 2) AS trailing_avg,
       sum(total) / sum(n) AS cumulative_avg
FROM (
    SELECT gmap_id, this.month_start, earlier.n, earlier.total,
           date_diff('month', earlier.month_start, this.month_start) AS ago
    FROM months this JOIN months earlier USING (gmap_id)
)
WHERE ago >= 0
GROUP BY ALL
