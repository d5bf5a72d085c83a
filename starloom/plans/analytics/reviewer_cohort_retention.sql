-- uses: dated_reviews
WITH activity AS (
    SELECT user_id, date_trunc('month', written_at)::DATE AS active_month,
           date_trunc('month', min(written_at) OVER (PARTITION BY user_id))::DATE AS cohort_month
    FROM dated_reviews
    WHERE user_id IS NOT NULL AND written_at IS NOT NULL
)
SELECT cohort_month, date_diff('month', cohort_month, active_month)::INT AS months_since,
       count(DISTINCT user_id) AS active_reviewers, cohort_size,
       count(DISTINCT user_id) / cohort_size AS retention
FROM activity
JOIN (SELECT cohort_month, count(DISTINCT user_id) AS cohort_size FROM activity GROUP BY ALL)
    USING (cohort_month)
GROUP BY cohort_month, active_month, cohort_size
