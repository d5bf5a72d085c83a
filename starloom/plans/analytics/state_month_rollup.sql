-- uses: dated_reviews
SELECT CASE grouping(state, year, month)
           WHEN 0 THEN 'month' WHEN 1 THEN 'year' WHEN 3 THEN 'state' ELSE 'all' END AS grain,
       state, year, month, count(*) AS review_count, count(DISTINCT user_id) AS reviewer_count,
       count(DISTINCT gmap_id) AS business_count, avg(stars) AS avg_rating
FROM (SELECT *, year(written_at)::INT AS year, month(written_at)::INT AS month FROM dated_reviews)
GROUP BY ROLLUP (state, year, month)
HAVING count(*) > 0
