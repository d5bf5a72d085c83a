-- uses: dated_reviews
SELECT user_id, count(*) AS review_count, count(DISTINCT gmap_id) AS business_count,
       count(DISTINCT name) AS name_count,
       first(name ORDER BY loaded_at DESC, name DESC) FILTER (name IS NOT NULL) AS latest_name,
       first(state ORDER BY in_state DESC, state) AS home_state,
       avg(stars) AS avg_rating,
       min(review_time) AS first_review_time, max(review_time) AS last_review_time
FROM (SELECT *, count(*) OVER (PARTITION BY user_id, state) AS in_state FROM dated_reviews)
WHERE user_id IS NOT NULL
GROUP BY user_id
