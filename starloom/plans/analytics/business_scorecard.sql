-- uses: current_businesses, dated_reviews
SELECT gmap_id, b.name AS business_name, b.state, count(r.state) AS review_count,
       count(DISTINCT user_id) AS reviewer_count, count(stars) AS rated_count,
       avg(stars) AS avg_rating, median(stars) AS median_rating,
       avg(is_answered::INT) AS response_rate,
       count(*) FILTER (len(pics) > 0) / nullif(count(r.state), 0) AS picture_rate
FROM current_businesses b LEFT JOIN dated_reviews r USING (gmap_id)
GROUP BY ALL
