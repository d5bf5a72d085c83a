-- uses: current_businesses
SELECT grouping(state, main_category, price)::INT AS rolled_up, state, main_category, price,
       count(*) AS review_count,
       count(*) FILTER (floor(rating) = 1) AS stars_1,
       count(*) FILTER (floor(rating) = 2) AS stars_2,
       count(*) FILTER (floor(rating) = 3) AS stars_3,
       count(*) FILTER (floor(rating) = 4) AS stars_4,
       count(*) FILTER (floor(rating) = 5) AS stars_5,
       avg(rating) AS avg_rating
FROM (SELECT gmap_id, state, category[1] AS main_category, price FROM current_businesses)
JOIN (SELECT gmap_id, rating FROM review_records WHERE rating BETWEEN 1 AND 5) USING (gmap_id)
GROUP BY CUBE (state, main_category, price)
HAVING count(*) > 0
