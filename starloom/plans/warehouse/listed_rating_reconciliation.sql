-- uses: current_businesses, dated_reviews
SELECT gmap_id, num_of_reviews AS listed_reviews, nullif(avg_rating, 0) AS listed_rating,
       coalesce(delivered, 0) AS delivered_reviews, delivered_rating,
       CASE WHEN record_no IS NULL THEN 'no_business'
            WHEN listed_reviews IS NULL THEN 'no_figure'
            WHEN delivered_reviews < listed_reviews THEN 'short'
            WHEN delivered_reviews > listed_reviews THEN 'excess'
            ELSE 'complete' END AS status
FROM current_businesses
FULL JOIN (
    SELECT gmap_id, count(DISTINCT (user_id, review_time)) AS delivered,
           avg(stars) AS delivered_rating
    FROM dated_reviews
    WHERE gmap_id IS NOT NULL
    GROUP BY gmap_id
) USING (gmap_id)
