-- All columns but the surrogate key.
-- uses: delivered_reviews, delivered_businesses
SELECT user_id, review_time AS date_id, rating, has_response, has_picture, text AS review_text,
       b.gmap_id AS business_gmap_id, business_name, category, b.state,
       CASE WHEN review_time BETWEEN -62135596800000 AND 253402300799999
            THEN make_timestamp((review_time - review_time % 1000) * 1000)::DATE END AS review_date
FROM delivered_reviews r
LEFT JOIN (
    SELECT DISTINCT * EXCLUDE (file_name, line_no, landed_at, avg_rating, num_of_reviews)
    FROM delivered_businesses
) b ON r.gmap_id = b.gmap_id
