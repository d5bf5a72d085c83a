-- All columns but the surrogate key.
-- uses: typed_reviews, dim_business
SELECT user_id, review_time AS date_id, rating, has_response, has_picture, text AS review_text,
       business_gmap_id, business_name
FROM typed_reviews
LEFT JOIN dim_business ON gmap_id = business_gmap_id
