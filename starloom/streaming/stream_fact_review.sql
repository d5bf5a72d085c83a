-- uses: typed_reviews, current_businesses
SELECT gmap_id, user_id, review_time AS date_id, rating, has_response, has_picture,
       text AS review_text, record_no, b.name AS business_name
FROM typed_reviews LEFT JOIN current_businesses b USING (gmap_id)
