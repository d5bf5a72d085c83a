SELECT gmap_id, user_id, name, review_time, text, state, loaded_at,
       nullif(rating, 0) AS rating,
       coalesce(resp.text <> '', false) AS has_response,
       coalesce(len(pics) > 0, false) AS has_picture
FROM review_records
