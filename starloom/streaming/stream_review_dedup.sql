SELECT DISTINCT gmap_id, user_id, review_time, rating, text FROM review_records
