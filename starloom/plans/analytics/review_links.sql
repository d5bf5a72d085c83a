SELECT DISTINCT user_id, gmap_id
FROM review_records
WHERE user_id IS NOT NULL AND gmap_id IS NOT NULL
