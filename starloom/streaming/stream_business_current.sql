SELECT gmap_id, record_no, name AS business_name, address, price, avg_rating, num_of_reviews, state,
       count(*) OVER business AS record_count, min(loaded_at) OVER business AS first_loaded_at
FROM business_records
WHERE gmap_id IS NOT NULL
WINDOW business AS (PARTITION BY gmap_id)
QUALIFY record_no = max(record_no) OVER business
