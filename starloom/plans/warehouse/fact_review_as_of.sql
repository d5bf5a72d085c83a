-- uses: dated_reviews
SELECT r.gmap_id, user_id, review_time, rating, record_no, b.name AS business_name, price
FROM (SELECT *, row_number() OVER () AS row_no FROM dated_reviews) r
LEFT JOIN business_records b ON b.gmap_id = r.gmap_id AND b.loaded_at <= r.written_at
QUALIFY row_number() OVER (PARTITION BY row_no ORDER BY b.loaded_at DESC, record_no DESC) = 1
