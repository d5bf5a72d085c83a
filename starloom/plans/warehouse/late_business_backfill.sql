-- All columns but the surrogate key.
-- uses: delivered_businesses
SELECT gmap_id, waiting_reviews, state IS NOT NULL AS is_resolved, business_name, state
FROM (
    SELECT gmap_id, count(*) AS waiting_reviews
    FROM review_records ANTI JOIN business_records USING (gmap_id)
    WHERE gmap_id IS NOT NULL
    GROUP BY gmap_id
)
LEFT JOIN (
    SELECT DISTINCT ON (gmap_id) * FROM delivered_businesses
    ORDER BY landed_at DESC, file_name DESC, line_no DESC
) USING (gmap_id)
