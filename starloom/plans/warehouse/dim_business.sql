-- All columns but the surrogate key.
-- uses: typed_businesses
SELECT DISTINCT gmap_id AS business_gmap_id, * EXCLUDE (record_no, gmap_id) FROM typed_businesses
