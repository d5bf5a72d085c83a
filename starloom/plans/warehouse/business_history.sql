WITH marked AS (
    SELECT *, listing IS DISTINCT FROM lag(listing) OVER (PARTITION BY gmap_id ORDER BY record_no)
              AS starts
    FROM (
        SELECT *, struct_pack(name, description, address, url, longitude, latitude, category, price,
                              hours, state) AS listing
        FROM business_records
        WHERE gmap_id IS NOT NULL
    )
), numbered AS (
    SELECT *, (sum(starts::INT) OVER (PARTITION BY gmap_id ORDER BY record_no))::INT AS version_no
    FROM marked
)
SELECT gmap_id, version_no, record_no AS first_record_no, name AS business_name, address, price,
       loaded_at AS valid_from,
       lead(loaded_at) OVER (PARTITION BY gmap_id ORDER BY version_no) AS valid_to,
       version_no = max(version_no) OVER (PARTITION BY gmap_id) AS is_current,
       record_count
FROM (SELECT *, count(*) OVER (PARTITION BY gmap_id, version_no) AS record_count FROM numbered)
WHERE starts
