-- uses: typed_businesses, delivered_businesses
WITH stored AS (
    SELECT DISTINCT ON (gmap_id) gmap_id,
           struct_pack(business_name, description, address, url, longitude, latitude, category,
                       price, hours, state) AS earlier
    FROM typed_businesses
    ORDER BY record_no DESC
), delivered AS (
    SELECT DISTINCT ON (gmap_id) gmap_id,
           struct_pack(business_name, description, address, url, longitude, latitude, category,
                       price, hours, state) AS later
    FROM delivered_businesses
    ORDER BY landed_at DESC, file_name DESC, line_no DESC
)
SELECT gmap_id, unnest(coalesce(later, earlier)),
       CASE WHEN earlier IS NULL THEN 'inserted'
            WHEN later IS NULL THEN 'kept'
            WHEN later IS NOT DISTINCT FROM earlier THEN 'unchanged'
            ELSE 'updated' END AS action
FROM stored FULL JOIN delivered USING (gmap_id)
WHERE gmap_id IS NOT NULL
