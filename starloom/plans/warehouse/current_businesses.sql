SELECT *,
       coalesce(abs(latitude) <= 90 AND abs(longitude) <= 180 AND latitude <> 0 AND longitude <> 0,
                false) AS has_position
FROM business_records
WHERE gmap_id IS NOT NULL
QUALIFY record_no = max(record_no) OVER (PARTITION BY gmap_id)
