-- uses: dim_business
SELECT gmap_id, if(dimension_rows = 0, 'orphan', 'fan_out') AS problem, review_rows, dimension_rows,
       review_rows * greatest(dimension_rows, 1) AS fact_rows
FROM (
    SELECT gmap_id, count(*) AS review_rows,
           (SELECT count(*) FROM dim_business WHERE business_gmap_id = gmap_id) AS dimension_rows
    FROM review_records
    GROUP BY gmap_id
)
WHERE dimension_rows <> 1
