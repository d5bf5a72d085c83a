-- uses: business_distances
SELECT gmap_id, category AS main_category, count(*) - 1 AS competitor_count,
       first(other_id ORDER BY metres, other_id) FILTER (other_id <> gmap_id) AS nearest_gmap_id,
       min(metres) FILTER (other_id <> gmap_id) AS nearest_metres
FROM business_distances
WHERE category = other_category AND metres <= 1000
GROUP BY gmap_id, category
