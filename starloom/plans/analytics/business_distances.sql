-- Great-circle metres between located businesses that are under about two kilometres apart.
-- uses: current_businesses
SELECT a.gmap_id, b.gmap_id AS other_id, a.category[1] AS category, b.category[1] AS other_category,
       2 * 6371000 * asin(least(1, sqrt(
           sin(radians(b.latitude - a.latitude) / 2) ^ 2
           + cos(radians(a.latitude)) * cos(radians(b.latitude))
             * sin(radians(b.longitude - a.longitude) / 2) ^ 2))) AS metres
FROM current_businesses a
JOIN current_businesses b ON b.latitude BETWEEN a.latitude - 0.02 AND a.latitude + 0.02
WHERE a.has_position AND b.has_position
