-- uses: business_distances
WITH RECURSIVE near AS MATERIALIZED (
    SELECT gmap_id, other_id, count(*) OVER (PARTITION BY gmap_id) AS neighbours
    FROM business_distances
    WHERE metres <= 200
), reached(core, origin) AS (
    SELECT gmap_id, gmap_id FROM near WHERE neighbours >= 5
    UNION
    SELECT gmap_id, origin FROM reached JOIN near ON other_id = core AND neighbours >= 5
    WHERE origin < gmap_id
)
SELECT gmap_id, neighbours AS neighbour_count,
       CASE WHEN neighbours >= 5 THEN 'core' WHEN count(core) > 0 THEN 'border'
            ELSE 'isolated' END AS kind,
       min(origin) AS district_id
FROM near
LEFT JOIN (SELECT core, min(origin) AS origin FROM reached GROUP BY core) ON core = other_id
GROUP BY gmap_id, neighbours
