-- uses: current_businesses
WITH RECURSIVE named AS (
    SELECT *, regexp_replace(trim(lower(name), ' '), ' +', ' ', 'g') AS plain
    FROM current_businesses
), matches AS MATERIALIZED (
    SELECT a.gmap_id AS one, b.gmap_id AS other
    FROM named a JOIN named b USING (plain)
    WHERE plain <> '' AND (a.address = b.address AND a.address <> ''
        OR a.has_position AND a.latitude = b.latitude AND a.longitude = b.longitude)
), reached(gmap_id, member) AS (
    SELECT gmap_id, gmap_id FROM named
    UNION
    SELECT gmap_id, other FROM reached JOIN matches ON one = member
)
SELECT gmap_id, min(member) AS canonical_gmap_id, count(*) AS listing_count
FROM reached
GROUP BY gmap_id
