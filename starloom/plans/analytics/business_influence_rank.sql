-- uses: review_links
WITH RECURSIVE edges AS MATERIALIZED (
    SELECT *, count(*) OVER (PARTITION BY source) AS degree
    FROM (
        SELECT 'u' || user_id AS source, 'b' || gmap_id AS target FROM review_links
        UNION ALL
        SELECT 'b' || gmap_id, 'u' || user_id FROM review_links
    )
), scores(step, node, score) AS (
    SELECT DISTINCT 0, source, 1::DOUBLE FROM edges
    UNION ALL
    SELECT step + 1, target, 0.15 + 0.85 * sum(score / degree)
    FROM scores JOIN edges ON source = node
    WHERE step < 10
    GROUP BY step, target
)
SELECT gmap_id, count(*) AS reviewer_count, score
FROM review_links JOIN scores ON node = 'b' || gmap_id AND step = 10
GROUP BY ALL
