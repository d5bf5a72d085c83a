-- uses: review_links
WITH sized AS (
    SELECT *, count(*) OVER (PARTITION BY gmap_id) AS audience FROM review_links
), pairs AS (
    SELECT a.gmap_id, b.gmap_id AS other_gmap_id, count(*) AS shared_reviewers,
           count(*) / (a.audience + b.audience - count(*)) AS similarity
    FROM sized a JOIN sized b ON a.user_id = b.user_id AND a.gmap_id <> b.gmap_id
    GROUP BY a.gmap_id, b.gmap_id, a.audience, b.audience
    HAVING count(*) >= 2
)
SELECT gmap_id,
       (row_number() OVER (
           PARTITION BY gmap_id ORDER BY similarity DESC, shared_reviewers DESC, other_gmap_id
       ))::INT AS place,
       other_gmap_id, shared_reviewers, similarity
FROM pairs
QUALIFY place <= 5
