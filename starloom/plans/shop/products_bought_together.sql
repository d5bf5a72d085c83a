WITH contents AS (
    SELECT *, count(*) OVER (PARTITION BY product_id) AS checkouts
    FROM (SELECT DISTINCT user_id, created_at, product_id FROM shop_orders WHERE quantity > 0)
    WHERE user_id IS NOT NULL AND created_at IS NOT NULL AND product_id IS NOT NULL
)
SELECT *, pair_checkouts * (SELECT count(DISTINCT (user_id, created_at)) FROM contents)
          / (checkouts_a * checkouts_b) AS lift
FROM (
    SELECT a.product_id AS product_a, b.product_id AS product_b, count(*) AS pair_checkouts,
           a.checkouts AS checkouts_a, b.checkouts AS checkouts_b
    FROM contents a JOIN contents b USING (user_id, created_at)
    WHERE a.product_id < b.product_id
    GROUP BY ALL
)
WHERE pair_checkouts >= 3
