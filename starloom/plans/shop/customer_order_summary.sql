WITH priced AS (
    SELECT o.*, quantity * price::DECIMAL(22, 2) AS spent
    FROM shop_orders o JOIN shop_products p ON p.id = o.product_id
), favourites AS (
    SELECT user_id, first(product_id ORDER BY quantity DESC, product_id) AS product_id
    FROM (SELECT user_id, product_id, sum(quantity) AS quantity FROM priced GROUP BY ALL)
    GROUP BY user_id
)
SELECT u.id AS user_id, email, count(o.id) AS order_count,
       count(DISTINCT o.created_at) AS checkout_count,
       coalesce(sum(spent), 0)::DECIMAL(32, 2) AS total_spent,
       min(o.created_at) AS first_order_at, max(o.created_at) AS last_order_at,
       f.product_id AS favourite_product_id
FROM shop_users u
LEFT JOIN priced o ON o.user_id = u.id
LEFT JOIN favourites f ON f.user_id = u.id
GROUP BY ALL
