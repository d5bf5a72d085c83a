WITH users AS (
    SELECT id, min(request_id) AS request_id
    FROM shop_users JOIN delete_requests ON id = user_id GROUP BY id
), products AS (
    SELECT id, min(request_id) AS request_id
    FROM shop_products JOIN delete_requests ON id = product_id GROUP BY id
)
SELECT 'shop_users' AS table_name, id, 'requested' AS cause, request_id FROM users
UNION ALL
SELECT 'shop_products', id, 'requested', request_id FROM products
UNION ALL
SELECT 'shop_orders', o.id,
       CASE WHEN p.id IS NULL THEN 'user' WHEN u.id IS NULL THEN 'product' ELSE 'both' END,
       least(u.request_id, p.request_id)
FROM shop_orders o
LEFT JOIN users u ON u.id = o.user_id
LEFT JOIN products p ON p.id = o.product_id
WHERE u.id IS NOT NULL OR p.id IS NOT NULL
