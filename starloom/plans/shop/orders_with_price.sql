SELECT o.id AS order_id, o.user_id, o.product_id, p.name AS product_name, o.quantity, p.price,
       (o.quantity * p.price::DECIMAL(22, 2))::DECIMAL(32, 2) AS amount, o.created_at AS ordered_at
FROM shop_orders o
JOIN shop_products p ON p.id = o.product_id
