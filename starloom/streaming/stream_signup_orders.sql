SELECT o.id AS order_id, user_id, product_id, quantity, u.created_at AS signed_up_at,
       o.created_at AS ordered_at
FROM shop_orders o JOIN shop_users u ON u.id = o.user_id
WHERE o.created_at BETWEEN u.created_at AND u.created_at + INTERVAL 24 HOUR
