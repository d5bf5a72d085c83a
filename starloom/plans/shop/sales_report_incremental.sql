-- uses: shop_orders_load
SELECT o.created_at::DATE AS order_date, product_id, name AS product_name,
       sum(quantity)::BIGINT AS total_order_quantity,
       sum(quantity::INT * price::DECIMAL(22, 2))::DECIMAL(32, 2) AS total_order_spent,
       CASE WHEN bool_and(is_new) THEN 'inserted' WHEN bool_or(is_new) THEN 'updated'
            ELSE 'kept' END AS action
FROM (
    SELECT created_at, product_id, quantity, false AS is_new FROM shop_orders
    UNION ALL
    SELECT created_at, product_id, quantity, true FROM shop_orders_load WHERE status = 'accepted'
) o
JOIN shop_products p ON p.id = o.product_id
GROUP BY ALL
