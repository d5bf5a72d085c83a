WITH days AS (
    SELECT o.created_at::DATE AS order_date, product_id, name AS product_name,
           count(*) AS order_count,
           sum(quantity)::BIGINT AS total_order_quantity,
           sum(quantity * price::DECIMAL(22, 2))::DECIMAL(32, 2) AS total_order_spent
    FROM shop_orders o JOIN shop_products p ON p.id = o.product_id
    GROUP BY ALL
)
SELECT *, (
    SELECT sum(total_order_spent)::DECIMAL(32, 2)
    FROM days
    WHERE product_id = today.product_id AND today.order_date - order_date BETWEEN 0 AND 6
) AS spent_7_days
FROM days today
