SELECT p.id AS product_id, stock,
       coalesce(sum(quantity), 0)::BIGINT AS ordered_quantity,
       (stock - coalesce(sum(quantity), 0))::BIGINT AS final_balance,
       count(*) FILTER (stock - taken < 0) AS short_orders,
       first(o.id ORDER BY nth) FILTER (stock - taken < 0) AS first_short_order_id,
       first(o.created_at ORDER BY nth) FILTER (stock - taken < 0) AS first_short_at
FROM shop_products p
LEFT JOIN (
    SELECT *, sum(quantity) OVER in_time AS taken, row_number() OVER in_time AS nth
    FROM shop_orders
    WINDOW in_time AS (PARTITION BY product_id ORDER BY created_at NULLS LAST, id)
) o ON o.product_id = p.id
GROUP BY p.id, stock
