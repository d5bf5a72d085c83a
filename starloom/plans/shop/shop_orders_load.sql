SELECT insert_no, status,
       CASE WHEN status = 'accepted' THEN (SELECT coalesce(max(id), 0) FROM shop_orders)
            + row_number() OVER (PARTITION BY status ORDER BY insert_no) END AS id,
       user_id, product_id, quantity,
       CASE WHEN status = 'accepted' THEN coalesce(created_at, '2024-02-01') END AS created_at
FROM (
    SELECT *, CASE WHEN quantity IS NULL THEN 'null_quantity'
                   WHEN quantity NOT BETWEEN -2147483648 AND 2147483647 THEN 'bad_quantity'
                   WHEN user_id IS NOT NULL AND user_id NOT IN (SELECT id FROM shop_users)
                   THEN 'unknown_user'
                   WHEN product_id IS NOT NULL AND product_id NOT IN (SELECT id FROM shop_products)
                   THEN 'unknown_product'
                   ELSE 'accepted' END AS status
    FROM order_inserts
)
