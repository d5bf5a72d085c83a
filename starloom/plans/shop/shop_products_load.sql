-- uses: offered_prices
SELECT insert_no, status,
       CASE WHEN status = 'accepted' THEN (SELECT coalesce(max(id), 0) FROM shop_products)
            + row_number() OVER (PARTITION BY status ORDER BY insert_no) END AS id,
       name,
       CASE WHEN status = 'accepted' THEN stored_price END AS price,
       CASE WHEN status = 'accepted' THEN stock::INT END AS stock,
       CASE WHEN status = 'accepted' THEN coalesce(created_at, '2024-02-01') END AS created_at
FROM (
    SELECT *, CASE WHEN name IS NULL THEN 'null_name'
                   WHEN price IS NULL THEN 'null_price'
                   WHEN stock IS NULL THEN 'null_stock'
                   WHEN length(name) > 100 THEN 'name_too_long'
                   WHEN stored_price IS NULL THEN 'bad_price'
                   WHEN stock NOT BETWEEN -2147483648 AND 2147483647 THEN 'bad_stock'
                   ELSE 'accepted' END AS status
    FROM offered_prices
)
