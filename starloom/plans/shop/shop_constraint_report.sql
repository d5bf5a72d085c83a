-- uses: offered_prices
WITH counts AS (
    SELECT 'user_inserts' AS table_name, [
        ('not_null', 'name', count(*) - count(name)),
        ('not_null', 'email', count(*) - count(email)),
        ('length', 'name', count(*) FILTER (length(name) > 100)),
        ('length', 'email', count(*) FILTER (length(email) > 100)),
        ('unique', 'email',
         count(email) FILTER (offers > 1 OR email IN (SELECT email FROM shop_users)))
    ] AS checks
    FROM (SELECT *, count(*) OVER (PARTITION BY email) AS offers FROM user_inserts)
    UNION ALL
    SELECT 'product_inserts', [
        ('not_null', 'name', count(*) - count(name)),
        ('not_null', 'price', count(*) - count(price)),
        ('not_null', 'stock', count(*) - count(stock)),
        ('length', 'name', count(*) FILTER (length(name) > 100)),
        ('type', 'price', count(price) - count(stored_price)),
        ('type', 'stock', count(stock) - count(try_cast(stock AS INT)))
    ]
    FROM offered_prices
    UNION ALL
    SELECT 'order_inserts', [
        ('not_null', 'quantity', count(*) - count(quantity)),
        ('type', 'quantity', count(quantity) - count(try_cast(quantity AS INT))),
        ('foreign_key', 'user_id',
         count(user_id) FILTER (user_id NOT IN (SELECT id FROM shop_users))),
        ('foreign_key', 'product_id',
         count(product_id) FILTER (product_id NOT IN (SELECT id FROM shop_products)))
    ]
    FROM order_inserts
)
SELECT table_name, c[1] AS check_name, c[2] AS column_name, c[3] AS failed_rows
FROM (SELECT *, unnest(checks) AS c FROM counts)
