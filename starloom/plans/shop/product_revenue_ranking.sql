SELECT *, row_number() OVER ranking AS place,
       revenue::DOUBLE / sum(revenue) OVER () AS revenue_share,
       (sum(revenue) OVER ranking)::DOUBLE / sum(revenue) OVER () AS cumulative_share
FROM (
    SELECT product_id, name AS product_name,
           sum(quantity * price::DECIMAL(22, 2))::DECIMAL(32, 2) AS revenue
    FROM shop_orders o JOIN shop_products p ON p.id = o.product_id
    GROUP BY ALL
)
WHERE revenue > 0
WINDOW ranking AS (ORDER BY revenue DESC, product_id)
