-- Product inserts with the price as it would be stored, or null if it cannot be.
SELECT *, CASE WHEN regexp_full_match(price, ' *[+-]?(\d+\.?\d*|\.\d+) *') THEN try_cast(
              round(try_cast(regexp_replace(trim(price), '(\.\d{3})\d+', '\1')
                             AS DECIMAL(30, 3)), 2)
              AS DECIMAL(10, 2)) END AS stored_price
FROM product_inserts
