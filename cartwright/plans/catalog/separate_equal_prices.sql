WITH placed AS (
    SELECT id, price, row_number() OVER (ORDER BY price, id) * 0.01 AS cents FROM shop_products
)
SELECT
    id AS product_id,
    price AS old_price,
    CAST(max(price - cents) OVER (ORDER BY cents) + cents AS DECIMAL(10, 2)) AS new_price
FROM placed
QUALIFY new_price <> old_price
