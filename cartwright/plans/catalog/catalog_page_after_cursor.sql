WITH following AS (
    SELECT *, row_number() OVER (ORDER BY price, id) - 1 AS place
    FROM shop_products
    WHERE price > 2490
)
SELECT id, (place // 50 + 1)::INT AS page_no, (place % 50 + 1)::INT AS pos, sku, title, price
FROM following
WHERE place < 100
