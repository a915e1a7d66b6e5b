WITH numbered AS (
    SELECT id, price, row_number() OVER (ORDER BY price, id) - 1 AS place FROM shop_products
)
SELECT
    place // 50 + 1 AS page_no,
    min(place) AS row_offset,
    count(*)::INT AS products_count,
    first(price ORDER BY place) AS first_price,
    first(id ORDER BY place) AS first_id,
    last(price ORDER BY place) AS last_price,
    last(id ORDER BY place) AS last_id
FROM numbered
GROUP BY page_no
