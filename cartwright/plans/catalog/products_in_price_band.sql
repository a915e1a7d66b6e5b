SELECT id, row_number() OVER (ORDER BY price, id) AS pos, sku, title, price
FROM shop_products
WHERE price BETWEEN 1000 AND 10000
