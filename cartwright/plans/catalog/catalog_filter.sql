SELECT id, row_number() OVER (ORDER BY price, id) AS pos, sku, title, category, price
FROM shop_products
WHERE category = 'electronics' AND price BETWEEN 1000 AND 10000
