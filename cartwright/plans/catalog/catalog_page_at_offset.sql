SELECT id, (row_number() OVER (ORDER BY price, id))::INT AS pos, sku, title, price
FROM (FROM shop_products ORDER BY price, id LIMIT 50 OFFSET 50)
