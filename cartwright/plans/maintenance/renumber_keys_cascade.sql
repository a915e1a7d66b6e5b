WITH customers AS (SELECT id, row_number() OVER (ORDER BY id) AS new_id FROM shop_customers),
products AS (SELECT id, row_number() OVER (ORDER BY id) AS new_id FROM shop_products),
orders AS (SELECT id, customer_id, row_number() OVER (ORDER BY id) AS new_id FROM shop_orders)
SELECT
    line.id AS line_id,
    orders.new_id AS order_id,
    products.new_id AS product_id,
    customers.new_id AS customer_id
FROM shop_order_items AS line
LEFT JOIN orders ON orders.id = line.order_id
LEFT JOIN products ON products.id = line.product_id
LEFT JOIN customers ON customers.id = orders.customer_id
