SELECT shop_orders.id AS order_id, order_number, full_name, status, total_amount
FROM shop_orders
JOIN shop_customers ON shop_customers.id = customer_id
ORDER BY order_id
