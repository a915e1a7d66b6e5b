SELECT
    'shop_orders' AS table_name,
    'customer_id' AS column_name,
    id AS child_id,
    customer_id AS parent_id
FROM shop_orders WHERE customer_id NOT IN (SELECT id FROM shop_customers)
UNION ALL
SELECT 'shop_order_items', 'order_id', id, order_id
FROM shop_order_items WHERE order_id NOT IN (SELECT id FROM shop_orders)
UNION ALL
SELECT 'shop_order_items', 'product_id', id, product_id
FROM shop_order_items WHERE product_id NOT IN (SELECT id FROM shop_products)
UNION ALL
SELECT 'shop_order_events', 'order_id', id, order_id
FROM shop_order_events WHERE order_id NOT IN (SELECT id FROM shop_orders)
