WITH uses (table_name, column_name, parent, row_id, old_value) AS (
    SELECT 'shop_customers', 'id', 'customer', id, id FROM shop_customers
    UNION ALL SELECT 'shop_products', 'id', 'product', id, id FROM shop_products
    UNION ALL SELECT 'shop_orders', 'id', 'order', id, id FROM shop_orders
    UNION ALL SELECT 'shop_orders', 'customer_id', 'customer', id, customer_id FROM shop_orders
    UNION ALL SELECT 'shop_order_items', 'order_id', 'order', id, order_id FROM shop_order_items
    UNION ALL
    SELECT 'shop_order_items', 'product_id', 'product', id, product_id FROM shop_order_items
    UNION ALL SELECT 'shop_order_events', 'order_id', 'order', id, order_id FROM shop_order_events
),
chosen (parent, old_value) AS (
    SELECT 'customer', id FROM shop_customers WHERE NOT is_active
    UNION ALL SELECT 'product', id FROM shop_products WHERE category = 'digital'
    UNION ALL SELECT 'order', id FROM shop_orders WHERE status = 'cancelled'
),
wishes AS (SELECT *, try_cast(old_value::HUGEINT + 9000000 AS BIGINT) AS new_value FROM chosen)
SELECT table_name, column_name, row_id, old_value, new_value
FROM uses
JOIN wishes USING (parent, old_value)
WHERE new_value IS NOT NULL AND NOT EXISTS (
    FROM uses AS taken WHERE taken.parent = wishes.parent AND taken.old_value = new_value
)
