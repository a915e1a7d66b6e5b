WITH colored AS (
    SELECT category, price, {{unquoted attributes -> 'color'}} AS spelled FROM shop_products
),
products AS (SELECT category, price, {{fold spelled}} AS color FROM colored),
events AS (SELECT order_id, {{fold event_type}} AS event_type, source_ip FROM shop_order_events),
sizes (table_name, key_columns, size) AS (
    SELECT 'shop_products', 'category', count(*) FROM products GROUP BY category
    UNION ALL
    SELECT 'shop_products', 'category, price', count(*) FROM products GROUP BY category, price
    UNION ALL
    SELECT 'shop_products', 'color', count(*) FROM products GROUP BY color
    UNION ALL
    SELECT 'shop_orders', 'customer_id', count(*) FROM shop_orders GROUP BY customer_id
    UNION ALL
    SELECT 'shop_orders', 'customer_id, created_at', count(*)
    FROM shop_orders GROUP BY customer_id, created_at
    UNION ALL
    SELECT 'shop_orders', 'status', count(*) FROM shop_orders GROUP BY status
    UNION ALL
    SELECT 'shop_orders', 'payment_status', count(*) FROM shop_orders GROUP BY payment_status
    UNION ALL
    SELECT 'shop_order_items', 'order_id', count(*) FROM shop_order_items GROUP BY order_id
    UNION ALL
    SELECT 'shop_order_items', 'product_id', count(*) FROM shop_order_items GROUP BY product_id
    UNION ALL
    SELECT 'shop_order_events', 'order_id', count(*) FROM events GROUP BY order_id
    UNION ALL
    SELECT 'shop_order_events', 'event_type', count(*) FROM events GROUP BY event_type
    UNION ALL
    SELECT 'shop_order_events', 'event_type, order_id', count(*)
    FROM events GROUP BY event_type, order_id
    UNION ALL
    SELECT 'shop_order_events', 'source_ip', count(*) FROM events GROUP BY source_ip
)
SELECT
    table_name,
    key_columns,
    count(*) AS values_count,
    max(size) AS largest_rows,
    max(size) / sum(size) AS largest_share
FROM sizes
GROUP BY table_name, key_columns
