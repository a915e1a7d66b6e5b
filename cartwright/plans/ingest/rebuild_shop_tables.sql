-- The exports keep their row rules, so only missing parents refuse a row.
WITH sound_orders AS (
    SELECT id FROM shop_orders WHERE customer_id IN (SELECT id FROM shop_customers)
),
judged (table_name, id, is_loaded, line_total) AS (
    SELECT 'shop_customers', id, true, NULL FROM shop_customers
    UNION ALL
    SELECT 'shop_products', id, true, NULL FROM shop_products
    UNION ALL
    SELECT 'shop_orders', id, id IN (FROM sound_orders), NULL FROM shop_orders
    UNION ALL
    SELECT
        'shop_order_items',
        id,
        order_id IN (FROM sound_orders) AND product_id IN (SELECT id FROM shop_products),
        {{line_amount line}}
    FROM shop_order_items AS line
    UNION ALL
    SELECT 'shop_order_events', id, order_id IN (FROM sound_orders), NULL FROM shop_order_events
)
SELECT
    table_name,
    count(*) FILTER (is_loaded) AS rows_loaded,
    count(*) FILTER (NOT is_loaded) AS rows_rejected,
    coalesce(max(id) FILTER (is_loaded), 0) + 1 AS next_id,
    (sum(line_total) FILTER (is_loaded))::DECIMAL(22, 2) AS line_total_sum
FROM unnest(
    ['shop_customers', 'shop_products', 'shop_orders', 'shop_order_items', 'shop_order_events']
) AS all_tables (table_name)
LEFT JOIN judged USING (table_name)
GROUP BY table_name
