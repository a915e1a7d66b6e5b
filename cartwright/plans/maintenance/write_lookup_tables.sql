WITH keyed (layout_name, id, value) AS (
    SELECT 'orders_customer_created', id, customer_id FROM shop_orders
    UNION ALL SELECT 'items_order_product', id, order_id FROM shop_order_items
    UNION ALL SELECT 'items_product', id, product_id FROM shop_order_items
    UNION ALL SELECT 'events_order_created', id, order_id FROM shop_order_events
),
copies (layout_name, id, is_found) AS (
    SELECT layout_name, id, value = arg_max(value, id) OVER (PARTITION BY layout_name) FROM keyed
    UNION ALL
    SELECT 'products_color', id, {{fold color}} IN ('teal', 'ecru')
    FROM (SELECT id, {{unquoted attributes -> 'color'}} AS color FROM shop_products)
)
SELECT
    layout_name,
    count(id) AS row_count,
    count(id) FILTER (is_found) AS probe_rows,
    min(id) FILTER (is_found) AS probe_min_id,
    max(id) FILTER (is_found) AS probe_max_id
FROM unnest([
    'products_color', 'orders_customer_created', 'items_order_product', 'items_product',
    'events_order_created'
]) AS layouts (layout_name)
LEFT JOIN copies USING (layout_name)
GROUP BY layout_name
