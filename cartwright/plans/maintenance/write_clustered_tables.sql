WITH copies (layout_name, id, is_found) AS (
    SELECT 'products_category_price', id, category = 'electronics' AND price BETWEEN 1000 AND 10000
    FROM shop_products
    UNION ALL
    SELECT 'orders_status_created', id, status = 'paid' FROM shop_orders
    UNION ALL
    SELECT
        'orders_payment_paid',
        id,
        payment_status = 'paid' AND {{utc_month paid_at}} = '2026-05-01'
    FROM shop_orders
    UNION ALL
    SELECT 'events_type_order', id, {{fold event_type}} IN ('paid', 'access_granted')
    FROM shop_order_events
)
SELECT
    layout_name,
    count(id) AS row_count,
    count(id) FILTER (is_found) AS probe_rows,
    min(id) FILTER (is_found) AS probe_min_id,
    max(id) FILTER (is_found) AS probe_max_id
FROM unnest(
    ['products_category_price', 'orders_status_created', 'orders_payment_paid', 'events_type_order']
) AS layouts (layout_name)
LEFT JOIN copies USING (layout_name)
GROUP BY layout_name
