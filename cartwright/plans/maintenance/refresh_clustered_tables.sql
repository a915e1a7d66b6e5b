WITH orders AS (FROM shop_orders WHERE status <> 'cancelled'),
events AS (
    SELECT event_type FROM shop_order_events
    WHERE order_id NOT IN (SELECT id FROM shop_orders WHERE status = 'cancelled')
    UNION ALL
    SELECT event_type FROM (SELECT DISTINCT * FROM event_feed)
    WHERE order_id IN (SELECT id FROM orders) AND created_at IS NOT NULL
        AND length(event_type) <= 40 AND {{is_object payload}}
),
offers AS (
    SELECT {{fold sku}} AS sku_key, arg_max(price, row_id)::DECIMAL(10, 2) AS new_price
    FROM product_intake
    WHERE regexp_full_match(price, '\d{1,8}(\.\d{1,2})?')
    GROUP BY ALL
)
SELECT
    'products_category_price' AS layout_name,
    count(*) AS row_count,
    count(*) FILTER (category = 'electronics' AND coalesce(new_price, price) BETWEEN 1000 AND 10000)
        AS probe_rows
FROM shop_products
LEFT JOIN offers ON sku_key = {{fold sku}}
UNION ALL
SELECT 'orders_status_created', count(*), count(*) FILTER (status IN ('paid', 'packed')) FROM orders
UNION ALL
SELECT
    'orders_payment_paid',
    count(*),
    count(*) FILTER (payment_status = 'paid' AND {{utc_month paid_at}} = '2026-05-01')
FROM orders
UNION ALL
SELECT
    'events_type_order',
    count(*),
    count(*) FILTER ({{fold event_type}} IN ('paid', 'access_granted'))
FROM events
