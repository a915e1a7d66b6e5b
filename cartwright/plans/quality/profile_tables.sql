WITH customers AS (
    SELECT id, {{fold public_code}} AS public_code, {{fold email}} AS email FROM shop_customers
),
products AS (SELECT id, {{fold sku}} AS sku, category, price FROM shop_products),
orders AS (
    SELECT
        id,
        {{fold order_number}} AS order_number,
        customer_id,
        status,
        payment_status,
        created_at,
        paid_at
    FROM shop_orders
),
order_items AS (SELECT id, order_id, product_id FROM shop_order_items),
order_events AS (
    SELECT id, order_id, {{fold event_type}} AS event_type, created_at FROM shop_order_events
)
{{column_counts customers}}
UNION ALL {{column_counts products}}
UNION ALL {{column_counts orders}}
UNION ALL {{column_counts order_items}}
UNION ALL {{column_counts order_events}}
