-- Paid orders with their accepted events, and their lines with product and amount.
paid_orders AS (
    SELECT
        id AS order_id,
        customer_id,
        paid_at,
        {{utc_month paid_at}} AS month_start,
        (
            SELECT count(*) FROM shop_order_events AS event
            WHERE event.order_id = shop_orders.id
                AND {{fold event_type}} IN ('paid', 'access_granted')
        ) AS accepted_events
    FROM shop_orders
    WHERE payment_status = 'paid'
),
paid_lines AS (
    SELECT
        paid_orders.*,
        product_id,
        title,
        category,
        quantity,
        unit_price,
        {{line_amount line}} AS amount,
        category IN ('electronics', 'digital') AS is_wanted,
        is_wanted AND accepted_events > 0 AS qualifies
    FROM paid_orders
    JOIN shop_order_items AS line USING (order_id)
    LEFT JOIN shop_products ON shop_products.id = product_id
)
