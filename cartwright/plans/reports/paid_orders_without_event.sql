SELECT
    shop_orders.id AS order_id,
    order_number,
    paid_at,
    total_amount,
    count(event.id) AS other_events
FROM shop_orders
LEFT JOIN shop_order_events AS event ON event.order_id = shop_orders.id
WHERE payment_status = 'paid'
GROUP BY ALL
HAVING count(*) FILTER ({{fold event_type}} IN ('paid', 'access_granted')) = 0
