-- Exports come without ledgers, so none of their orders holds stock or points.
SELECT
    id AS order_id,
    customer_id,
    (SELECT coalesce(max(id), 0) FROM shop_order_events) + row_number() OVER (ORDER BY id)
        AS event_id,
    0::BIGINT AS units_freed,
    0::BIGINT AS points_forfeited
FROM shop_orders
WHERE status = 'new' AND payment_status = 'waiting' AND created_at < '2026-06-15'
