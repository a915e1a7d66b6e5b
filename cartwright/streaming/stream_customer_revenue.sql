WITH {{paid_lines}}
SELECT
    month_start,
    customer_id,
    count(DISTINCT order_id) AS orders_count,
    sum(quantity)::BIGINT AS items_count,
    sum(amount)::DECIMAL(22, 2) AS revenue,
    max(paid_at) AS last_paid_at
FROM paid_lines
WHERE is_wanted
    AND paid_at IS NOT NULL
    AND order_id IN (
        SELECT order_id FROM event_feed WHERE {{fold event_type}} IN ('paid', 'access_granted')
    )
GROUP BY month_start, customer_id
