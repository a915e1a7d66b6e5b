WITH transitions AS (
    SELECT
        order_id,
        lag({{fold event_type}}) OVER history AS from_type,
        {{fold event_type}} AS to_type,
        epoch_us(created_at) - lag(epoch_us(created_at)) OVER history AS wait
    FROM shop_order_events
    WINDOW history AS (PARTITION BY order_id ORDER BY created_at, id)
)
SELECT
    from_type,
    to_type,
    count(*) AS transitions_count,
    count(DISTINCT order_id) AS orders_count,
    list(wait ORDER BY wait)[(count(*) + 1) // 2] AS median_wait_us,
    max(wait) AS max_wait_us
FROM transitions
WHERE from_type IS NOT NULL
GROUP BY from_type, to_type
