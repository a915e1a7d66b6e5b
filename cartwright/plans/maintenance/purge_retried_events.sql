SELECT id, order_id, event_type, count(*) OVER copies - 1 AS retries_removed
FROM shop_order_events
WINDOW copies AS (PARTITION BY order_id, event_type, source_ip, payload, created_at)
QUALIFY id = min(id) OVER copies AND retries_removed > 0
