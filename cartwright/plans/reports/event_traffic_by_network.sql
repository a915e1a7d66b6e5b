WITH events AS (
    SELECT
        *,
        CASE octet_length(source_ip)
            WHEN 4 THEN {{dotted_text left(hex(source_ip), 6) || '00'}} || '/24'
            WHEN 16 THEN {{ipv6_text rpad(left(hex(source_ip), 12), 32, '0')}} || '/48'
        END AS network
    FROM shop_order_events
)
SELECT
    network,
    count(*) AS events_count,
    count(DISTINCT source_ip) AS addresses_count,
    count(DISTINCT order_id) AS orders_count,
    count(DISTINCT customer_id) AS customers_count,
    min(events.created_at) AS first_seen_at,
    max(events.created_at) AS last_seen_at
FROM events
LEFT JOIN shop_orders ON shop_orders.id = order_id
WHERE network IS NOT NULL
GROUP BY network
