WITH events AS (SELECT *, hex(source_ip) AS digits FROM shop_order_events)
SELECT
    shop_orders.id AS order_id,
    order_number,
    status,
    events.id AS event_id,
    event_type,
    CASE
        WHEN length(digits) = 8 THEN {{dotted_text digits}}
        WHEN regexp_full_match(digits, '0{20}F{4}.{8}') THEN '::ffff:' || {{dotted_text digits}}
        WHEN length(digits) = 32 THEN {{ipv6_text digits}}
    END AS source_ip
FROM shop_orders
LEFT JOIN events ON events.order_id = shop_orders.id
ORDER BY shop_orders.id, event_id
