WITH {{judged_messages}}
SELECT
    message_id,
    outcome,
    CASE WHEN outcome = 'loaded'
        THEN (SELECT coalesce(max(id), 0) FROM shop_order_events)
            + row_number() OVER (PARTITION BY outcome ORDER BY message_id)
    END AS event_id,
    CASE WHEN outcome = 'loaded' THEN ip_hex END AS ip_hex
FROM judged_messages
