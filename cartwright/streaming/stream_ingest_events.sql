WITH {{judged_messages}}
SELECT
    message_id,
    order_id,
    event_type,
    ip_hex,
    payload,
    created_at,
    make_timestamp(epoch_us(created_at))::DATE AS event_date
FROM judged_messages
WHERE outcome = 'loaded'
