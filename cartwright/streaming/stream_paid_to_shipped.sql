WITH {{folded_messages}}
SELECT
    payment.message_id,
    payment.order_id,
    payment.created_at AS paid_at,
    min(shipment.created_at) AS shipped_at,
    min(epoch_us(shipment.created_at) - epoch_us(payment.created_at)) // 1000000 AS wait_seconds
FROM messages AS payment
LEFT JOIN messages AS shipment
    ON shipment.order_id = payment.order_id
    AND shipment.event_type = 'shipped'
    AND epoch_us(shipment.created_at) - epoch_us(payment.created_at) BETWEEN 0 AND 48 * 3600000000
WHERE payment.event_type = 'paid' AND payment.order_id IS NOT NULL
GROUP BY ALL
