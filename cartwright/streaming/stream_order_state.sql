WITH {{folded_messages}}
SELECT
    order_id,
    count(*) AS events_count,
    min(created_at) AS first_event_at,
    max(created_at) AS last_event_at,
    last(event_type ORDER BY created_at, message_id) AS last_event_type,
    count(*) FILTER (event_type IN ('paid', 'access_granted')) AS accepted_events_count
FROM messages
WHERE order_id IS NOT NULL
GROUP BY order_id
