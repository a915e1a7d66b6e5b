WITH {{folded_messages}}
SELECT
    to_timestamp(epoch(date_trunc('hour', make_timestamp(epoch_us(created_at))))) AS hour_start,
    event_type,
    count(*) AS events_count,
    count(*) FILTER (epoch_us(received_at) - epoch_us(created_at) > 600000000) AS late_count
FROM messages
GROUP BY ALL
