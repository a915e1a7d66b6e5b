-- Each feed message that has a time and a type, once, with its type folded.
messages AS (
    SELECT DISTINCT * REPLACE ({{fold event_type}} AS event_type)
    FROM event_feed
    WHERE created_at IS NOT NULL AND event_type IS NOT NULL
)
