-- Each feed message once, with its outcome and its packed address in hexadecimal.
messages AS (SELECT DISTINCT * FROM event_feed),
dotted_tails AS (
    SELECT
        message_id,
        regexp_replace(lower(source_ip), '(^|:)\d{1,3}(\.\d{1,3}){3}$', '\1') AS head,
        string_split(
            nullif(regexp_extract(source_ip, '(^|:)(\d{1,3}(\.\d{1,3}){3})$', 2), ''), '.'
        )::INT[] AS octets
    FROM messages
),
halves AS (
    SELECT
        message_id,
        head = '' AS is_ipv4,
        list_transform(
            string_split(
                head || coalesce(
                    printf('%02x%02x:%02x%02x', octets[1], octets[2], octets[3], octets[4]), ''
                ),
                '::'
            ),
            lambda half: CASE WHEN half = '' THEN [] ELSE string_split(half, ':') END
        ) AS sides
    FROM dotted_tails
    WHERE coalesce(list_max(octets), 0) <= 255
),
addresses AS (
    SELECT
        message_id,
        CASE
            WHEN len(sides) = 1 AND len(sides[1]) = if(is_ipv4, 2, 8) THEN sides[1]
            WHEN len(sides) = 2 AND len(flatten(sides)) < 8
                THEN list_resize(sides[1], 8 - len(sides[2]), '0') || sides[2]
        END AS groups
    FROM halves
    WHERE len(list_filter(flatten(sides), lambda g: NOT regexp_full_match(g, '[0-9a-f]{1,4}'))) = 0
),
judged_messages AS (
    SELECT
        messages.*,
        array_to_string(list_transform(groups, lambda g: lpad(g, 4, '0')), '') AS ip_hex,
        CASE
            WHEN order_id IS NULL OR created_at IS NULL OR event_type IS NULL
                OR length(event_type) > 40 OR NOT {{is_object payload}} THEN 'invalid'
            WHEN order_id NOT IN (SELECT id FROM shop_orders) THEN 'orphan'
            ELSE 'loaded'
        END AS outcome
    FROM messages
    LEFT JOIN addresses USING (message_id)
)
