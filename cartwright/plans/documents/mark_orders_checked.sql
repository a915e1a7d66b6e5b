WITH {{unmarked_orders}}
SELECT
    order_id,
    (SELECT coalesce(max(id), 0) FROM shop_order_events) + row_number() OVER (ORDER BY order_id)
        AS event_id,
    'json_checked' AS event_type,
    '10.10.0.5' AS source_ip,
    '{"checked_by": "mark_orders_checked", '
        || '"fields": ["delivery_details.city", "products.attributes.color"]}' AS payload
FROM unmarked_orders
