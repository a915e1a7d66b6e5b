WITH owned_rows AS (
    SELECT 'shop_orders' AS table_name, id, id AS order_id FROM shop_orders
    UNION ALL SELECT 'shop_order_items', id, order_id FROM shop_order_items
    UNION ALL SELECT 'shop_order_events', id, order_id FROM shop_order_events
)
SELECT * FROM owned_rows WHERE order_id IN (SELECT id FROM shop_orders WHERE status = 'cancelled')
