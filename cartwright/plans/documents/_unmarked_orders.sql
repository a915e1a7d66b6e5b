-- The orders that have no marker event.
unmarked_orders AS (
    SELECT id AS order_id FROM shop_orders
    EXCEPT
    SELECT order_id FROM shop_order_events WHERE {{fold event_type}} = 'json_checked'
)
