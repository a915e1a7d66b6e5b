SELECT 1 AS edit_no, id, email AS matched_text, NOT is_active AS changed
FROM shop_customers
WHERE {{fold email}} IN (SELECT {{fold intake.email}} FROM customer_intake AS intake)
UNION ALL
SELECT 2, id, color, stock_quantity <> 0
FROM (SELECT *, {{unquoted attributes -> 'color'}} AS color FROM shop_products)
WHERE {{fold color}} = 'ecru'
UNION ALL
SELECT 3, id, event_type, event_type <> 'paid'
FROM shop_order_events
WHERE {{fold event_type}} = 'paid'
UNION ALL
SELECT 4, id, event_type, true FROM shop_order_events WHERE {{fold event_type}} = 'status_polled'
