SELECT id AS order_id, order_number, status, payment_status, total_amount
FROM shop_orders
WHERE status = 'paid'
