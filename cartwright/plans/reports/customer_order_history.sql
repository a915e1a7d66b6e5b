SELECT
    customer_id,
    id AS order_id,
    row_number() OVER history AS pos,
    created_at,
    (created_at::DATE - (lag(created_at) OVER history)::DATE)::INT AS days_since_previous,
    (sum(if(payment_status = 'paid', total_amount, 0)) OVER history)::DECIMAL(22, 2)
        AS spend_to_date
FROM shop_orders
WINDOW history AS (PARTITION BY customer_id ORDER BY created_at, id)
