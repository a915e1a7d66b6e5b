WITH transactions AS (
    SELECT
        order_id,
        {{fold event_type}} AS kind,
        round(try_cast(payload ->> 'amount' AS DECIMAL(38, 16)), 2) AS amount
    FROM shop_order_events
    WHERE kind IN ('paid', 'refunded')
        AND json_type(payload -> 'transaction_id') = 'VARCHAR'
        AND {{is_number payload -> 'amount'}}
    QUALIFY id = min(id) OVER (PARTITION BY order_id, kind, payload ->> 'transaction_id')
)
SELECT
    id AS order_id,
    count(kind) AS transactions_count,
    coalesce(sum(if(kind = 'paid', amount, -amount)), 0)::DECIMAL(22, 2) AS logged_amount,
    if(payment_status = 'paid', total_amount, 0)::DECIMAL(12, 2) AS expected_amount,
    (logged_amount - expected_amount)::DECIMAL(22, 2) AS difference
FROM shop_orders
LEFT JOIN transactions ON transactions.order_id = id
GROUP BY id, payment_status, total_amount
HAVING difference <> 0
