WITH stated AS (
    SELECT id AS customer_id, preferences -> '$.limits.max_order_amount' AS amount
    FROM shop_customers
)
SELECT
    id AS order_id,
    customer_id,
    total_amount,
    try_cast(amount::VARCHAR AS DECIMAL(22, 2)) AS order_limit
FROM shop_orders
JOIN stated USING (customer_id)
WHERE status <> 'cancelled' AND {{is_number amount}} AND total_amount > order_limit
