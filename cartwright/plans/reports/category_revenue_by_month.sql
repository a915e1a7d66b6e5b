WITH {{paid_lines}},
counted AS (
    SELECT * REPLACE (unnest([coalesce(category, 'unknown'), 'all']) AS category)
    FROM paid_lines
    WHERE paid_at IS NOT NULL
)
SELECT
    month_start,
    category,
    count(DISTINCT order_id) AS orders_count,
    count(DISTINCT customer_id) AS buyers_count,
    sum(quantity)::BIGINT AS units,
    sum(amount)::DECIMAL(22, 2) AS revenue,
    (sum(quantity::BIGINT * unit_price) - revenue)::DECIMAL(22, 2) AS discount_amount
FROM counted
GROUP BY month_start, category
