WITH {{paid_lines}},
ranked AS (
    SELECT
        month_start,
        customer_id,
        row_number() OVER (
            PARTITION BY month_start ORDER BY sum(amount) DESC, max(paid_at) DESC, customer_id
        ) AS pos,
        count(DISTINCT order_id) AS orders_count,
        sum(amount)::DECIMAL(22, 2) AS revenue
    FROM paid_lines
    WHERE qualifies
        AND paid_at IS NOT NULL
        AND customer_id IN (SELECT id FROM shop_customers WHERE is_active AND rating >= 3)
    GROUP BY month_start, customer_id
)
SELECT ranked.*, earlier.pos AS previous_pos
FROM ranked
LEFT JOIN ranked AS earlier
    ON earlier.customer_id = ranked.customer_id
    AND earlier.month_start + INTERVAL 1 MONTH = ranked.month_start
WHERE ranked.pos <= 10
