WITH paid AS (
    SELECT
        customer_id,
        total_amount,
        {{utc_month paid_at}} AS month_start,
        min(month_start) OVER (PARTITION BY customer_id) AS cohort_month
    FROM shop_orders
    WHERE payment_status = 'paid' AND paid_at IS NOT NULL
),
cohorts AS (SELECT cohort_month, count(DISTINCT customer_id) AS cohort_size FROM paid GROUP BY ALL)
SELECT
    cohort_month,
    date_diff('month', cohort_month, month_start)::INT AS months_since,
    cohort_size,
    count(DISTINCT customer_id) AS buyers_count,
    count(*) AS orders_count,
    sum(total_amount)::DECIMAL(22, 2) AS paid_amount,
    buyers_count / cohort_size AS retention
FROM paid
JOIN cohorts USING (cohort_month)
GROUP BY cohort_month, month_start, cohort_size
