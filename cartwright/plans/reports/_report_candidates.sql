-- The customers whom either form of the report may list, with the measures of both.
{{paid_lines}},
buyers AS (
    SELECT
        customer_id,
        sum(amount) AS spend,
        count(DISTINCT order_id) FILTER (qualifies) AS orders_count,
        (sum(quantity) FILTER (qualifies))::BIGINT AS items_count,
        (sum(amount) FILTER (qualifies))::DECIMAL(22, 2) AS revenue,
        max(paid_at) FILTER (qualifies) AS last_paid_at,
        first(title ORDER BY amount DESC, product_id) FILTER (is_wanted) AS top_original,
        first(title ORDER BY amount DESC, product_id) FILTER (qualifies) AS top_rewritten,
        (sum(accepted_events) FILTER (qualifies))::BIGINT AS events_rewritten
    FROM paid_lines
    WHERE month_start = '2026-05-01'
    GROUP BY customer_id
),
judged_buyers AS (
    SELECT
        *,
        revenue * count(spend) OVER () * 10 >= sum(spend) OVER () * 7 AS in_original,
        revenue * count(revenue) OVER () * 10 >= sum(revenue) OVER () * 7 AS in_rewritten
    FROM buyers
),
buyer_events AS (
    SELECT customer_id, sum(accepted_events)::BIGINT AS events_original
    FROM paid_orders
    WHERE month_start = '2026-05-01'
    GROUP BY customer_id
),
candidates AS (
    FROM judged_buyers
    JOIN buyer_events USING (customer_id)
    JOIN shop_customers ON id = customer_id
    WHERE orders_count > 0 AND is_active AND rating >= 3
)
