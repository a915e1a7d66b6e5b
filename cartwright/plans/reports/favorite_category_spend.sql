WITH {{paid_lines}},
customers AS (
    SELECT
        id AS customer_id,
        CASE WHEN json_type(preferences -> 'favorite_categories') = 'ARRAY'
            THEN {{strings_in preferences -> 'favorite_categories'}}
        END AS favorites
    FROM shop_customers
)
SELECT
    customer_id,
    sum(amount)::DECIMAL(22, 2) AS revenue,
    sum(if(list_contains(favorites, category), amount, 0))::DECIMAL(22, 2) AS favorite_revenue,
    favorite_revenue::DOUBLE / nullif(revenue, 0) AS favorite_share
FROM paid_lines
JOIN customers USING (customer_id)
WHERE category IS NOT NULL
GROUP BY customer_id
