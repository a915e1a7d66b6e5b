WITH {{paid_lines}},
largest AS (
    SELECT DISTINCT ON (customer_id) *
    FROM paid_lines
    WHERE title IS NOT NULL
    ORDER BY customer_id, amount DESC, product_id, order_id
)
SELECT
    id AS customer_id,
    order_id,
    product_id,
    title AS top_product,
    amount::DECIMAL(12, 2) AS line_total
FROM shop_customers
LEFT JOIN largest ON largest.customer_id = id
