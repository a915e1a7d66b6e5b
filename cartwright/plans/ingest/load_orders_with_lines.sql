WITH lines AS (SELECT row_id, unnest(order_lines) AS line FROM order_intake),
baskets AS (
    SELECT
        row_id,
        count(*) AS lines_count,
        sum({{line_amount line}}) AS total_amount,
        count(DISTINCT line.product_id) = count(*) AND count(*) = count(*) FILTER (
            line.quantity BETWEEN 1 AND 65535 AND line.unit_price >= 0
            AND line.discount_percent BETWEEN 0 AND 100
        ) AS lines_are_valid,
        bool_and(line.product_id IN (SELECT id FROM shop_products)) AS products_are_stored
    FROM lines
    GROUP BY row_id
),
judged AS (
    SELECT
        *,
        CASE
            WHEN (
                length(order_number) <= 14
                AND customer_id IS NOT NULL
                AND {{fold status}}
                    IN ('new', 'paid', 'packed', 'shipped', 'completed', 'cancelled')
                AND {{fold payment_status}} IN ('waiting', 'paid', 'refunded')
                AND coalesce({{is_time delivery_time_from}}, true)
                AND coalesce({{is_time delivery_time_to}}, true)
                AND coalesce(delivery_time_from < delivery_time_to, true)
                AND {{is_object delivery_details}}
                AND coalesce(length(customer_comment), 0) <= 500
                AND coalesce(lines_are_valid AND total_amount < 1e10, true)
            ) IS NOT TRUE THEN 'invalid'
            WHEN customer_id NOT IN (SELECT id FROM shop_customers) OR NOT products_are_stored
                THEN 'orphan'
        END AS fault
    FROM order_intake
    LEFT JOIN baskets USING (row_id)
),
free AS (
    FROM judged
    WHERE fault IS NULL
        AND {{fold order_number}} NOT IN (SELECT {{fold order_number}} FROM shop_orders)
    QUALIFY row_id = min(row_id) OVER (PARTITION BY {{fold order_number}})
),
loaded AS (
    SELECT
        row_id,
        (SELECT coalesce(max(id), 0) FROM shop_orders) + row_number() OVER (ORDER BY row_id)
            AS order_id,
        coalesce(lines_count, 0)::INT AS lines_count,
        coalesce(total_amount, 0)::DECIMAL(12, 2) AS total_amount
    FROM free
)
SELECT
    row_id,
    coalesce(fault, if(order_id IS NULL, 'duplicate', 'loaded')) AS outcome,
    loaded.* EXCLUDE (row_id)
FROM judged
LEFT JOIN loaded USING (row_id)
