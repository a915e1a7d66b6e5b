WITH {{priced_lines}},
baskets AS (
    SELECT
        request_id,
        count(product_id)::INT AS items_count,
        (count(*) FILTER (availability = 'unknown'))::INT AS missing_products,
        (count(*) FILTER (availability = 'short'))::INT AS short_products,
        max(quantity) AS max_quantity,
        sum(line_total) AS total
    FROM requests
    LEFT JOIN priced_lines USING (request_id)
    GROUP BY request_id
)
SELECT
    request_id,
    CASE
        WHEN is_array IS NOT TRUE THEN 'Order items must be a JSON array'
        WHEN max_quantity > 65535 THEN 'Quantity out of range'
        WHEN items_count = 0 THEN 'Order items are empty'
        WHEN is_active IS NOT TRUE THEN 'Customer was not found or inactive'
        WHEN missing_products > 0 THEN 'Some products were not found'
        WHEN short_products > 0 THEN 'Not enough products in stock'
        WHEN NOT {{is_object delivery_details}} OR total >= 10000000000 THEN 'Constraint violated'
    END AS reason,
    items_count,
    missing_products,
    short_products
FROM requests
JOIN baskets USING (request_id)
LEFT JOIN shop_customers ON id = customer_id
