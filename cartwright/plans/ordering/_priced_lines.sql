-- Each request's merged basket lines at current prices.
requests AS (
    SELECT DISTINCT
        *, CASE WHEN json_valid(items_json) THEN json_type(items_json) = 'ARRAY' END AS is_array
    FROM order_requests
),
elements AS (
    SELECT request_id, unnest(json_extract(if(is_array, items_json, '[]'), '$[*]')) AS element
    FROM requests
),
numbers AS (
    SELECT
        request_id,
        try_cast(element ->> 'product_id' AS DECIMAL(38, 18)) AS product_id,
        try_cast(element ->> 'quantity' AS DECIMAL(38, 18)) AS quantity
    FROM elements
    WHERE {{is_number element -> 'product_id'}} AND {{is_number element -> 'quantity'}}
),
basket_lines AS (
    SELECT
        request_id,
        product_id::BIGINT AS product_id,
        sum(quantity)::BIGINT AS quantity,
        count(*)::INT AS elements_merged
    FROM numbers
    WHERE product_id > 0 AND product_id = floor(product_id)
        AND quantity > 0 AND quantity = floor(quantity)
    GROUP BY ALL
),
priced_lines AS (
    SELECT
        basket_lines.*,
        price AS unit_price,
        (quantity * price)::DECIMAL(30, 2) AS line_total,
        CASE
            WHEN id IS NULL THEN 'unknown'
            WHEN quantity > stock_quantity THEN 'short'
            ELSE 'ok'
        END AS availability
    FROM basket_lines
    LEFT JOIN shop_products ON id = product_id
)
