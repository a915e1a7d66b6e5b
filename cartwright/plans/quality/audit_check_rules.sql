WITH lines AS (
    SELECT row_id, unnest(order_lines) AS line, generate_subscripts(order_lines, 1) AS line_no
    FROM order_intake
),
documents (table_name, row_key, rule_name, document) AS (
    SELECT 'customer_intake', row_id, 'preferences_object', preferences FROM customer_intake
    UNION SELECT 'product_intake', row_id, 'attributes_object', attributes FROM product_intake
    UNION SELECT 'order_intake', row_id, 'delivery_details_object', delivery_details
    FROM order_intake
    UNION SELECT 'event_feed', message_id, 'payload_object', payload FROM event_feed
)
SELECT table_name, row_key, 0 AS line_no, rule_name
FROM documents WHERE document IS NOT NULL AND NOT {{is_object document}}
UNION ALL
SELECT 'customer_intake', row_id, 0, 'rating_max' FROM customer_intake WHERE rating > 5
UNION ALL
SELECT 'product_intake', row_id, 0, 'price_min' FROM product_intake
WHERE regexp_full_match(price, '-?\d+(\.\d+)?') AND try_cast(price AS DOUBLE) < 0
UNION ALL
SELECT 'product_intake', row_id, 0, 'stock_min' FROM product_intake WHERE stock_quantity < 0
UNION ALL
SELECT 'order_intake', row_id, 0, 'delivery_window' FROM order_intake
WHERE {{is_time delivery_time_from}} AND {{is_time delivery_time_to}}
    AND try_cast(delivery_time_to AS TIME) <= try_cast(delivery_time_from AS TIME)
UNION ALL
SELECT 'order_intake', row_id, line_no::INT, 'quantity_min' FROM lines WHERE line.quantity <= 0
UNION ALL
SELECT 'order_intake', row_id, line_no::INT, 'unit_price_min' FROM lines WHERE line.unit_price < 0
UNION ALL
SELECT 'order_intake', row_id, line_no::INT, 'discount_range' FROM lines
WHERE line.discount_percent NOT BETWEEN 0 AND 100
