WITH documents (table_name, column_name, document) AS (
    SELECT 'customer_intake', 'preferences', preferences FROM customer_intake
    UNION ALL SELECT 'product_intake', 'attributes', attributes FROM product_intake
    UNION ALL SELECT 'order_intake', 'delivery_details', delivery_details FROM order_intake
    UNION ALL SELECT 'event_feed', 'payload', payload FROM event_feed
    UNION ALL SELECT 'order_requests', 'items_json', items_json FROM order_requests
    UNION ALL SELECT 'order_requests', 'delivery_details', delivery_details FROM order_requests
)
SELECT
    table_name,
    column_name,
    CASE
        WHEN document IS NULL THEN 'MISSING'
        WHEN NOT json_valid(document) THEN 'MALFORMED'
        ELSE {{type_name json_type(document)}}
    END AS json_type,
    count(*) AS row_count
FROM documents
GROUP BY ALL
