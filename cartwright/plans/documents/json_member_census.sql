WITH RECURSIVE nodes (table_name, id, json_path, node) AS (
    FROM (
        SELECT 'shop_customers', id, '$', preferences::JSON FROM shop_customers
        UNION ALL SELECT 'shop_products', id, '$', attributes::JSON FROM shop_products
        UNION ALL SELECT 'shop_orders', id, '$', delivery_details::JSON FROM shop_orders
        UNION ALL SELECT 'shop_order_events', id, '$', payload::JSON FROM shop_order_events
    )
    UNION ALL
    SELECT
        table_name,
        nodes.id,
        json_path || if(json_type(node) = 'ARRAY', '[*]', '.' || child.key),
        child.value
    FROM nodes, json_each(node) AS child
    WHERE json_type(node) IN ('ARRAY', 'OBJECT')
)
SELECT
    table_name,
    json_path,
    {{type_name json_type(node)}} AS json_type,
    count(*) AS values_count,
    count(DISTINCT id) AS rows_count
FROM nodes
WHERE json_path <> '$'
GROUP BY ALL
