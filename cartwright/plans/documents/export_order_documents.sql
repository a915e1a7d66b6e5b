WITH items AS (
    SELECT
        order_id,
        count(*) AS items_count,
        string_agg(
            printf(
                '{"product_id":%d,"quantity":%d,"line_total":%s}',
                product_id, quantity, {{line_amount line}}::VARCHAR
            ),
            ',' ORDER BY product_id, id
        ) AS items
    FROM shop_order_items AS line
    GROUP BY order_id
)
SELECT
    shop_orders.id AS order_id,
    printf(
        '{"order_number":%s,"status":%s,"customer":{"id":%d,"full_name":%s},'
            || '"items_count":%d,"items":[%s]}',
        to_json(order_number)::VARCHAR,
        to_json(status)::VARCHAR,
        customer_id,
        coalesce(to_json(full_name)::VARCHAR, 'null'),
        coalesce(items_count, 0),
        coalesce(items, '')
    ) AS document
FROM shop_orders
LEFT JOIN shop_customers ON shop_customers.id = customer_id
LEFT JOIN items ON items.order_id = shop_orders.id
