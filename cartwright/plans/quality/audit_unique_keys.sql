WITH holders (key_name, spelling, is_stored) AS (
    SELECT 'public_code', public_code, true FROM shop_customers
    UNION ALL SELECT 'public_code', public_code, false FROM customer_intake
    UNION ALL SELECT 'email', email, true FROM shop_customers
    UNION ALL SELECT 'email', email, false FROM customer_intake
    UNION ALL SELECT 'sku', sku, true FROM shop_products
    UNION ALL SELECT 'sku', sku, false FROM product_intake
    UNION ALL SELECT 'order_number', order_number, true FROM shop_orders
    UNION ALL SELECT 'order_number', order_number, false FROM order_intake
    UNION ALL SELECT 'price', price::VARCHAR, true FROM shop_products
    UNION ALL
    SELECT 'order_product', row_id || ':' || line.product_id, false
    FROM (SELECT row_id, unnest(order_lines) AS line FROM order_intake)
)
SELECT
    key_name,
    min(spelling) AS key_value,
    count(*) FILTER (is_stored) AS stored_count,
    count(*) FILTER (NOT is_stored) AS intake_count
FROM holders
GROUP BY key_name, {{fold spelling}}
HAVING count(spelling) > 1
