WITH candidates (table_name, id, child_rows) AS (
    SELECT 'shop_customers', id, (SELECT count(*) FROM shop_orders WHERE customer_id = parent.id)
    FROM shop_customers AS parent WHERE NOT is_active
    UNION ALL
    SELECT 'shop_products', id, (SELECT count(*) FROM shop_order_items WHERE product_id = parent.id)
    FROM shop_products AS parent WHERE stock_quantity = 0
)
SELECT *, child_rows = 0 AS deleted FROM candidates
