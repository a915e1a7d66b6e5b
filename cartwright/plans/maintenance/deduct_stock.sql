WITH demands AS (
    SELECT product_id AS id, sum(quantity) AS units
    FROM shop_order_items
    WHERE order_id IN (SELECT id FROM shop_orders WHERE status = 'new')
    GROUP BY product_id
)
SELECT
    id AS product_id,
    stock_quantity AS stock_before,
    coalesce(units, 0)::BIGINT AS demand,
    if(demand <= stock_before, stock_before - demand, stock_before) AS stock_after,
    CASE
        WHEN demand = 0 THEN 'untouched'
        WHEN demand <= stock_before THEN 'deducted'
        ELSE 'short'
    END AS outcome
FROM shop_products
LEFT JOIN demands USING (id)
