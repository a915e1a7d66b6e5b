WITH winners AS (
    FROM product_intake
    WHERE regexp_full_match(price, '\d{1,8}(\.\d{1,2})?')
        AND stock_quantity BETWEEN 0 AND 4294967295
    QUALIFY row_id = max(row_id) OVER (PARTITION BY {{fold sku}})
)
SELECT
    id AS product_id,
    coalesce(try_cast(winners.price AS DECIMAL(10, 2)), stored.price) AS price,
    coalesce(winners.stock_quantity, stored.stock_quantity) AS stock_quantity,
    row_id AS source_row_id
FROM shop_products AS stored
LEFT JOIN winners ON {{fold winners.sku}} = {{fold stored.sku}}
