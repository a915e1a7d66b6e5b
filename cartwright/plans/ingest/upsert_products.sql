WITH {{valid_products}},
winners AS (
    FROM valid_products QUALIFY row_id = max(row_id) OVER (PARTITION BY {{fold sku}})
)
SELECT
    coalesce(
        stored.id,
        (SELECT coalesce(max(id), 0) FROM shop_products)
            + row_number() OVER (PARTITION BY stored.id ORDER BY row_id)
    ) AS id,
    coalesce(stored.sku, winners.sku) AS sku,
    coalesce(winners.title, stored.title) AS title,
    coalesce(winners.category, stored.category) AS category,
    coalesce(winners.price, stored.price) AS price,
    coalesce(winners.stock_quantity, stored.stock_quantity) AS stock_quantity,
    CASE WHEN stored.id IS NULL THEN 'inserted' WHEN row_id IS NULL THEN 'kept' ELSE 'updated' END
        AS outcome
FROM shop_products AS stored
FULL JOIN winners ON {{fold stored.sku}} = {{fold winners.sku}}
