WITH {{valid_products}},
free AS (
    FROM valid_products
    WHERE {{fold sku}} NOT IN (SELECT {{fold sku}} FROM shop_products)
    QUALIFY row_id = min(row_id) OVER (PARTITION BY {{fold sku}})
),
loaded AS (
    SELECT
        row_id,
        (SELECT coalesce(max(id), 0) FROM shop_products) + row_number() OVER (ORDER BY row_id)
            AS id,
        sku,
        category,
        list_filter(
            ['fragile', 'discount', 'new', 'digital', 'heavy'],
            lambda tag: list_contains(string_split({{fold tags}}, ','), tag)
        ) AS tags,
        price,
        {{unquoted attributes -> 'color'}} AS color
    FROM free
)
SELECT
    row_id,
    CASE
        WHEN id IS NOT NULL THEN 'loaded'
        WHEN row_id IN (SELECT row_id FROM valid_products) THEN 'duplicate'
        ELSE 'invalid'
    END AS outcome,
    loaded.* EXCLUDE (row_id)
FROM product_intake
LEFT JOIN loaded USING (row_id)
