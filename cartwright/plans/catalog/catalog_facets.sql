WITH facets (id, facet, facet_value) AS (
    SELECT id, 'tag', unnest(string_split(tags, ',')) FROM shop_products WHERE tags <> ''
    UNION SELECT id, 'color', {{string_value attributes -> 'color'}} FROM shop_products
    UNION SELECT id, 'feature', unnest({{strings_in attributes -> 'features'}}) FROM shop_products
)
SELECT
    category,
    facet,
    facet_value,
    count(*) AS products_count,
    count(*) FILTER (stock_quantity > 0) AS in_stock_count,
    min(price) AS min_price,
    max(price) AS max_price
FROM facets
JOIN shop_products USING (id)
WHERE facet_value IS NOT NULL
GROUP BY ALL
