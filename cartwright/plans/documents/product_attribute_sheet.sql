SELECT
    id,
    sku,
    title,
    {{unquoted attributes -> 'color'}} AS indexed_color,
    {{unquoted attributes -> '$.dimensions.width_mm'}} AS width_mm,
    {{compact attributes -> 'features'}} AS features
FROM shop_products
