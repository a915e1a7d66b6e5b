WITH {{searchable_products}}
SELECT id, sku, {{unquoted attributes -> 'color'}} AS color, search_properties
FROM searchable_products
