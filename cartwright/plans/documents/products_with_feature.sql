SELECT id, sku, title, {{compact attributes -> 'features'}} AS features
FROM shop_products
WHERE list_contains({{strings_in attributes -> 'features'}}, 'mechanical')
