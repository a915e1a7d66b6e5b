SELECT id, sku, title, {{unquoted attributes -> 'color'}} AS color
FROM shop_products
WHERE {{fold color}} = 'teal'
