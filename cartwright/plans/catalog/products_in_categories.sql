SELECT id, sku, title, category FROM shop_products WHERE category IN ('electronics', 'digital')
