WITH {{unmarked_orders}},
{{new_favorites}}
SELECT 'events_added' AS step_name, count(*) AS row_count FROM unmarked_orders
UNION ALL
SELECT 'customers_updated', count(*) FROM new_favorites WHERE changed
UNION ALL
SELECT 'product_sheet', count(*) FROM shop_products
UNION ALL
SELECT 'city_orders', count(*) FROM shop_orders
WHERE {{string_value delivery_details -> 'city'}} = 'Moscow'
UNION ALL
SELECT 'favorite_categories', coalesce(sum(json_array_length(afterwards)), 0)::BIGINT
FROM new_favorites
UNION ALL
SELECT 'feature_products', count(*) FROM shop_products
WHERE list_contains({{strings_in attributes -> 'features'}}, 'mechanical')
UNION ALL
SELECT 'event_log', count(*) + (SELECT count(*) FROM unmarked_orders) FROM shop_order_events
