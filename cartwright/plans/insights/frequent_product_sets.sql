WITH baskets AS (SELECT count(DISTINCT order_id) FROM shop_order_items),
empty_sets AS (SELECT DISTINCT order_id, []::BIGINT[] AS products FROM shop_order_items),
singles AS ({{frequent_extensions empty_sets}}),
pairs AS ({{frequent_extensions singles}}),
triples AS ({{frequent_extensions pairs}}),
quadruples AS ({{frequent_extensions triples}})
SELECT
    array_to_string(products, ',') AS product_ids,
    len(products)::INT AS set_size,
    count(*) AS orders_count,
    count(*) / (FROM baskets) AS support
FROM (FROM pairs UNION ALL FROM triples UNION ALL FROM quadruples)
GROUP BY products
