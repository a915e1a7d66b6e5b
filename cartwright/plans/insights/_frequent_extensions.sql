-- Each order's frequent sets that are one product longer than those of the given relation.
SELECT order_id, list_append(shorter.products, product_id) AS products
FROM $value AS shorter
JOIN shop_order_items USING (order_id)
WHERE coalesce(product_id > shorter.products[-1], true)
QUALIFY count(*) OVER (PARTITION BY shorter.products, product_id)
    >= greatest(5, (FROM baskets) * 0.001)
