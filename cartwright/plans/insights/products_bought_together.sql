WITH members AS (
    SELECT order_id, product_id, count(*) OVER (PARTITION BY product_id) AS baskets
    FROM shop_order_items
)
SELECT
    own.product_id,
    (row_number() OVER (
        PARTITION BY own.product_id ORDER BY count(*) DESC, other.product_id
    ))::INT AS pos,
    other.product_id AS partner_id,
    count(*) AS orders_together,
    count(*) * (SELECT count(DISTINCT order_id) FROM members) / (own.baskets * other.baskets)
        AS lift
FROM members AS own
JOIN members AS other ON other.order_id = own.order_id AND other.product_id <> own.product_id
GROUP BY own.product_id, other.product_id, own.baskets, other.baskets
HAVING count(*) >= 2
QUALIFY pos <= 5
