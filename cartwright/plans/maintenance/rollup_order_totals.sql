SELECT
    shop_orders.id AS order_id,
    total_amount AS old_total,
    coalesce(sum({{line_amount line}}), 0)::DECIMAL(22, 2) AS new_total,
    count(line.id) AS lines_count
FROM shop_orders
LEFT JOIN shop_order_items AS line ON line.order_id = shop_orders.id
GROUP BY shop_orders.id, total_amount
HAVING new_total <> total_amount
