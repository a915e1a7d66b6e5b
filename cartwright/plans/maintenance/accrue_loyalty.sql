SELECT
    customer.id AS customer_id,
    count(shop_orders.id) AS orders_count,
    loyalty_points AS points_before,
    coalesce(sum(floor(total_amount * 0.01)), 0)::BIGINT AS points_earned,
    loyalty_points + points_earned AS points_after
FROM shop_customers AS customer
LEFT JOIN shop_orders ON shop_orders.customer_id = customer.id
GROUP BY customer.id, loyalty_points
