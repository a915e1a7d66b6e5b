WITH weights AS (
    SELECT order_id AS id, sum(quantity::BIGINT * weight_grams) AS weight
    FROM shop_order_items
    JOIN shop_products ON shop_products.id = product_id
    GROUP BY order_id
),
order_hours AS (
    SELECT
        id,
        delivery_date,
        epoch(delivery_time_from::TIME) AS from_second,
        epoch(delivery_time_to::TIME) AS to_second,
        unnest(range(24))::INT AS hour_of_day
    FROM shop_orders
    WHERE status <> 'cancelled' AND delivery_date IS NOT NULL
)
SELECT
    delivery_date,
    hour_of_day,
    count(*) AS orders_count,
    coalesce(sum(weight), 0)::BIGINT AS weight_grams
FROM order_hours
LEFT JOIN weights USING (id)
WHERE from_second < (hour_of_day + 1) * 3600 AND to_second > hour_of_day * 3600
GROUP BY ALL
