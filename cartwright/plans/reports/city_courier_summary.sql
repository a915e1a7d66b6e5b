SELECT
    {{string_value delivery_details -> 'city'}} AS city,
    {{string_value delivery_details -> '$.courier.company'}} AS courier_company,
    count(*) AS orders_count,
    count(*) FILTER (status = 'cancelled') AS cancelled_count,
    count(*) FILTER (
        status IN ('shipped', 'completed')
        AND json_type(delivery_details -> '$.courier.tracking') IS DISTINCT FROM 'VARCHAR'
    ) AS untracked_count,
    sum(if(payment_status = 'paid', total_amount, 0))::DECIMAL(22, 2) AS paid_amount
FROM shop_orders
GROUP BY ALL
