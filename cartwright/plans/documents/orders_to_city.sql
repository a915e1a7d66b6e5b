SELECT
    id AS order_id,
    order_number,
    {{string_value delivery_details -> 'city'}} AS city,
    {{unquoted delivery_details -> '$.courier.company'}} AS courier_company,
    {{unquoted delivery_details -> '$.coordinates.lat'}} AS latitude
FROM shop_orders
WHERE city = 'Moscow'
