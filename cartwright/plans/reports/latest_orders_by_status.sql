SELECT
    id,
    list_position(['new', 'paid', 'packed', 'shipped', 'completed', 'cancelled'], status)
        AS status_no,
    status,
    (row_number() OVER (PARTITION BY status ORDER BY created_at DESC, id DESC))::INT AS pos,
    order_number,
    created_at
FROM shop_orders
QUALIFY pos <= 10
