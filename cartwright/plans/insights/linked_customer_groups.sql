WITH RECURSIVE identifiers AS (
    SELECT id AS customer_id, 'phone ' || phone AS identifier FROM shop_customers WHERE phone <> ''
    UNION
    SELECT customer_id, 'address ' || hex(source_ip)
    FROM shop_order_events
    JOIN shop_orders ON shop_orders.id = order_id
    WHERE {{fold event_type}} = 'created'
        AND octet_length(source_ip) > 0
        AND customer_id IN (SELECT id FROM shop_customers)
),
private AS (FROM identifiers QUALIFY count(*) OVER (PARTITION BY identifier) <= 20),
reached (customer_id, other_id) AS (
    SELECT id, id FROM shop_customers
    UNION
    SELECT reached.customer_id, neighbour.customer_id
    FROM reached
    JOIN private AS holder ON holder.customer_id = reached.other_id
    JOIN private AS neighbour USING (identifier)
)
SELECT
    customer_id,
    min(other_id) AS group_id,
    count(*) OVER (PARTITION BY min(other_id)) AS group_size
FROM reached
GROUP BY customer_id
