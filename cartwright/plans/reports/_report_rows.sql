-- The rows of one form of the report: original or rewritten.
WITH {{report_candidates}}
SELECT
    (row_number() OVER (ORDER BY revenue DESC, last_paid_at DESC, customer_id))::INT AS pos,
    customer_id,
    full_name,
    email,
    orders_count,
    items_count,
    revenue,
    last_paid_at,
    top_$value AS top_product,
    events_$value AS accepted_events_count
FROM candidates
WHERE in_$value
QUALIFY pos <= 10
