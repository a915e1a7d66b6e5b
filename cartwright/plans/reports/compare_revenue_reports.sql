WITH {{report_candidates}}
SELECT customer_id, revenue, in_original, in_rewritten, events_original, events_rewritten
FROM candidates
