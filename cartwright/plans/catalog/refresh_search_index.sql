WITH {{searchable_products}},
edits AS (
    SELECT
        stored.id AS product_id,
        concat_ws(' ', stored.title, stored.description, search_properties) AS old_text,
        concat_ws(' ', batch.title, batch.description, search_properties) AS new_text
    FROM searchable_products AS stored
    JOIN product_intake AS batch ON {{fold stored.sku}} = {{fold batch.sku}}
    WHERE batch.title IS NOT NULL
    QUALIFY row_id = max(row_id) OVER (PARTITION BY stored.id)
),
occurrences AS (
    SELECT product_id, unnest({{terms old_text}}) AS term, false AS is_new FROM edits
    UNION ALL
    SELECT product_id, unnest({{terms new_text}}), true FROM edits
)
SELECT term, product_id, count(*) FILTER (NOT is_new) AS old_tf, count(*) FILTER (is_new) AS new_tf
FROM occurrences
GROUP BY term, product_id
HAVING old_tf <> new_tf
