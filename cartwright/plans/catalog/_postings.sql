-- The catalogue's index entries, and what each adds to a score.
{{searchable_products}},
occurrences AS (
    SELECT
        id AS product_id,
        unnest({{terms concat_ws(' ', title, description, search_properties)}}) AS term
    FROM searchable_products
),
postings AS (
    SELECT term, product_id, count(*) AS tf, count(*) OVER (PARTITION BY term) AS df
    FROM occurrences
    GROUP BY term, product_id
),
term_scores AS (
    SELECT
        *,
        tf * log10(coalesce(nullif((SELECT count(*) FROM shop_products) / df, 1), 1.0001)) ** 2
            AS term_score
    FROM postings
)
