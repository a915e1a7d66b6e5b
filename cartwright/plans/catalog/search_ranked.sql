WITH {{postings}},
scores AS (
    SELECT product_id AS id, sum(term_score) AS score
    FROM term_scores
    WHERE term IN ('mechanical', 'backlight')
    GROUP BY product_id
)
SELECT id, row_number() OVER (ORDER BY round(score, 6) DESC, id) AS pos, sku, title, score
FROM scores
JOIN shop_products USING (id)
