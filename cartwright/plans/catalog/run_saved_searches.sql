WITH {{postings}},
wanted AS (SELECT DISTINCT search_id, unnest({{terms query_text}}) AS term FROM saved_searches),
scores AS (
    SELECT search_id, product_id, sum(term_score) AS score
    FROM wanted
    JOIN term_scores USING (term)
    GROUP BY ALL
)
SELECT
    search_id,
    (row_number() OVER (PARTITION BY search_id ORDER BY round(score, 6) DESC, product_id))::INT
        AS pos,
    product_id,
    score
FROM scores
QUALIFY pos <= 10
