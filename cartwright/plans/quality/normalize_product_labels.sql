WITH split AS (
    SELECT
        row_id,
        {{fold category}} AS category,
        if(tags = '', [], string_split(tags, ',')) AS pieces,
        ['electronics', 'home', 'books', 'food', 'digital'] AS categories,
        ['fragile', 'discount', 'new', 'digital', 'heavy'] AS labels
    FROM product_intake
)
SELECT
    row_id,
    CASE WHEN category IS NOT NULL THEN coalesce(list_position(categories, category), 0) END
        AS category_no,
    categories[list_position(categories, category)] AS category,
    CASE WHEN pieces IS NOT NULL THEN list_filter(
        labels, lambda tag: list_contains(list_transform(pieces, lambda piece: {{fold piece}}), tag)
    ) END AS tags,
    list_filter(
        pieces,
        lambda piece, place: NOT list_contains(labels, {{fold piece}})
            AND list_position(pieces, piece) = place
    ) AS unknown_tags
FROM split
