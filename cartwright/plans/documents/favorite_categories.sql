WITH lists AS (
    SELECT id, full_name, json_extract(preferences, '$.favorite_categories[*]') AS favorites
    FROM shop_customers
),
elements AS (
    SELECT *, unnest(favorites) AS favorite, generate_subscripts(favorites, 1) AS place FROM lists
)
SELECT
    id AS customer_id,
    place::INT AS element_no,
    full_name,
    CASE WHEN json_type(favorite) NOT IN ('NULL', 'ARRAY', 'OBJECT') THEN {{unquoted favorite}} END
        AS category
FROM elements
