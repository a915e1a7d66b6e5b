-- Each customer's favourites once 'books' has been added.
old_favorites AS (
    SELECT id, preferences, preferences -> 'favorite_categories' AS favorites FROM shop_customers
),
new_favorites AS (
    SELECT
        id AS customer_id,
        preferences,
        coalesce(NOT list_contains({{strings_in favorites}}, 'books'), false) AS changed,
        if(changed, to_json(list_append({{as_list favorites}}, '"books"'::JSON)), favorites)
            AS afterwards
    FROM old_favorites
)
