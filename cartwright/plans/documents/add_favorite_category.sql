WITH {{new_favorites}},
patched AS (
    SELECT
        *,
        json_merge_patch(preferences, json_object('favorite_categories', afterwards)) AS document
    FROM new_favorites
)
SELECT
    customer_id,
    changed,
    {{compact afterwards}} AS favorite_categories,
    if(changed, {{compact document}}, preferences) AS preferences
FROM patched
