-- Products with their search_properties.
searchable_products AS (
    SELECT
        *,
        coalesce(array_to_string(
            list_transform(
                [
                    'color', 'material', 'features', 'warranty_months', 'duration_hours',
                    'access_days'
                ],
                lambda name: {{unquoted json_extract(attributes, '$.' || name)}}
            ),
            ' '
        ), '') AS search_properties
    FROM shop_products
)
