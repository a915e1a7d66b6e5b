WITH flagged AS (
    SELECT
        id,
        sku,
        title,
        contains({{fold title}}, 'mechanical') AS in_title,
        coalesce(contains({{fold description}}, 'mechanical'), false) AS in_description,
        EXISTS (
            FROM json_tree(attributes) AS node WHERE {{string_value node.value}} = 'mechanical'
        ) AS in_attributes
    FROM shop_products
)
SELECT * FROM flagged WHERE in_title OR in_description OR in_attributes
