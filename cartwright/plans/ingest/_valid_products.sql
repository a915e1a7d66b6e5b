-- The rows of product_intake that break no rule.
valid_products AS (
    SELECT * REPLACE ({{fold category}} AS category, try_cast(price AS DECIMAL(10, 2)) AS price)
    FROM product_intake
    WHERE length(sku) <= 32
        AND length(title) <= 160
        AND coalesce(strlen(description), 0) <= 65535
        AND {{fold category}} IN ('electronics', 'home', 'books', 'food', 'digital')
        AND (tags = '' OR list_has_all(
            ['fragile', 'discount', 'new', 'digital', 'heavy'], string_split({{fold tags}}, ',')
        ))
        AND regexp_full_match(price, '\d{1,8}(\.\d{1,2})?')
        AND coalesce(weight_grams, 0) BETWEEN 0 AND 16777215
        AND stock_quantity BETWEEN 0 AND 4294967295
        AND is_digital IS NOT NULL
        AND (coalesce(manufactured_year, 0) = 0 OR manufactured_year BETWEEN 1901 AND 2155)
        AND CASE WHEN {{is_object attributes}}
            THEN coalesce(length({{unquoted attributes -> 'color'}}), 0) <= 32 END
)
