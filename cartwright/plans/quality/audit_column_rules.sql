WITH customer_rules AS (
    SELECT
        row_id,
        CASE
            WHEN public_code IS NULL THEN 'required'
            WHEN length(public_code) > 12 THEN 'length'
        END AS public_code,
        CASE WHEN email IS NULL THEN 'required' WHEN length(email) > 320 THEN 'length' END AS email,
        CASE WHEN length(phone) > 11 THEN 'length' END AS phone,
        CASE WHEN full_name IS NULL THEN 'required' WHEN length(full_name) > 160 THEN 'length' END
            AS full_name,
        CASE WHEN birth_date IS NOT NULL AND NOT {{is_date birth_date}} THEN 'format' END
            AS birth_date,
        CASE WHEN rating IS NULL THEN 'required' WHEN rating NOT BETWEEN 0 AND 255 THEN 'range' END
            AS rating,
        CASE WHEN preferences IS NULL THEN 'required' END AS preferences
    FROM customer_intake
),
product_rules AS (
    SELECT
        row_id,
        CASE WHEN sku IS NULL THEN 'required' WHEN length(sku) > 32 THEN 'length' END AS sku,
        CASE WHEN title IS NULL THEN 'required' WHEN length(title) > 160 THEN 'length' END AS title,
        CASE WHEN strlen(description) > 65535 THEN 'length' END AS description,
        CASE WHEN category IS NULL THEN 'required' END AS category,
        CASE WHEN tags IS NULL THEN 'required' END AS tags,
        CASE
            WHEN price IS NULL THEN 'required'
            WHEN NOT regexp_full_match(price, '-?\d{1,8}(\.\d{1,2})?') THEN 'format'
        END AS price,
        CASE WHEN weight_grams NOT BETWEEN 0 AND 16777215 THEN 'range' END AS weight_grams,
        CASE
            WHEN stock_quantity IS NULL THEN 'required'
            WHEN stock_quantity NOT BETWEEN 0 AND 4294967295 THEN 'range'
        END AS stock_quantity,
        CASE WHEN is_digital IS NULL THEN 'required' END AS is_digital,
        CASE
            WHEN manufactured_year <> 0 AND manufactured_year NOT BETWEEN 1901 AND 2155 THEN 'range'
        END AS manufactured_year,
        CASE WHEN attributes IS NULL THEN 'required' END AS attributes
    FROM product_intake
)
SELECT 'customer_intake' AS table_name, row_id, column_name, rule_name
FROM customer_rules UNPIVOT (rule_name FOR column_name IN (COLUMNS(* EXCLUDE (row_id))))
UNION ALL
SELECT 'product_intake', row_id, column_name, rule_name
FROM product_rules UNPIVOT (rule_name FOR column_name IN (COLUMNS(* EXCLUDE (row_id))))
