WITH valid AS (
    SELECT *, {{fold public_code}} AS code_key, {{fold email}} AS email_key
    FROM customer_intake
    WHERE length(public_code) <= 12
        AND length(email) <= 320
        AND coalesce(length(phone), 0) <= 11
        AND length(full_name) <= 160
        AND rating BETWEEN 0 AND 5
        AND (birth_date IS NULL OR {{is_date birth_date}})
        AND {{is_object preferences}}
),
free AS (
    FROM valid
    QUALIFY row_id = min(row_id) OVER (PARTITION BY code_key)
        AND row_id = min(row_id) OVER (PARTITION BY email_key)
        AND code_key NOT IN (SELECT {{fold public_code}} FROM shop_customers)
        AND email_key NOT IN (SELECT {{fold email}} FROM shop_customers)
),
loaded AS (
    SELECT
        row_id,
        (SELECT coalesce(max(id), 0) FROM shop_customers) + row_number() OVER (ORDER BY row_id)
            AS id,
        email,
        try_cast(birth_date AS DATE) AS birth_date,
        0::BIGINT AS loyalty_points,
        true AS is_active
    FROM free
)
SELECT
    row_id,
    CASE WHEN id IS NOT NULL THEN 'loaded' WHEN code_key IS NULL THEN 'invalid' ELSE 'duplicate' END
        AS outcome,
    loaded.* EXCLUDE (row_id)
FROM customer_intake
LEFT JOIN valid USING (row_id)
LEFT JOIN loaded USING (row_id)
