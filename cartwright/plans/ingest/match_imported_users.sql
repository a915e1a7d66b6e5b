WITH {{user_lines}}
SELECT
    customer.id AS customer_id,
    customer.email,
    count(*) AS lines_count,
    count(DISTINCT file_path) AS files_count,
    last(city ORDER BY file_path, line_no) FILTER (city <> '') AS city
FROM shop_customers AS customer
JOIN user_lines ON {{fold customer.email}} = {{fold user_lines.email}}
GROUP BY ALL
