WITH {{paid_lines}}
SELECT month_start, count(*) AS lines_count, sum(amount)::DECIMAL(22, 2) AS revenue
FROM paid_lines
GROUP BY month_start
