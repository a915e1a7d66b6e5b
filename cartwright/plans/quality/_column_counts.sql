-- Rows, nulls and distinct values for every column of the given relation.
SELECT
    'shop_$value' AS table_name,
    column_name,
    counts[1] AS row_count,
    counts[1] - counts[2] AS null_count,
    counts[3] AS distinct_count
FROM (SELECT [count(*), count(COLUMNS(*)), count(DISTINCT COLUMNS(*))] FROM $value)
UNPIVOT (counts FOR column_name IN (COLUMNS(*)))
