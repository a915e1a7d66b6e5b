-- DuckDB's name for a JSON type as the census writes it.
CASE
    WHEN $value IN ('UBIGINT', 'BIGINT', 'DOUBLE') THEN 'NUMBER'
    WHEN $value = 'VARCHAR' THEN 'STRING'
    ELSE $value
END
