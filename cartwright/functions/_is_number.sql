-- Whether a JSON value is a number.
json_type($value) IN ('UBIGINT', 'BIGINT', 'DOUBLE')
