-- A JSON array's elements, or any other value as a list of one.
CASE
    WHEN json_type($value) = 'ARRAY' THEN json_extract($value, '$[*]')
    WHEN ($value) IS NOT NULL THEN [($value)]
END
