-- A JSON string's content; null for any other value.
CASE WHEN json_type($value) = 'VARCHAR' THEN json_extract_string($value, '$') END
