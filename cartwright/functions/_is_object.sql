-- Whether text is a JSON object; false for null.
coalesce(CASE WHEN json_valid($value) THEN json_type($value) = 'OBJECT' END, false)
