-- JSON text without spaces, with sorted keys and no trailing decimal zeros.
regexp_replace(json_normalize($value)::VARCHAR, '("(?:[^"\\]|\\.)*")|\.0\b', '\1', 'g')
