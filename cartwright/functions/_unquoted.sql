-- A JSON string's content, and any other value as compact JSON.
coalesce({{string_value $value}}, {{compact $value}})
