-- The distinct strings that a JSON value is or directly holds.
list_distinct(list_transform({{as_list $value}}, lambda each_one: {{string_value each_one}}))
