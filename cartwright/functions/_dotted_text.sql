-- The last eight hexadecimal digits as four dotted decimals.
array_to_string(
    list_transform(regexp_extract_all(right($value, 8), '..'), lambda byte: ('0x' || byte)::INT),
    '.'
)
