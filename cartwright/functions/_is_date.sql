-- Whether text is a real date written yyyy-MM-dd.
(
    regexp_full_match($value, '\d{4}-\d\d-\d\d')
    AND coalesce(year(try_cast($value AS DATE)) >= 1, false)
)
