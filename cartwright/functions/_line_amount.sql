-- A line's discounted amount in whole cents.
round(
    $value.quantity::DECIMAL(20, 0) * $value.unit_price * (100 - $value.discount_percent) * 0.01,
    2
)
