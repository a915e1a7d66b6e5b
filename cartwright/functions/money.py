"""Monetary arithmetic. Amounts are always decimals and are never converted to doubles."""

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

PRICE_TYPE = "decimal(10,2)"
AMOUNT_TYPE = "decimal(12,2)"
TOTAL_TYPE = "decimal(22,2)"

CENT = Decimal("0.01")
SPEND_PER_POINT = 100


def line_amount(
    quantity: Column, unit_price: Column, discount_percent: Column
) -> Column:
    """Compute the discounted amount, rounded half up to cents; null on ``AMOUNT_TYPE`` overflow."""
    gross = quantity * unit_price
    discounted = F.round(gross * (100 - discount_percent) * F.lit(Decimal("0.01")), 2)
    # Fast path: most lines have no discount, and wide decimal arithmetic costs more than the scan.
    undiscounted = F.when(discount_percent == 0, gross.try_cast(AMOUNT_TYPE))
    return undiscounted.otherwise(discounted.try_cast(AMOUNT_TYPE))


def total(amount: Column | str) -> Column:
    """Return an aggregate expression for the exact sum of the amounts, or 0 if there are none."""
    return F.coalesce(F.sum(amount), F.lit(0)).cast(TOTAL_TYPE)


def loyalty_points(order_total: Column) -> Column:
    """Compute the loyalty points earned by an order."""
    return F.floor(order_total / SPEND_PER_POINT).cast("bigint")
