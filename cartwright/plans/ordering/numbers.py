"""Generate ids and order numbers from row position, so that task retries are deterministic."""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartwright.errors import IntegrityError
from cartwright.functions.text import fold
from cartwright.model.shop import ORDER_EVENTS, ORDER_ITEMS, ORDERS
from cartwright.model.table import Table, fields
from cartwright.operators.frames import union_with_missing_columns
from cartwright.operators.ordered import NumberedRows, with_row_number
from cartwright.sources.warehouse import Shop

# Order number format: a prefix followed by a zero-padded, fixed-width serial.
ORDER_NUMBER_PREFIX = "ORD-"
ORDER_NUMBER_DIGITS = 10


class Counters(NamedTuple):
    """High-water marks for order, line and event ids and for the order number serial."""

    order_id: int
    line_id: int
    event_id: int
    serial: int

    def after(self, orders_count: int, lines_count: int) -> "Counters":
        """Return the counters advanced by the given numbers of orders (one event each) and lines."""
        return Counters(
            order_id=self.order_id + orders_count,
            line_id=self.line_id + lines_count,
            event_id=self.event_id + orders_count,
            serial=min(self.serial + orders_count, 10**ORDER_NUMBER_DIGITS - 1),
        )


COUNTERS = Table(
    "placement_counters",
    fields(**dict.fromkeys(Counters._fields, "bigint")),
    built_from=(ORDERS, ORDER_ITEMS, ORDER_EVENTS),
)
"""Counters saved by the last placement run, so the next run avoids three full table scans."""


def read_counters(shop: Shop) -> Counters:
    """Read the saved counters, or recompute them from the source tables if missing or stale.

    Ids continue from the stored maximum. The serial never decreases, even when orders are deleted.
    """
    saved = shop.read(COUNTERS).first() if shop.is_published(COUNTERS) else None
    if shop.is_current(COUNTERS):
        return Counters(*saved)
    orders, lines, events = map(shop.read, COUNTERS.built_from)
    used_ids = union_with_missing_columns(
        orders.select(F.col("id").alias("order_id"), _parse_serial().alias("serial")),
        lines.select(F.col("id").alias("line_id")),
        events.select(F.col("id").alias("event_id")),
    )
    computed = Counters(
        *used_ids.agg(*(F.zeroifnull(F.max(name)) for name in Counters._fields)).first()
    )
    return (
        computed._replace(serial=max(computed.serial, saved.serial))
        if saved
        else computed
    )


def with_order_numbers(
    numbered_orders: NumberedRows, counters: Counters, issued_numbers: DataFrame
) -> DataFrame:
    """Add an unused ``order_number`` to orders that have a 1-based row number in ``pos``.

    Numbers continue after the highest issued one. If that would overflow the serial, the lowest
    unused numbers are assigned instead.
    """
    new_orders, count = numbered_orders
    if counters.serial + count < 10**ORDER_NUMBER_DIGITS:
        return new_orders.withColumn(
            "order_number", _format_order_number(F.col("pos") + counters.serial)
        )

    used_serials = issued_numbers.select(_parse_serial().alias("serial")).dropna()
    candidate_count = used_serials.count() + count
    if candidate_count > 10**ORDER_NUMBER_DIGITS:
        raise IntegrityError(f"Fewer than {count} order numbers are free")
    candidates = issued_numbers.sparkSession.range(candidate_count).toDF("serial")
    unused_serials = with_row_number(
        candidates.join(used_serials, "serial", "left_anti"), ["serial"]
    )
    order_numbers = unused_serials.select(
        "pos", _format_order_number(F.col("serial")).alias("order_number")
    )
    return new_orders.join(order_numbers, "pos")


def _parse_serial() -> Column:
    """Extract the serial from ``order_number``, or return null if the format does not match."""
    pattern = rf"\A{ORDER_NUMBER_PREFIX.lower()}(\d{{{ORDER_NUMBER_DIGITS}}})\z"
    digits = F.regexp_extract(fold(F.col("order_number")), pattern, 1)
    return F.nullif(digits, F.lit("")).cast("bigint")


def _format_order_number(serial: Column) -> Column:
    return F.concat(
        F.lit(ORDER_NUMBER_PREFIX),
        F.lpad(serial.cast("string"), ORDER_NUMBER_DIGITS, "0"),
    )
