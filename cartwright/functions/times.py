"""Date and time helpers. Calendar logic uses UTC regardless of the session time zone."""

from dataclasses import dataclass
from datetime import datetime, timezone

from pyspark.sql import Column
from pyspark.sql import functions as F

from cartwright.functions.text import is_full_match

MICROS_PER_SECOND = 1_000_000
SECONDS_PER_HOUR = 3_600
SECONDS_PER_DAY = 86_400


def timestamp_literal(value: datetime, data_type: str = "timestamp") -> Column:
    """Build a ``timestamp`` or ``timestamp_ntz`` literal. Naive datetimes are treated as UTC."""
    utc_value = (
        value.astimezone(timezone.utc)
        if value.tzinfo
        else value.replace(tzinfo=timezone.utc)
    )
    return F.lit(utc_value.isoformat()).cast(data_type)


def resolve_batch_time(now: datetime | None = None) -> datetime:
    """Return the batch timestamp, fixed once per run so that task retries write the same value."""
    return now or datetime.now(timezone.utc)


@dataclass(frozen=True)
class Period:
    """A half-open time interval from ``start`` (inclusive) to ``end`` (exclusive)."""

    start: datetime
    end: datetime

    @classmethod
    def month(cls, year: int, month: int) -> "Period":
        """Create a period covering one calendar month."""
        return cls(
            datetime(year, month, 1), datetime(year + month // 12, month % 12 + 1, 1)
        )

    def contains(self, instant: Column) -> Column:
        """Check whether a timestamp is in the period. Supports Parquet predicate pushdown."""
        return (instant >= timestamp_literal(self.start)) & (
            instant < timestamp_literal(self.end)
        )


def utc_date(instant: Column) -> Column:
    """Return the timestamp's UTC date."""
    return F.date_from_unix_date(
        F.floor(F.unix_seconds(instant) / SECONDS_PER_DAY).cast("int")
    )


def utc_month(instant: Column) -> Column:
    """Return the first day of the timestamp's UTC month."""
    return F.trunc(utc_date(instant), "month")


def utc_hour(instant: Column) -> Column:
    """Truncate the timestamp to the start of its UTC hour."""
    seconds = F.unix_seconds(instant)
    return F.timestamp_seconds(seconds - F.pmod(seconds, SECONDS_PER_HOUR))


def micros_between(start: Column | str, end: Column | str) -> Column:
    """Return the exact number of microseconds from ``start`` to ``end``."""
    return F.unix_micros(end) - F.unix_micros(start)


def parse_date(text: Column) -> Column:
    """Parse a ``yyyy-MM-dd`` date; null for any other format or an invalid calendar date."""
    return F.when(
        is_full_match(text, r"(?!0000)\d{4}-\d\d-\d\d"), text.try_cast("date")
    )


def is_time_of_day(text: Column) -> Column:
    """Check whether the text is a valid ``HH:mm:ss`` time. This format sorts chronologically."""
    return is_full_match(text, r"([01]\d|2[0-3]):[0-5]\d:[0-5]\d")


def second_of_day(time_of_day: Column) -> Column:
    """Convert an ``HH:mm:ss`` time to seconds since midnight; null for invalid input."""
    hours, minutes, seconds = (
        time_of_day.substr(pos, 2).try_cast("int") for pos in (1, 4, 7)
    )
    return F.when(
        is_time_of_day(time_of_day), hours * SECONDS_PER_HOUR + minutes * 60 + seconds
    )
