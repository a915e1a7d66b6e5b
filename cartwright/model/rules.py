"""Column-level validation rules."""

from collections.abc import Sequence

from pyspark.sql import functions as F

from cartwright.functions.labels import normalize_labels, find_unknown_labels
from cartwright.functions.text import fold, is_any_of, is_full_match
from cartwright.functions.times import is_time_of_day, parse_date
from cartwright.model.table import Rule

REQUIRED = Rule("required", lambda value: value.isNotNull())
YEAR = Rule("range", lambda year: (year == 0) | year.between(1901, 2155))
DATE_TEXT = Rule("format", lambda text: text.isNull() | parse_date(text).isNotNull())
TIME_TEXT = Rule("format", is_time_of_day)
PRICE_TEXT = Rule("format", lambda text: is_full_match(text, r"-?\d{1,8}(\.\d{1,2})?"))
NO_SIGN = Rule("sign", lambda text: ~text.startswith("-"))


def max_characters(limit: int) -> Rule:
    """Require at most ``limit`` code points, including whitespace."""
    return Rule("length", lambda text: F.length(text) <= limit)


def max_bytes(limit: int) -> Rule:
    """Require at most ``limit`` bytes, measuring strings as UTF-8."""
    return Rule("length", lambda value: F.octet_length(value) <= limit)


def unsigned(bits: int) -> Rule:
    """Require a value that fits in an unsigned integer of the given bit width."""
    return Rule("range", lambda number: number.between(0, 2**bits - 1))


def one_of(labels: Sequence[str]) -> Rule:
    """Require one of the allowed labels, stored in its canonical form."""
    return Rule("label", lambda text: is_any_of(text, labels), stored_as=fold)


def set_of(labels: Sequence[str]) -> Rule:
    """Require comma-separated allowed labels, stored deduplicated and in declaration order."""
    return Rule(
        "label",
        lambda text: F.array_size(find_unknown_labels(text, labels)) == 0,
        stored_as=lambda text: F.array_join(normalize_labels(text, labels), ","),
    )
