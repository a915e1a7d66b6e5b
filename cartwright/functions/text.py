"""Text comparison and search helpers: case- and accent-insensitive, but whitespace-sensitive."""

import unicodedata
from collections.abc import Iterable
from functools import cache

from pyspark.sql import Column
from pyspark.sql import functions as F

MIN_TERM_LENGTH = 3
MAX_TERM_LENGTH = 84

# Words that are too common to index. Shorter ones are already excluded by MIN_TERM_LENGTH.
STOP_WORDS = "about are com for from how that the this und was what when where who will with www".split()

_LAST_ACCENTED_CODE_POINT = 0x1FFFF

# Sigma is the only letter whose lowercase depends on its position in a word, so fold to one form.
_FINAL_SIGMA, _SIGMA = "ς", "σ"


def fold_string(text: str) -> str:
    """Lowercase a Python string (e.g. a job argument) and strip its accents, matching ``fold``."""
    decomposed = unicodedata.normalize(
        "NFD", text.lower().replace(_FINAL_SIGMA, _SIGMA)
    )
    unaccented = "".join(
        char for char in decomposed if not unicodedata.category(char).startswith("M")
    )
    return unicodedata.normalize("NFC", unaccented)


@cache
def _build_accent_translation() -> tuple[str, str]:
    """Build ``F.translate`` arguments that map lowercase precomposed characters to their bases."""
    base_by_char = {_FINAL_SIGMA: _SIGMA}
    for char in map(chr, range(_LAST_ACCENTED_CODE_POINT + 1)):
        if unicodedata.decomposition(char) and char == char.lower():
            base = fold_string(char)
            if len(base) == 1 < len(unicodedata.normalize("NFD", char)):
                base_by_char[char] = base
    return "".join(base_by_char), "".join(base_by_char.values())


def fold(text: Column) -> Column:
    """Lowercase the text and strip its accents, whether precomposed or combining.

    The result is a plain string, so unlike a collated one it can be stored, hash-joined and used
    for data skipping with Parquet statistics. ASCII text bypasses the accent handling.
    """
    lowered = F.lower(text)
    unaccented = F.translate(lowered, *_build_accent_translation())
    is_ascii = F.octet_length(text) == F.length(text)
    return F.when(is_ascii, lowered).otherwise(
        F.regexp_replace(unaccented, r"\p{M}+", "")
    )


def is_any_of(text: Column, values: Iterable[str]) -> Column:
    """Check whether the text equals one of the values, ignoring case and accents."""
    return fold(text).isin([fold_string(value) for value in values])


def is_full_match(text: Column, pattern: str) -> Column:
    """Check whether the pattern matches the entire text, including any trailing newline."""
    return text.rlike(rf"\A(?:{pattern})\z")


def words(text: Column) -> Column:
    """Tokenize the text into words of at least ``MIN_TERM_LENGTH`` characters.

    A word is a run of letters, combining marks, digits and underscores.
    """
    word_pattern = r"[\w\p{L}\p{M}\p{N}]" + f"{{{MIN_TERM_LENGTH},}}+"
    return F.regexp_extract_all(text, F.lit(word_pattern), 0)


def is_indexable_term(folded_word: Column) -> Column:
    """Check whether a word is within the term length limits and is not a stop word."""
    has_valid_length = F.length(folded_word).between(MIN_TERM_LENGTH, MAX_TERM_LENGTH)
    return has_valid_length & ~folded_word.isin(STOP_WORDS)
