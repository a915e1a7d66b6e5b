"""Reader for headerless, unquoted UTF-8 CSV files of ``email,city``.

The files are read as plain text. Spark's CSV reader would convert empty fields to nulls and skip
blank lines, whereas here only ``\\N`` means null and every line must be accounted for.

Spark ignores file names that start with a dot or an underscore, cannot open names containing a
colon, and infers compression from suffixes such as ``.gz``. Files with arbitrary names are
therefore stored under the path returned by ``escape_path`` and read with ``escaped_names``.
"""

import re
from itertools import islice

from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader

from cartwright.errors import JobError
from cartwright.sources.files import StorageFolder

NULL_MARKER = "\\N"

_UNREADABLE_PATH_PATTERN = re.compile(r"(^|/)[._]|:|\._COPYING_(/|\Z)")
_EMPTY_NAME_PLACEHOLDER = "%--"
_MAX_PATHS_IN_ERROR = 10


def escape_path(path: Column) -> Column:
    """Percent-encode the characters in a path that are special to Spark or the file system."""
    for char in "%:\\*?[]{}\0":
        path = F.replace(path, F.lit(char), F.lit(f"%{ord(char):02X}"))
    segment_start = "(?<![^/])"
    path = F.regexp_replace(path, rf"{segment_start}\.|\.(?!csv\z)", "%2E")
    path = F.regexp_replace(path, f"{segment_start}_", "%5F")
    return F.regexp_replace(path, f"{segment_start}(?![^/])", _EMPTY_NAME_PLACEHOLDER)


def require_readable_files(spark: SparkSession, input_dir: str) -> None:
    """Raise a ``JobError`` listing files in the directory that Spark would skip, if any."""
    unreadable_paths = filter(
        _UNREADABLE_PATH_PATTERN.search, StorageFolder(spark, input_dir).file_paths()
    )
    if sample_paths := sorted(islice(unreadable_paths, _MAX_PATHS_IN_ERROR)):
        raise JobError(
            f"Rename or escape these files, which Spark cannot read: {', '.join(sample_paths)}"
        )


def read_lines(
    reader: DataFrameReader | DataStreamReader,
    input_dir: str,
    escaped_names: bool = False,
) -> DataFrame:
    """Recursively read all lines as ``file_path`` and ``raw_line``, in batch or streaming mode.

    Line feed is the only line separator. A single byte order mark at the start of a file is
    stripped.
    """
    lines_df = reader.schema("raw_line string").text(
        input_dir, lineSep="\n", recursiveFileLookup=True
    )
    path = _percent_decode(F.col("_metadata.file_path"))
    if escaped_names:
        path = _percent_decode(F.replace(path, F.lit(_EMPTY_NAME_PLACEHOLDER)))
    return lines_df.select(path.alias("file_path"), "raw_line")


def with_user_fields(lines_df: DataFrame) -> DataFrame:
    """Add the columns ``email`` (first field, unmodified) and ``city`` (second field, cleaned)."""
    tokens = F.split("raw_line", ",", 3)
    return lines_df.withColumns(
        {"email": tokens[0], "city": clean_last_field(F.get(tokens, 1))}
    )


def clean_last_field(text: Column) -> Column:
    """Strip trailing carriage returns left by CRLF files, then convert the null marker to null."""
    return F.nullif(F.rtrim(text, F.lit("\r")), F.lit(NULL_MARKER))


def target_table(file_path: Column) -> Column:
    """Return a file's target table name, which is the file name up to the first dot."""
    return F.substring_index(F.substring_index(file_path, "/", -1), ".", 1)


def _percent_decode(path: Column) -> Column:
    # Plus signs in paths are literal, so escape them or url_decode would turn them into spaces.
    return F.url_decode(F.replace(path, F.lit("+"), F.lit("%2B")))
