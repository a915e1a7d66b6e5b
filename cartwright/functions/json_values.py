"""Helpers for JSON columns, which are stored as strings and parsed to Spark variants for querying.

Functions that take ``text`` operate on the raw JSON string. Functions that take ``value`` operate
on a variant, where SQL null means "missing" and is distinct from JSON null.
"""

import json
import re
from collections.abc import Callable
from functools import cache

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartwright.functions.evaluation import evaluate_once

_STRING_TOKEN = r'"(?:[^"\\]++|\\.)*+"'

# Scalar tokens and whitespace, exactly as defined by the JSON grammar.
_SCALAR_TOKEN = (
    r'"(?:[^"\\\x00-\x1f]++|\\["\\/bfnrt]|\\u[0-9a-fA-F]{4})*+"'
    r"|-?(?:0|[1-9]\d*+)(?:\.\d++)?+(?:[eE][-+]?\d++)?+|true|false|null"
)
_WHITESPACE = " \t\r\n"

_PARSER_LIMIT = 1_000
"""Spark's parser limit on nesting depth and number length. Shorter input can never exceed it."""

_HIGH, _LOW = r"\\ud[89ab]..", r"\\ud[c-f].."
_LOSSY_PARSE_PATTERN = (
    rf"(?i)\de[-+]?\d\d|[\d.]{{16}}e|[\d.]{{38}}|{_HIGH}(?!{_LOW})|(?<!{_HIGH}){_LOW}"
)
"""Matches numbers that could lose precision in a variant, and unpaired surrogates."""


def is_valid_json(text: Column) -> Column:
    """Check whether the text is exactly one JSON value; null for null input.

    Spark's parser stops after the first value and ignores trailing content. To detect this, the
    text is wrapped in an array with its own hash appended as a sentinel. The sentinel is parsed
    as the second element only if the text contains a single value and nothing else.
    """
    sentinel = F.xxhash64(text).cast("string")
    wrapped = F.try_parse_json(
        F.concat(F.lit("["), text, F.lit(","), sentinel, F.lit("]"))
    )
    is_parseable = F.try_variant_get(wrapped, "$[1]", "string").eqNullSafe(sentinel)
    is_valid_large_json = _may_exceed_parser_limit(text) & _matches_json_grammar(text)
    return F.when(text.isNotNull(), is_parseable | is_valid_large_json)


def _may_exceed_parser_limit(text: Column) -> Column:
    return F.octet_length(text) >= _PARSER_LIMIT


def _matches_json_grammar(text: Column) -> Column:
    """Validate JSON syntax with a slower check that has no depth or length limit.

    Scalars and empty containers are reduced to ``v``, a brace followed by a key to ``(``, and a
    comma followed by a key to ``;``. Token order can then be validated with a regex. Brackets must
    also balance, with each separator treated as closing and reopening a container of its type.
    """
    structure = text
    for pattern, replacement in (
        (_STRING_TOKEN, '"'),
        (r"[^\[\]{},:\"\s]++", "v"),
        (r"\s++", ""),
        (r'\{\}|\[\]|"(?!:)', "v"),
        (r'\{":', "("),
        (',":', ";"),
    ):
        structure = F.regexp_replace(structure, pattern, replacement)
    brackets = F.regexp_replace(F.regexp_replace(structure, ",", "]["), ";", "}(")

    def update_stack(stack: Column, bracket: Column) -> Column:
        pushed = F.concat(bracket, stack)
        closes_pair = pushed.substr(1, 2).isin("][", "}(")
        return F.when(closes_pair, F.substr(stack, F.lit(2))).otherwise(pushed)

    return (
        text.rlike(rf"\A(?:(?:{_SCALAR_TOKEN})(?![-\w])|[\[\]{{}},:{_WHITESPACE}])*+\z")
        & structure.rlike(r"\A(?:[\[(]*+v[\]}]*+(?:[,;](?!\z)|\z))++\z")
        & (
            F.aggregate(
                F.split(F.translate(brackets, "v", ""), ""), F.lit(""), update_stack
            )
            == ""
        )
    )


def is_object_text(text: Column) -> Column:
    """Check whether the text is a JSON object; null for null input."""
    return (_first_non_whitespace_char(text) == "{") & is_valid_json(text)


def is_json_array(text: Column) -> Column:
    """Check whether the text is a JSON array; null for null input."""
    return (_first_non_whitespace_char(text) == "[") & is_valid_json(text)


def top_level_type(text: Column) -> Column:
    """Return the type of the top-level JSON value, or ``MISSING`` or ``MALFORMED``."""
    first_char = _first_non_whitespace_char(text)
    return (
        F.when(text.isNull(), "MISSING")
        .when(~is_valid_json(text), "MALFORMED")
        .when(first_char == "{", "OBJECT")
        .when(first_char == "[", "ARRAY")
        .when(first_char == '"', "STRING")
        .when(first_char.isin("t", "f"), "BOOLEAN")
        .when(first_char == "n", "NULL")
        .otherwise("NUMBER")
    )


def _first_non_whitespace_char(text: Column) -> Column:
    return F.ltrim(text, F.lit(_WHITESPACE)).substr(1, 1)


def may_contain_string(text: Column, string: str) -> Column:
    """Prefilter without parsing; false only if the JSON cannot contain the string, even escaped."""
    return text.contains(string) | text.contains("\\")


def with_json_fields(df: DataFrame, column: str, **paths: str) -> DataFrame:
    """Add a column for each dotted path in a JSON column, parsing each document once.

    If a valid document exceeds the parser's limits, only the requested values are parsed.
    """
    text = F.col(column)

    def parse_next(acc: Column, keys: Column) -> Column:
        needs_fallback = (
            F.get(acc, 0).isNull()
            & _may_exceed_parser_limit(text)
            & _matches_json_grammar(text)
        )
        value = F.when(
            (F.size(keys) == 0) | needs_fallback, _parse_json_fragment(text, keys)
        )
        return F.concat(acc, F.array(value))

    root_and_field_paths = F.array(
        F.array(), *(F.lit(path.split(".")) for path in paths.values())
    )
    values = F.aggregate(
        root_and_field_paths, F.array().cast("array<variant>"), parse_next
    )
    field_columns = {
        name: F.coalesce(
            get_variant_field(F.col("_values")[0], path), F.col("_values")[index]
        )
        for index, (name, path) in enumerate(paths.items(), start=1)
    }
    return (
        df.withColumn("_values", evaluate_once(values))
        .withColumns(field_columns)
        .drop("_values")
    )


def extract_json_field(text: Column, path: str) -> Column:
    """Extract the value at a dotted path of a JSON document as a variant."""
    document = F.try_parse_json(text)
    keys = F.lit(path.split("."))
    needs_fallback = (
        _may_exceed_parser_limit(text) & document.isNull() & _matches_json_grammar(text)
    )
    return F.when(needs_fallback, _parse_json_fragment(text, keys)).otherwise(
        get_variant_field(document, path)
    )


def _parse_json_fragment(text: Column, keys: Column) -> Column:
    """Parse only the value at the given key path, or the whole document if the path is empty."""

    def extract_child(parent: Column, key: Column) -> Column:
        return _apply_to_field_span(
            parent, key, lambda pos, length: F.when(pos > 1, parent.substr(pos, length))
        )

    return F.try_parse_json(F.aggregate(keys, text, extract_child))


def parse_json_array(text: Column) -> Column:
    """Parse a JSON array into an array of variants; null unless the text is exactly one array."""
    return F.when(is_json_array(text), get_variant_elements(F.try_parse_json(text)))


def get_variant_field(value: Column, path: str) -> Column:
    """Return the value at a dotted path; null if the path is missing or traverses a non-object."""
    return F.try_variant_get(value, f"$.{path}", "variant")


def get_variant_elements(value: Column) -> Column:
    """Return an array's elements as variants; null for non-arrays."""
    return F.try_variant_get(value, "$", "array<variant>")


def coerce_to_array(value: Column) -> Column:
    """Return an array's elements, or wrap any other value in a single-element array."""
    return F.coalesce(
        get_variant_elements(value), F.when(value.isNotNull(), F.array(value))
    )


def compact(value: Column) -> Column:
    """Serialize a variant to compact JSON with sorted keys and no trailing decimal zeros."""
    # Spark serializes numbers parsed from exponent notation as doubles, e.g. 1e2 as 100.0.
    return F.regexp_replace(F.to_json(value), rf"({_STRING_TOKEN})|\.0(?!\d)", "$1")


def string_value(value: Column) -> Column:
    """Return the content of a JSON string; null for other types."""
    # Any variant can be cast to string, but only a string variant can be cast to binary.
    return value.try_cast("binary").cast("string")


def number_text(value: Column) -> Column:
    """Return a JSON number as text; null for other types, including numeric strings."""
    text = value.cast("string")
    return F.when(
        text.substr(1, 1).isin(*"-0123456789") & string_value(value).isNull(), text
    )


def unquoted(value: Column) -> Column:
    """Return strings unquoted and other values as compact JSON, so JSON null becomes ``"null"``."""
    return F.coalesce(string_value(value), compact(value))


def scalar_text(value: Column) -> Column:
    """Return a string, number or boolean as text; null for JSON null, arrays and objects."""
    return F.when(~F.to_json(value).substr(1, 1).isin("n", "[", "{"), unquoted(value))


def to_json_string(string: Column) -> Column:
    """Encode a string as a JSON string literal."""
    return F.to_json(string.cast("variant"))


def get_distinct_strings(values: Column) -> Column:
    """Return the distinct strings in an array of variants."""
    return F.array_distinct(
        F.array_compact(values.try_cast("array<binary>").cast("array<string>"))
    )


def holds(value: Column, string: str) -> Column:
    """Check whether the value equals the string or has it as an array element; null if missing."""
    return F.array_contains(get_distinct_strings(coerce_to_array(value)), string)


def contains_string_value(value: Column, string: str) -> Column:
    """Check whether a string value at any depth equals the string. Object keys never match."""
    tokens = F.regexp_extract_all(F.to_json(value), F.lit(f"{_STRING_TOKEN}:?"), 0)
    return F.array_contains(tokens, to_json_string(F.lit(string)))


def append_to_json_array(value: Column, string: str) -> Column:
    """Append the string to a variant array. A non-array value is wrapped in an array first."""
    return F.array_append(coerce_to_array(value), F.lit(string).cast("variant")).cast(
        "variant"
    )


def replace_json_field(text: Column, field_name: str, value: Column) -> Column:
    """Replace the value of an existing top-level field in a JSON object string.

    The result is compact JSON, unless parsing fails or could alter another field. In that case,
    the rest of the document is preserved verbatim.
    """
    fields = F.try_variant_get(F.try_parse_json(text), "$", "map<string,variant>")
    updated_fields = F.transform_values(
        fields,
        lambda key, old_value: F.when(key == field_name, value).otherwise(old_value),
    )
    spliced = _splice_field_value(text, field_name, compact(value))
    needs_fallback = (
        _may_exceed_parser_limit(text) & fields.isNull() & _matches_json_grammar(text)
    )
    return F.when(text.rlike(_LOSSY_PARSE_PATTERN) | needs_fallback, spliced).otherwise(
        compact(updated_fields)
    )


def _splice_field_value(text: Column, field_name: str, new_text: Column) -> Column:
    """Replace a top-level field's value in the raw text, using the last of any duplicate keys."""
    return _apply_to_field_span(
        text, field_name, lambda pos, length: F.overlay(text, new_text, pos, length)
    )


def _apply_to_field_span(
    text: Column, field_name: str | Column, func: Callable[[Column, Column], Column]
) -> Column:
    """Call ``func`` with the position and length of a top-level field's value.

    Uses the last of any duplicate keys, and passes position 1 and length 0 if the field is missing.
    """

    def scan_token(state: Column, token: Column) -> Column:
        offset = state.at + F.length(token)
        is_top_level = state.depth == 1
        decoded_key = F.get_json_object(F.rtrim(token, F.lit(":")), "$")
        starts_value = is_top_level & token.endswith(":") & (decoded_key == field_name)
        ends_value = is_top_level & token.isin(",", "}") & (state.end < state.start)
        depth_delta = token.isin("[", "{").cast("int") - token.isin("]", "}").cast(
            "int"
        )
        return F.struct(
            offset.alias("at"),
            (state.depth + depth_delta).alias("depth"),
            F.when(starts_value, offset).otherwise(state.start).alias("start"),
            F.when(ends_value, state.at).otherwise(state.end).alias("end"),
        )

    def finish(state: Column) -> Column:
        return func(state.start + 1, state.end - state.start)

    tokens = F.regexp_extract_all(
        text, F.lit(rf"(?s){_STRING_TOKEN}(?:\s*+:)?|[\w\s]++|."), 0
    )
    initial_state = F.expr("named_struct('at', 0, 'depth', 0, 'start', 0, 'end', 0)")
    return F.aggregate(tokens, initial_state, scan_token, finish)


def mask_json_values(text: Column) -> Column:
    """Replace string values with empty strings and numbers with 0, preserving object keys."""
    strings_masked = F.regexp_replace(
        text, rf'({_STRING_TOKEN}\s*+:)|(?=(")){_STRING_TOKEN}', "$1$2$2"
    )
    prefix_pattern = rf'\G((?:{_STRING_TOKEN}|[^"\d-]++)*+)'
    return F.regexp_replace(strings_masked, rf"{prefix_pattern}[-+.\deE]++", r"$1\0")


def indented(text: Column) -> Column:
    """Pretty-print valid JSON with one field or element per line and two-space indentation.

    Spark cannot pretty-print a variant, so this uses a pandas UDF. Keys and scalars are extracted
    as raw text, which preserves numeric precision. The remaining structure is formatted as a
    template and cached, since a batch typically has few distinct structures.
    """
    scalar_pattern = re.compile(r'("[^"\\]*(?:\\.[^"\\]*)*"|[^\s{}\[\],:]+)')

    def build_template(structure: str) -> str:
        parts, line_break = [], "\n"
        for token in re.findall(r"\{\}|\[\]|.", "".join(structure.split())):
            if token in ("{", "["):
                line_break += "  "
                token += line_break
            elif token in ("}", "]"):
                line_break = line_break[:-2]
                token = line_break + token
            elif token == ",":
                token += line_break
            parts.append(token)
        return "".join(parts).replace(":", ": ")

    def unescape_unicode(scalar: str) -> str:
        if "\\u" not in scalar:
            return scalar
        unescaped = json.dumps(json.loads(scalar), ensure_ascii=False)
        return unescaped.encode(errors="backslashreplace").decode()

    @F.pandas_udf("string")
    def indent_json(documents: pd.Series) -> pd.Series:
        get_template = cache(build_template)

        def indent_document(document: str) -> str:
            parts = scalar_pattern.split(document)
            values = (
                map(unescape_unicode, parts[1::2]) if "\\u" in document else parts[1::2]
            )
            return get_template("%s".join(parts[::2])) % tuple(values)

        # Cache whole documents too, since logs often repeat the same few payloads.
        return documents.map(cache(indent_document), na_action="ignore")

    return indent_json(text)
