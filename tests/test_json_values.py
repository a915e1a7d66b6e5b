"""Test JSON column expressions against Python's ``json``. The malformed inputs are synthetic."""

import json
from itertools import product

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from cartwright.functions import json_values
from tests.support.awkward_shop import MALFORMED
from tests.support.comparison import evaluate

VALUES = st.recursive(
    st.none() | st.booleans() | st.integers(-(10**18), 10**18) | st.text(),
    lambda children: st.lists(children, max_size=3)
    | st.dictionaries(st.text(), children, max_size=3),
    max_leaves=6,
)
batch_settings = settings(
    max_examples=8, deadline=None, database=None, derandomize=True
)

JSON_TEXTS = [
    '"a"',
    '"7"',
    "7.50",
    "-1e2",
    "true",
    "null",
    '[1, "a", "a"]',
    '{"b": 1.0, "a": "2.0"}',
]


def evaluate_on_parsed_json(spark, function, texts):
    return evaluate(spark, lambda text: function(F.try_parse_json(text)), texts)


@pytest.mark.parametrize(
    ("function", "expected"),
    [
        (json_values.string_value, ["a", "7", None, None, None, None, None, None]),
        (
            json_values.number_text,
            [None, None, "7.5", "-100.0", None, None, None, None],
        ),
        (json_values.scalar_text, ["a", "7", "7.5", "-100", "true", None, None, None]),
        (
            json_values.unquoted,
            [
                "a",
                "7",
                "7.5",
                "-100",
                "true",
                "null",
                '[1,"a","a"]',
                '{"a":"2.0","b":1}',
            ],
        ),
    ],
)
def test_string_conversion_depends_on_json_type(spark, function, expected):
    assert evaluate_on_parsed_json(spark, function, [*JSON_TEXTS, None]) == [
        *expected,
        None,
    ]


def test_top_level_type_requires_exactly_one_valid_json_value(spark):
    nonstandard = (
        "{'a': 1}",
        '{"a": 1,}',
        "NaN",
        "01",
        '"a\tb"',
        "1 2",
        "1] [2",
        "/* */ 1",
    )
    texts = [*MALFORMED, *nonstandard]
    assert evaluate(spark, json_values.top_level_type, texts) == ["MALFORMED"] * len(
        texts
    )


def test_object_validation_checks_nested_values_and_trailing_content(spark):
    invalid_values = (
        "'a'",
        "NaN",
        "01",
        '"a\tb"',
        '"\\x"',
        '"\\u12"',
        "[1,]",
        "[1}",
        "tru",
        "1 2",
        "",
    )
    invalid_objects = [f'{{"a": {{"b": {value}}}}}' for value in invalid_values]
    texts = [
        *MALFORMED,
        *invalid_objects,
        "{}, {}",
        "{}, 0",
        "{}]",
        "{} x",
        "[{}]",
        "null",
    ]
    assert evaluate(spark, json_values.is_object_text, texts) == [False] * len(texts)

    objects = ["{}", ' \n{"a": 1, "a": [null]} ', None]
    assert evaluate(spark, json_values.is_object_text, objects) == [True, True, None]


def test_validates_json_exceeding_parser_limits(spark):
    tokens = ("[", "]", "{", "}", ",", ":", '"a"', '"a":', "1", " ")
    fragments = [
        "".join(combo)
        for length in range(5)
        for combo in product(tokens, repeat=length)
    ]
    fragments += [
        '{"a":1,"b":[{},"\\""]}',
        '{"a":1,2}',
        '[1,"a":2]',
        '{"a":1,}',
        "01",
        "-1.5e+3",
    ]
    fragments += [
        "null",
        "nul",
        "truefalse",
        "1-1",
        '"\t"',
        '"\\x"',
        "v",
        "1;1",
        '{"a":[1}]',
    ]

    def is_valid_json(text):
        try:
            json.loads(text)
        except ValueError:
            return False
        return True

    # Spark's parser limits number length as well as nesting depth, and this number is too long.
    texts = [f'{{"n": 0.{"1" * 1_001}, "m": {fragment}}}' for fragment in fragments]
    results = evaluate(spark, json_values.is_object_text, texts)
    assert [
        fragment
        for fragment, text, ok in zip(fragments, texts, results)
        if ok != is_valid_json(text)
    ] == []
    deeply_nested = '{"a": ' * 1_200 + "1" + "}" * 1_200
    assert evaluate(
        spark, json_values.top_level_type, [deeply_nested, deeply_nested[:-1]]
    ) == ["OBJECT", "MALFORMED"]


def test_replace_json_field_preserves_numeric_literals(spark):
    template = (
        '{"big": %s, "list" : 1, "far": 1e400, "li\\u0073t":%s, "in": {"list": "},"} }'
    )

    def replace_list_field(text):
        return json_values.replace_json_field(text, "list", F.parse_json(F.lit("[7]")))

    document = template % ("1234567890" * 4 + "123", ' [{"list": [1, 2]}] ')
    assert evaluate(spark, replace_list_field, [document]) == [
        template % ("1234567890" * 4 + "123", "[7]")
    ]


def test_extract_json_field_matches_exact_path_and_uses_last_duplicate_key(spark):
    expected = {
        '{"a": {"b": 1}, "a": {"b": 2, "b": 3}}': "3",
        '{"a": {"b": null}}': "null",
        '{"\\u0061": {"b": ""}}': '""',
        '{"A": {"b": 1}}': None,
        '{"a": [{"b": 1}]}': None,
        '{"a.b": 1}': None,
        '[{"a": {"b": 1}}]': None,
    }
    actual = evaluate(
        spark,
        lambda text: F.to_json(json_values.extract_json_field(text, "a.b")),
        expected,
    )
    assert actual == list(expected.values())


@pytest.mark.parametrize(
    "branch", ["[" * 1_200 + "]" * 1_200, "1" * 1_200], ids=["deep", "long"]
)
def test_extracts_and_replaces_fields_when_sibling_exceeds_parser_limits(spark, branch):
    cases = {
        '{"a": {"b": 1}, "x": %s, "\\u0061" : {"b": 2, "b": ["},", 3] }}': '["},",3]',
        '{"a": {"x": %s, "b": null}}': "null",
        '{"a": [{"b": 1}], "x": %s}': None,
        '{"x": {"a": {"b": 1}}, "y": %s}': None,
        '{"a": {"b": 1}, "x": %s,}': None,
    }
    texts = [template % branch for template in cases]
    expected = list(cases.values())
    input_df = spark.range(1).select(F.explode(F.lit(texts)).alias("text"))
    extracted_df = json_values.with_json_fields(input_df, "text", b="a.b").select(
        F.to_json("b"), F.to_json(json_values.extract_json_field(F.col("text"), "a.b"))
    )
    assert extracted_df.collect() == list(zip(expected, expected))

    def append_to_list_field(text):
        appended = json_values.append_to_json_array(
            json_values.extract_json_field(text, "list"), "z"
        )
        return json_values.replace_json_field(text, "list", appended)

    replaced = evaluate(spark, append_to_list_field, [f'{{"list":[1], "x": {branch}}}'])
    assert replaced == [f'{{"list":[1,"z"], "x": {branch}}}']


def test_holds_matches_only_exact_string_or_top_level_array_element(spark):
    texts = ['"1"', '["0", "1"]', "1", "[1]", '[["1"]]', '{"1": "1"}', "null", None]
    actual = evaluate_on_parsed_json(
        spark, lambda value: json_values.holds(value, "1"), texts
    )
    assert actual == [True, True, False, False, False, False, False, None]


def test_contains_string_value_searches_nested_values_and_ignores_keys(spark):
    texts = [
        '{"a": [{"b": "x"}]}',
        '{"x": 1}',
        '{"a": "say \\"x\\""}',
        '{"a": "\\u0078"}',
    ]
    actual = evaluate_on_parsed_json(
        spark, lambda value: json_values.contains_string_value(value, "x"), texts
    )
    assert actual == [True, False, False, True]


@batch_settings
@given(st.lists(VALUES, min_size=20, max_size=30))
def test_compact_json_round_trips(spark, values):
    texts = evaluate_on_parsed_json(
        spark, json_values.compact, [json.dumps(value, indent=1) for value in values]
    )
    assert [json.loads(text) for text in texts] == values


@batch_settings
@given(st.lists(VALUES, min_size=20, max_size=30))
def test_indented_json_matches_stdlib(spark, values):
    texts = evaluate(
        spark, json_values.indented, [json.dumps(value) for value in values]
    )
    assert texts == [
        json.dumps(value, indent=2, ensure_ascii=False) for value in values
    ]


def test_indented_json_preserves_numeric_precision(spark):
    number = "0.12345678901234567890123456789012345678901234567890"
    texts = evaluate(spark, json_values.indented, [f"[{number}]", None])
    assert texts == [f"[\n  {number}\n]", None]


@batch_settings
@given(st.lists(st.tuples(VALUES, VALUES), min_size=10, max_size=20))
def test_appending_to_field_preserves_other_fields(spark, pairs):
    documents = [json.dumps({"list": value, "other": other}) for value, other in pairs]

    def append_to_list_field(text):
        appended = json_values.append_to_json_array(
            json_values.extract_json_field(text, "list"), "z"
        )
        return json_values.replace_json_field(text, "list", appended)

    texts = evaluate(spark, append_to_list_field, documents)
    assert [json.loads(text) for text in texts] == [
        {
            "list": [*value, "z"] if isinstance(value, list) else [value, "z"],
            "other": other,
        }
        for value, other in pairs
    ]
