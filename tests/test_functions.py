"""Test column expressions on edge cases. All malformed JSON and text samples are synthetic."""

import json
import math

import pytest
from hypothesis import given, settings, strategies
from pyspark.sql.functions import col

from riskloom.functions import json_values
from riskloom.functions.numeric import probability_bin
from riskloom.functions.sql_text import text_literal
from riskloom.functions.text import fill_template, format_fixed_point, strip, tidy_lines
from riskloom.operators.frames import create_local_dataframe

SPARK_HYPOTHESIS_SETTINGS = settings(
    max_examples=8, deadline=None, database=None, derandomize=True
)
WHITESPACE_TEXTS = strategies.lists(
    strategies.text(" \t\n\r\x0b\x0c\x1c\x1d\x1e\x1f\x85\xa0   　​abé\U0001f600"),
    min_size=40,
)


def evaluate(spark, column_fn, values, dtype="string"):
    df = create_local_dataframe(spark, [(value,) for value in values], f"value {dtype}")
    return [row[0] for row in df.select(column_fn(col("value"))).collect()]


@SPARK_HYPOTHESIS_SETTINGS
@given(WHITESPACE_TEXTS)
def test_whitespace_trimming_matches_python(spark, texts):
    assert evaluate(spark, strip, texts) == [text.strip() for text in texts]
    expected = [
        [line.strip() for line in text.splitlines() if line.strip()] for text in texts
    ]
    assert evaluate(spark, tidy_lines, texts) == expected


def test_trimming_scales_to_long_whitespace_runs(spark):
    text = "a" + " " * 300_000 + "b" + " " * 300_000
    assert evaluate(spark, strip, [text]) == [text.strip()]
    assert evaluate(spark, tidy_lines, [text]) == [[text.strip()]]


@pytest.mark.parametrize("decimals", [3, 6])
def test_fixed_point_rounding_matches_python(spark, decimals):
    midpoints = [(2 * i + 1) / (2 * 10**decimals) for i in range(1200)]
    numbers = [*midpoints, 0.0, 1.0, -0.25, -1e-9, 0.0625, 1234567.891]
    actual = evaluate(
        spark, lambda value: format_fixed_point(value, decimals), numbers, "double"
    )
    assert actual == [f"{number:.{decimals}f}" for number in numbers]


def test_probability_bin_handles_boundary_values(spark):
    edges = [i / 20 for i in range(1, 20)]
    values = [
        0.0,
        *edges,
        1.0,
        *(math.nextafter(edge, 0) for edge in edges),
        -0.1,
        1.1,
        None,
    ]
    expected = [*range(1, 21), 20, *range(1, 20), None, None, None]
    assert (
        evaluate(spark, lambda value: probability_bin(value, 20), values, "double")
        == expected
    )


def test_fill_template_inserts_values_verbatim(spark):
    assert evaluate(
        spark, lambda value: fill_template("<{a}> 5%", a=value), ["{a} %s $1"]
    ) == ["<{a} %s $1> 5%"]


@pytest.mark.parametrize(
    "text", ["it's", "back\\slash\\", "two\nlines", "", "${spark.app.name}"]
)
def test_text_literals_round_trip_through_sql(spark, text):
    assert spark.range(1).selectExpr(text_literal(text)).first()[0] == text


def test_parse_accepts_only_a_single_valid_json_value(spark):
    valid = ['{"a": 1}', ' [1, "x"] ', "42", "null", '"text"', '{"a": 1, "a": 2}']
    malformed = [
        '{"a": 1',
        '{"a": 1} x',
        '{"a": 1}{"a": 2}',
        '{"a": 1}]',
        "1, 2",
        "{'a': 1}",
        '{"a": NaN}',
        "[1,]",
        "",
        None,
    ]
    parsed = evaluate(
        spark,
        lambda text: json_values.parse(spark, text).isNotNull(),
        valid + malformed,
    )
    assert parsed == [True] * len(valid) + [False] * len(malformed)


def test_is_object_matches_only_json_objects(spark):
    texts = ["{}", '{"a": [1]}', '[{"a": 1}]', '"{}"', "7", "null"]
    assert (
        evaluate(
            spark,
            lambda text: json_values.is_object(json_values.parse(spark, text)),
            texts,
        )
        == [True] * 2 + [False] * 4
    )


@pytest.mark.parametrize(
    ("reader", "expected"),
    [
        (
            json_values.number_at,
            {
                "1": 1.0,
                '"-0.5e1"': -5.0,
                "0.1234567890123456": 0.1234567890123456,
                "2E3": 2000.0,
            },
        ),
        (
            json_values.number_at,
            dict.fromkeys(
                ['"NaN"', '"Infinity"', "1e999", '" 1"', '"1d"', '"01"', "true", "[1]"]
            ),
        ),
        (
            json_values.number_at,
            {
                text: float(text)
                for text in ("100.0", "0.00000001", "1e-320", "-0", "7" * 45)
            },
        ),
        (
            json_values.number_or_flag_at,
            {"true": 1.0, "false": 0.0, '"true"': None, "null": None},
        ),
        (
            json_values.integer_at,
            {
                "1": 1,
                '"0"': 0,
                "0.5": None,
                '"yes"': None,
                "true": None,
                "99999999999": None,
            },
        ),
        (
            json_values.string_at,
            {'"12"': "12", "12": None, "null": None, '["a"]': None},
        ),
        (
            json_values.text_at,
            {
                "7": "7",
                '"7"': "7",
                '"007"': "007",
                "null": None,
                json.dumps("büro"): "büro",
            },
        ),
    ],
)
def test_json_readers_return_typed_value_or_null(spark, reader, expected):
    texts = [f'{{"field": {value}}}' for value in expected]
    values = evaluate(
        spark, lambda text: reader(json_values.parse(spark, text), "$.field"), texts
    )
    assert values == list(expected.values())
