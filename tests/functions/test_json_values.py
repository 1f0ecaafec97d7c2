from pyspark.sql.functions import parse_json

from tests.support.tables import evaluate
from wardtalk.functions import json_values


def apply_to_json_key(function):
    return lambda text: function(json_values.get_field(parse_json(text), "key"))


def wrap_in_json_objects(values):
    return [f'{{"key": {value}}}' for value in values]


def test_body_must_be_single_json_value(spark):
    expected = {
        "{}": True,
        " 1\n": True,
        "null": True,
        "": False,
        "{} {}": False,
        "{}, {}": False,
        "{}]": False,
        '{},"end of body"': False,
        '{"a": [1': False,
        "{'a': 1}": False,
    }

    def is_valid_body(body):
        return json_values.is_single_json_value(json_values.parse_with_sentinel(body))

    assert evaluate(spark, is_valid_body, expected) == list(expected.values())


def test_score_parses_numbers_and_plain_decimal_strings(spark):
    values = wrap_in_json_objects(["87.5", "7", "-2", "1e2", '"87.5"', '"0"'])
    assert evaluate(spark, apply_to_json_key(json_values.score), values) == [
        87.5,
        7,
        -2,
        100,
        87.5,
        0,
    ]


def test_score_returns_null_for_invalid_or_missing_values(spark):
    values = wrap_in_json_objects(
        ['""', '"n/a"', '"7,5"', '"1e2"', '" 5"', '"NaN"', "true", "null", "[1]"]
    )
    assert set(
        evaluate(spark, apply_to_json_key(json_values.score), [*values, "{}"])
    ) == {None}


def test_json_types(spark):
    values = wrap_in_json_objects(
        ['"1"', "-1", "1.5", "true", "false", "null", "[]", "{}"]
    )
    expected = [
        "string",
        "number",
        "number",
        "boolean",
        "boolean",
        "null",
        "array",
        "object",
    ]
    assert evaluate(spark, apply_to_json_key(json_values.json_type), values) == expected


def test_presence_distinguishes_missing_null_and_blank(spark):
    values = [
        '{"Key": 1}',
        "[]",
        *wrap_in_json_objects(["null", '""', "[]", '" "', '"null"', "0"]),
    ]
    expected = [
        "missing",
        "missing",
        "json_null",
        "blank",
        "blank",
        "filled",
        "filled",
        "filled",
    ]
    assert evaluate(spark, apply_to_json_key(json_values.presence), values) == expected
