"""JSON parsing with VARIANT, which distinguishes missing keys, JSON nulls and type mismatches."""

from uuid import uuid4

from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    btrim,
    concat,
    lit,
    octet_length,
    regexp_replace,
    split,
    substring,
    to_json,
    try_parse_json,
    try_variant_get,
    when,
)

# Spark's parser rejects longer strings and deeper nesting. Neither limit is configurable.
MAX_STRING_CHARS = 20_000_000
MAX_DEPTH = 999

# Randomized so that it can't collide with trailing content in a body.
_END_SENTINEL = f'"{uuid4().hex}"'
_NON_BRACKET_PATTERN = r'(?s)"(?:[^"\\]++|\\.)*+"?|[^"\[\]{}]++'
_NUMBER_OR_QUOTED_DECIMAL = r'\A(?:-?\d|"-?\d+(?:\.\d+)?"\z)'


def parse_with_sentinel(body: Column | str) -> Column:
    """Parse ``[<body>, <sentinel>]``, which places the body's value at ``$[0]``.

    Spark's parser stops after the first value and ignores trailing content. The sentinel lets
    ``is_single_json_value`` detect such content.
    """
    return try_parse_json(concat(lit("["), body, lit(f",{_END_SENTINEL}]")))


def is_single_json_value(parsed: Column) -> Column:
    """Check whether the body passed to ``parse_with_sentinel`` was exactly one JSON value."""
    return to_json(try_variant_get(parsed, "$[1]", "variant")).eqNullSafe(_END_SENTINEL)


def exceeds_parser_limits(body: Column) -> Column:
    """Check whether the parser may reject a body for its size or nesting depth, even if valid."""

    def update_depth(depth: Column, bracket: Column) -> Column:
        delta = when(depth > MAX_DEPTH, 0).when(bracket.isin("[", "{"), 1).otherwise(-1)
        return depth + delta

    brackets = split(regexp_replace(body, _NON_BRACKET_PATTERN, ""), "")
    is_too_deep = aggregate(brackets, lit(0), update_depth) > MAX_DEPTH
    return (octet_length(body) > MAX_STRING_CHARS) | is_too_deep


def get_field(value: Column | str, path: str, as_type: str = "variant") -> Column:
    """Return the value at a dotted, case-sensitive path, or null if any key in it is missing.

    JSON null is preserved when read as ``variant`` and becomes SQL null for any other type.
    """
    return try_variant_get(value, f"$.{path}" if path else "$", as_type)


def score(value: Column) -> Column:
    """Cast a JSON number or plain decimal string to double; return null for anything else."""
    json_text = to_json(value)
    number = when(
        json_text.rlike(_NUMBER_OR_QUOTED_DECIMAL), btrim(json_text, lit('"'))
    )
    return number.try_cast("double")


def json_type(value: Column | str) -> Column:
    """Return the type: ``string``, ``object``, ``array``, ``null``, ``boolean`` or ``number``."""
    first_char = substring(to_json(value), 1, 1)
    return (
        when(first_char == '"', "string")
        .when(first_char == "{", "object")
        .when(first_char == "[", "array")
        .when(first_char == "n", "null")
        .when(first_char.isin("t", "f"), "boolean")
        .otherwise("number")
    )


def presence(value: Column) -> Column:
    """Classify a value as ``missing``, ``json_null``, ``blank`` or ``filled``.

    Empty strings and empty arrays are ``blank``.
    """
    json_text = to_json(value)
    return (
        when(json_text.isNull(), "missing")
        .when(json_text == "null", "json_null")
        .when(json_text.isin('""', "[]"), "blank")
        .otherwise("filled")
    )
