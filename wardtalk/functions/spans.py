"""Annotation columns: arrays of ``struct<first_char, last_char, result>``.

Offsets are zero-based, inclusive and measured in code points. Each function runs in time linear
in the text length.
"""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_compact,
    array_remove,
    element_at,
    flatten,
    length,
    lit,
    ltrim,
    rtrim,
    sequence,
    size,
    struct,
    transform,
    when,
    zip_with,
)

from wardtalk.functions.evaluation import bind_once
from wardtalk.functions.text import (
    SENTENCE,
    WHITE_SPACE,
    extract_matches,
    tokenize_with_whitespace,
    trim_white_space,
)

_SENTENCE_DELIMITERS = ".!?\n"
_MAX_PIECES_TO_FOLD = 200


def document_spans(text: Column) -> Column:
    """Return a single span covering the text, or an empty array if the text is empty."""
    return F.filter(array(_make_span(text, length(text) - 1)), _is_non_empty)


def sentence_spans(text: Column) -> Column:
    """Return one span per trimmed sentence."""

    def make_sentence_span(segment: Column, last_char: Column) -> Column:
        trailing_length = length(segment) - length(rtrim(segment, lit(WHITE_SPACE)))
        trimmed = trim_white_space(ltrim(segment, lit(_SENTENCE_DELIMITERS)))
        return _make_span(trimmed, last_char - trailing_length)

    segments = extract_matches(text, rf"\G[{_SENTENCE_DELIMITERS}]*+{SENTENCE}")
    return F.filter(_build_spans(segments, make_sentence_span), _is_non_empty)


def token_spans(sentence: Column) -> Column:
    """Return one span per token in a sentence span, with offsets relative to the full text."""

    def make_token_span(segment: Column, last_char: Column) -> Column:
        return _make_span(
            ltrim(segment, lit(WHITE_SPACE)), sentence["first_char"] + last_char
        )

    return _build_spans(tokenize_with_whitespace(sentence["result"]), make_token_span)


def end_offsets(segments: Column) -> Column:
    """Return the end offset of each of a text's consecutive, non-empty segments.

    Accumulating running totals in an array is fastest, but copies the array for every segment.
    For large inputs, each segment is instead expanded to a sequence from its length down to 1.
    The indices of the 1s in the flattened result are the end offsets.
    """

    def append_offset(acc: Column, segment: Column) -> Column:
        return array_append(acc, element_at(acc, -1) + length(segment))

    running_totals = array_remove(
        aggregate(segments, array(lit(-1)), append_offset), -1
    )
    chars_remaining = flatten(
        transform(segments, lambda x: sequence(length(x), lit(1)))
    )
    end_indices = array_compact(
        transform(chars_remaining, lambda x, i: when(x == 1, i))
    )
    return when(size(segments) <= _MAX_PIECES_TO_FOLD, running_totals).otherwise(
        end_indices
    )


def _build_spans(segments: Column, span: Callable[[Column, Column], Column]) -> Column:
    return bind_once(segments, lambda arr: zip_with(arr, end_offsets(arr), span))


def _make_span(result: Column, last_char: Column) -> Column:
    return struct(
        (last_char - length(result) + 1).alias("first_char"),
        last_char.alias("last_char"),
        result.alias("result"),
    )


def _is_non_empty(span: Column) -> Column:
    return span["result"] != ""
