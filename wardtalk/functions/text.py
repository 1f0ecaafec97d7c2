"""Text cleaning, sentence splitting and tokenization."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_distinct,
    array_remove,
    btrim,
    coalesce,
    length,
    lit,
    lower,
    nullif,
    overlay,
    regexp_extract_all,
    replace,
    sequence,
    transform,
)

# Regex patterns for each unit of text. \s matches only the ASCII whitespace in WHITE_SPACE.
SENTENCE = r"[^.!?\n]+[.!?]*"
TOKEN = r"[\p{L}\p{N}]+|\S"
WORD = r"[\p{L}\p{N}]+"
HASHTAG = r"#[\p{L}\p{N}_]+"
HANDLE = r"@[A-Za-z0-9_]+"
URL = r"https?://\S*[^\s.,!?)]"
WHITE_SPACE = " \t\n\x0b\f\r"

# Matches the same text as SENTENCE, but group 1 excludes the leading whitespace.
_SENTENCE_AFTER_SPACE = r"(?=[^.!?\n])[^\S\n]*+([^.!?\n]*[.!?]*)"


def strip_quotes(text: Column | str) -> Column:
    """Remove straight double quotes, preserving curly quotes and apostrophes."""
    return replace(text, lit('"'))


def empty_to_null(text: Column | str) -> Column:
    return nullif(text, lit(""))


def null_to_empty(text: Column | str) -> Column:
    return coalesce(text, lit(""))


def trim_white_space(text: Column | str) -> Column:
    return btrim(text, lit(WHITE_SPACE))


def extract_matches(text: Column | str, pattern: str) -> Column:
    """Return all matches of ``pattern``, from left to right."""
    return regexp_extract_all(text, lit(pattern), 0)


def extract_lowercase_matches(text: Column | str, pattern: str) -> Column:
    """Extract all matches, then lowercase them. Lowercasing first could shift match boundaries."""
    return transform(extract_matches(text, pattern), lower)


def sentences(text: Column | str) -> Column:
    """Split text into non-blank sentences with leading whitespace removed."""
    return array_remove(regexp_extract_all(text, lit(_SENTENCE_AFTER_SPACE), 1), "")


def tokenize_with_whitespace(text: Column | str) -> Column:
    """Tokenize text, keeping each token's leading whitespace so the text can be reconstructed."""
    return extract_matches(text, rf"\G\s*+(?:{TOKEN})")


def one_edit_keys(word: Column) -> Column:
    """Return the word and its single-character deletions as keys for fuzzy matching.

    Words within edit distance 1 share at least one key.
    """
    return array_distinct(
        transform(
            sequence(lit(1), length(word) + 1),
            lambda position: overlay(word, lit(""), position, lit(1)),
        )
    )
