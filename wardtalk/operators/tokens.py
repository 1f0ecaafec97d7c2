"""Explode texts into one row per sentence or token.

Every function takes a DataFrame with a ``text`` column, drops that column and preserves the rest.
Token rows contain the original ``token`` and its lowercase form, ``word``.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    arrays_zip,
    coalesce,
    col,
    explode,
    flatten,
    length,
    lit,
    lower,
    ltrim,
    posexplode,
    posexplode_outer,
    rtrim,
    transform,
)

from wardtalk.functions.spans import (
    document_spans,
    end_offsets,
    sentence_spans,
    token_spans,
)
from wardtalk.functions.text import (
    TOKEN,
    WHITE_SPACE,
    WORD,
    extract_matches,
    sentences,
    tokenize_with_whitespace,
)


def sentence_rows(texts: DataFrame) -> DataFrame:
    """Return one row per trimmed ``sentence``, with its ``sentence_no`` within the text."""
    return _explode_sentences(texts).withColumn(
        "sentence", rtrim("sentence", lit(WHITE_SPACE))
    )


def sentence_tokens(texts: DataFrame) -> DataFrame:
    """Tokenize each sentence, adding ``sentence_no`` and the ``token_no`` within the sentence."""
    exploded = posexplode(extract_matches("sentence", TOKEN)).alias("token_no", "token")
    tokens = _explode_sentences(texts).select("*", exploded).drop("sentence")
    return tokens.withColumn("word", lower("token"))


def text_tokens(texts: DataFrame) -> DataFrame:
    """Tokenize each text, adding ``token_no``. A text with no tokens yields one null-token row."""
    exploded = posexplode_outer(extract_matches("text", TOKEN)).alias(
        "token_no", "token"
    )
    return texts.select("*", exploded).drop("text").withColumn("word", lower("token"))


def located_sentence_tokens(texts: DataFrame) -> DataFrame:
    """Tokenize like ``sentence_tokens``, adding the columns from ``located_text_tokens``."""
    spans_df = texts.withColumn("spans", sentence_spans(col("text")))
    exploded = posexplode_outer("spans").alias("sentence_no", "span")
    sentences_df = spans_df.select("*", exploded).withColumn("text", col("span.result"))
    return _tokenize_with_offsets(sentences_df, col("span.first_char")).drop(
        "spans", "span"
    )


def located_text_tokens(texts: DataFrame) -> DataFrame:
    """Tokenize each text, adding the character offsets ``first_char`` and ``last_char``.

    ``spaced`` is the token with its leading whitespace. Concatenating it across adjacent tokens
    reconstructs the original substring, which avoids copying the full text to every token row.
    """
    return _tokenize_with_offsets(texts, lit(0))


def word_rows(texts: DataFrame) -> DataFrame:
    """Return one row per alphanumeric sequence, lowercased as ``word``."""
    words = texts.withColumn("word", explode(extract_matches("text", WORD))).drop(
        "text"
    )
    return words.withColumn("word", lower("word"))


def annotation_columns(texts: DataFrame) -> DataFrame:
    """Return one row per text, with the span arrays ``document``, ``sentence`` and ``token``."""
    text = coalesce("text", lit(""))
    return (
        texts.withColumns(
            {"document": document_spans(text), "sentence": sentence_spans(text)}
        )
        .withColumn("token", flatten(transform("sentence", token_spans)))
        .drop("text")
    )


def _explode_sentences(texts: DataFrame) -> DataFrame:
    exploded = posexplode(sentences("text")).alias("sentence_no", "sentence")
    return texts.select("*", exploded).drop("text")


def _tokenize_with_offsets(texts: DataFrame, base_offset: Column) -> DataFrame:
    exploded = posexplode(arrays_zip("spaced", "last_char")).alias("token_no", "piece")
    token = col("token")
    return (
        texts.withColumn("spaced", tokenize_with_whitespace("text"))
        .withColumn("last_char", end_offsets(col("spaced")))
        .select("*", exploded)
        .withColumns(
            {
                "spaced": col("piece.spaced"),
                "last_char": base_offset + col("piece.last_char"),
                "token": ltrim("piece.spaced", lit(WHITE_SPACE)),
            }
        )
        .withColumn("first_char", col("last_char") - length(token) + 1)
        .withColumn("word", lower(token))
        .drop("text", "piece")
    )
