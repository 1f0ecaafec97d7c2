"""Lexicon-based sentiment scoring. A polarity lexicon has ``word`` and ``polarity`` columns.

A text's score is the sum of its token polarities, and the sign of the score gives its sentiment.
Columns other than ``text`` pass through, and together must uniquely identify the text.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count_if, lit, when

from wardtalk.functions.evaluation import once
from wardtalk.functions.labels import score_to_sentiment
from wardtalk.operators.joins import broadcast_if_small, lookup_join
from wardtalk.operators.tokens import text_tokens


def attach_polarity(tokens: DataFrame, polarity_lexicon: DataFrame) -> DataFrame:
    """Add the ``polarity`` of each row's ``word``, or null if the word is not in the lexicon."""
    return lookup_join(
        tokens, broadcast_if_small(polarity_lexicon.select("word", "polarity")), "word"
    )


def score_texts(texts: DataFrame, polarity_lexicon: DataFrame) -> DataFrame:
    """Replace ``text`` by ``positive_tokens``, ``negative_tokens``, ``score`` and ``sentiment``."""
    polarity = col("polarity")
    return (
        _scoring_tokens(texts, polarity_lexicon)
        .groupBy(texts.drop("text").columns)
        .agg(
            count_if(polarity > 0).cast("int").alias("positive_tokens"),
            count_if(polarity < 0).cast("int").alias("negative_tokens"),
            coalesce(F.sum(polarity), lit(0)).alias("score"),
        )
        .withColumn("sentiment", score_to_sentiment(col("score")))
    )


def score_documents(texts: DataFrame, polarity_lexicon: DataFrame) -> DataFrame:
    """Add ``score`` and ``sentiment``, and rename ``text`` to ``document``.

    Grouping by the text would duplicate it for every token, so only the first token's row keeps it.
    """
    tokens = _scoring_tokens(
        texts.withColumn("document", col("text")), polarity_lexicon
    )
    tokens = tokens.withColumn(
        "document", once(when(_is_first_token(), col("document")))
    )
    passthrough_cols = texts.drop("text").columns
    scored = with_sentiment(tokens, passthrough_cols).filter(_is_first_token())
    return scored.select(*passthrough_cols, "document", "score", "sentiment")


def with_sentiment(tokens: DataFrame, key: Sequence[str]) -> DataFrame:
    """Add ``score`` and ``sentiment``, computed over all tokens with the same ``key``."""
    score = coalesce(F.sum("polarity").over(Window.partitionBy(*key)), lit(0))
    return tokens.withColumn("score", score).withColumn(
        "sentiment", score_to_sentiment(col("score"))
    )


def _scoring_tokens(texts: DataFrame, polarity_lexicon: DataFrame) -> DataFrame:
    """Keep lexicon matches, plus each text's first token so unmatched texts are not dropped."""
    tokens = attach_polarity(text_tokens(texts), polarity_lexicon)
    return tokens.filter(col("polarity").isNotNull() | _is_first_token())


def _is_first_token() -> Column:
    return coalesce("token_no", lit(0)) == 0
