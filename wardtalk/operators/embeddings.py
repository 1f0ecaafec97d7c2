"""Token and text embeddings. A word vector table has ``word`` and ``embedding`` columns."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    array_min,
    array_repeat,
    array_size,
    coalesce,
    col,
    count,
    lit,
    when,
)

from wardtalk.operators.joins import broadcast_if_small, lookup_join
from wardtalk.operators.tokens import text_tokens


def vector_width(vectors: DataFrame) -> int:
    """Return the dimension shared by all ``embedding`` vectors, or 1 if there are none."""
    widths = vectors.select(array_size("embedding").alias("width"))
    min_width, max_width = widths.agg(F.min("width"), F.max("width")).first()
    if min_width != max_width:
        raise ValueError(
            f"All vectors must be equally wide, but have {min_width} to {max_width} values."
        )
    return max_width or 1


def attach_vectors(
    tokens: DataFrame,
    word_vectors: DataFrame,
    how: str = "left",
    word: str = "word",
    embedding: str = "embedding",
) -> DataFrame:
    """Add the ``embedding`` of each row's ``word``, or null for out-of-vocabulary words."""
    vectors = word_vectors.select("word", "embedding").toDF(word, embedding)
    return lookup_join(tokens, broadcast_if_small(vectors), word, how)


def coalesce_to_zero_vector(embedding: str, width: int) -> Column:
    return coalesce(embedding, array_repeat(lit(0).cast("float"), width))


def mean_vector(embedding: str, width: int) -> Column:
    """Aggregate non-null vectors into their element-wise mean, or null if there are none."""
    vector_count = count(embedding)
    means = [F.sum(col(embedding)[i]) / vector_count for i in range(width)]
    return when(vector_count > 0, array(*means))


def is_nonzero_vector(embedding: str) -> Column:
    """Check that a vector is non-null and nonzero, so that cosine similarity is defined."""
    return (array_max(embedding) > 0) | (array_min(embedding) < 0)


def encode_texts(
    texts: DataFrame, word_vectors: DataFrame, *extra_aggs: Column
) -> DataFrame:
    """Replace ``text`` with ``tokens`` and ``known_tokens`` counts and a mean-pooled ``embedding``.

    The other columns pass through, and together must uniquely identify the text. ``extra_aggs`` are
    additional aggregates over the ``embedding`` of a text's tokens.
    """
    return (
        attach_vectors(text_tokens(texts), word_vectors)
        .groupBy(texts.drop("text").columns)
        .agg(
            count("token_no").cast("int").alias("tokens"),
            count("embedding").cast("int").alias("known_tokens"),
            mean_vector("embedding", vector_width(word_vectors)).alias("embedding"),
            *extra_aggs,
        )
    )
