"""Post deduplication and text cleaning, the first step in all processing of the archive."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import datediff, lit, ltrim, octet_length

from wardtalk.functions.text import strip_quotes
from wardtalk.sources.partitions import (
    repartition_by_group,
    repartition_by_text_size,
    estimate_task_count,
)
from wardtalk.sources.tables import get_day_range

POST_KEY = ("post_id",)
DAY_POST_KEY = ("batch_date", *POST_KEY)
RECENT_DAYS = 7


def deduplicate_posts(posts: DataFrame, *columns: Column | str) -> DataFrame:
    """Select ``post_id`` and the given columns, deduplicating redelivered posts.

    Duplicates are dropped both before and after the shuffle. The result is partitioned by
    ``post_id``, so downstream per-post windows and aggregations need no further shuffle.
    """
    return posts.select(*POST_KEY, *columns).dropDuplicates(list(POST_KEY))


def cleaned_texts(posts: DataFrame, *columns: Column | str) -> DataFrame:
    """Select ``post_id``, the given columns and quote-stripped ``text``, dropping empty texts."""
    non_empty_posts = posts.filter(ltrim("contents", lit('"')) != "")
    return non_empty_posts.select(
        *POST_KEY, *columns, strip_quotes("contents").alias("text")
    )


def post_texts(
    posts: DataFrame, *columns: Column | str, together: str | None = None
) -> DataFrame:
    """Return deduplicated ``cleaned_texts``, partitioned like ``deduplicate_posts``.

    Uses more partitions if Spark's default would give each task too much text. If ``together``
    names a column, ``repartition_by_group`` is used instead to co-locate posts that match on that
    column and ``batch_date``. Both must then be included in ``columns``.
    """
    texts = cleaned_texts(posts, *columns)
    deduplicated = texts.dropDuplicates(list(POST_KEY))
    size_bytes = octet_length("text")
    if together:
        return repartition_by_group(
            deduplicated, size_bytes, "batch_date", together, *POST_KEY, source=texts
        )
    num_partitions = estimate_task_count(texts, size_bytes)
    return (
        deduplicated.repartition(num_partitions, *POST_KEY)
        if num_partitions
        else deduplicated
    )


def post_texts_by_day(posts: DataFrame) -> DataFrame:
    """Return ``post_texts`` with ``batch_date`` and ``TASK_NO``, partitioned by day and size."""
    texts = cleaned_texts(posts, "batch_date")
    deduplicated = texts.dropDuplicates(list(POST_KEY))
    return repartition_by_text_size(
        deduplicated, octet_length("text"), *DAY_POST_KEY, source=texts
    )


def is_recent(posts: DataFrame) -> Column:
    """Flag posts from the archive's last seven days, which are held out from model training."""
    return (datediff(get_day_range(posts).last, "batch_date") < RECENT_DAYS).alias(
        "is_recent"
    )
