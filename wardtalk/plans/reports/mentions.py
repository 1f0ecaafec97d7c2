"""Entity mentions for reports, extracted from post text or read from a completed backfill."""

from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, count, lit, lower

from wardtalk.operators.chunks import find_mentions
from wardtalk.operators.posts import POST_KEY, deduplicate_posts, post_texts
from wardtalk.plans.archive.backfill import ChunkStore, list_archive_days
from wardtalk.sources.partitions import TASK_NO
from wardtalk.sources.tables import read_table

Labels = Sequence[tuple[str, str]]


def post_mentions(
    spark: SparkSession,
    data_dir: str,
    backfill_dir: str | None,
    posts: DataFrame,
    *columns: Column | str,
    labels: Labels = (),
    together: str | None = None,
) -> DataFrame:
    """Return one row per post, model and mention, with its ``chunks`` count and post ``columns``.

    ``labels`` lists the (model, entity) pairs to include; if empty, all are included. With a
    ``backfill_dir``, no text is read, and every day in ``posts`` must be fully backfilled with the
    same lexicon. Otherwise, ``together`` can co-locate posts as in ``post_texts``; ``is_first``
    then flags one row per mention within each co-located group.
    """
    if backfill_dir is None:
        lexicon = read_table(spark, data_dir, "entity_lexicon").filter(
            _matches_labels(labels, "entity")
        )
        texts = post_texts(posts, *columns, together=together)
        if together:
            group_keys = (together, "batch_date", TASK_NO)
            return find_mentions(
                texts, lexicon, (*POST_KEY, TASK_NO), first_among=group_keys
            )
        return find_mentions(texts, lexicon, POST_KEY)
    store = ChunkStore(spark, backfill_dir)
    days = list_archive_days(posts)
    releases = set(map(store.releases_by_day().get, days))
    if None in releases or len(releases) > 1:
        raise ValueError(
            f"Not all days in {backfill_dir} are finished with one lexicon."
        )
    return (
        store.chunks(days)
        .filter(_matches_labels(labels, "ner_label"))
        .groupBy(*POST_KEY, "model_name", "ner_label", lower("chunk").alias("mention"))
        .agg(count("*").alias("chunks"))
        .join(deduplicate_posts(posts, *columns), list(POST_KEY))
    )


def _matches_labels(labels: Labels, entity_column: str) -> Column:
    model_name = col("model_name")
    entity = col(entity_column)
    conditions = [(model_name == model) & (entity == label) for model, label in labels]
    return reduce(or_, conditions) if conditions else lit(True)
