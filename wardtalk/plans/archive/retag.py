"""Incrementally update stored entity chunks for a new lexicon by retagging only affected posts."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, lit, lower, octet_length

from wardtalk.functions.text import strip_quotes
from wardtalk.operators.joins import broadcast_if_small, lookup_join
from wardtalk.operators.posts import DAY_POST_KEY
from wardtalk.operators.tokens import text_tokens
from wardtalk.plans.archive.backfill import (
    ChunkStore,
    Release,
    list_archive_days,
    build_chunk_rows,
)
from wardtalk.sources.partitions import (
    repartition_by_day,
    repartition_by_key,
    estimate_task_count,
)
from wardtalk.sources.storage import materialize, new_shared_path
from wardtalk.sources.stored_table import StoredTable
from wardtalk.sources.tables import filter_by_days, read_table

_MENTION_KEY = ("batch_date", "post_id", "model_name", "ner_label", "mention")
_LEXICON_ENTRY_COLUMNS = ("model_name", "term", "entity")
_CHANGES_SCHEMA = (
    "post_id bigint, model_name string, ner_label string, mention string, "
    "chunks_before int, chunks_after int, batch_date date"
)


def retag_after_lexicon_release(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Update the backfilled chunks to the current lexicon and return a change report.

    Each day is compared with the release it was tagged with, so releases may be skipped. Days not
    yet stored are first tagged with the previous lexicon release, so the report covers them too.
    The report is written before any chunks are modified; a rerun returns the same report.
    """
    store = ChunkStore(spark, output_dir or new_shared_path(spark, "retag"))
    archive = read_table(spark, data_dir, "posts")
    lexicon = read_table(spark, data_dir, "entity_lexicon")
    current_release = store.keep_release(lexicon)
    report = StoredTable(
        spark,
        f"{store.folder}/changes/{current_release.name}",
        _CHANGES_SCHEMA,
        "batch_date",
    )

    days, releases_by_day = list_archive_days(archive), store.releases_by_day()
    if new_days := [day for day in days if day not in releases_by_day]:
        latest_version = lexicon.agg(F.max("added_in")).first()[0]
        previous_release = store.keep_release(
            lexicon.filter(col("added_in") < lit(latest_version))
        )
        store.tag_days(archive, new_days, previous_release)
        releases_by_day |= dict.fromkeys(new_days, previous_release.name)

    store.tag_days(
        archive, [day for day in days if releases_by_day[day] is None], current_release
    )
    for release_name in sorted(
        {releases_by_day[day] for day in days} - {None, current_release.name}
    ):
        stale_days = [day for day in days if releases_by_day[day] == release_name]
        _apply_release(
            store,
            report,
            archive,
            stale_days,
            store.release(release_name),
            current_release,
        )
    return report.read().drop("batch_date")


def _apply_release(
    store: ChunkStore,
    report: StoredTable,
    archive: DataFrame,
    days: Sequence[date],
    old_release: Release,
    new_release: Release,
) -> None:
    """Retag only posts containing a token whose lexicon entry was added, removed or relabelled."""
    posts = filter_by_days(archive, days).select(*DAY_POST_KEY, "contents")
    matched_ids = _find_affected_posts(posts, old_release.lexicon, new_release.lexicon)
    affected_posts = materialize(posts.join(matched_ids, "post_id", "left_semi"))
    new_chunks = materialize(build_chunk_rows(affected_posts, new_release.lexicon))
    stored_chunks = store.chunks(days)
    affected_ids = affected_posts.select("post_id").distinct()

    old_chunks = stored_chunks.join(affected_ids, "post_id", "left_semi")
    changes = _diff_chunk_counts(
        old_chunks,
        new_chunks,
        estimate_task_count(affected_posts, octet_length("contents")),
    )
    report.replace(changes, map(str, days))
    merged_chunks = materialize(
        stored_chunks.join(affected_ids, "post_id", "left_anti").unionByName(new_chunks)
    )
    num_tasks = estimate_task_count(merged_chunks, octet_length("chunk"))
    store.replace_days(
        archive,
        days,
        new_release,
        repartition_by_day(merged_chunks, *DAY_POST_KEY, tasks=num_tasks),
    )


def _find_affected_posts(
    posts: DataFrame, old_lexicon: DataFrame, new_lexicon: DataFrame
) -> DataFrame:
    entries = old_lexicon.select(*_LEXICON_ENTRY_COLUMNS).unionByName(
        new_lexicon.select(*_LEXICON_ENTRY_COLUMNS)
    )
    changed_entries = (
        entries.groupBy(*_LEXICON_ENTRY_COLUMNS).count().filter(col("count") == 1)
    )
    changed_words = broadcast_if_small(
        changed_entries.select(col("term").alias("word"))
    )
    texts = posts.select(
        "post_id", "batch_date", strip_quotes("contents").alias("text")
    )
    matched_tokens = lookup_join(text_tokens(texts), changed_words, "word", "left_semi")
    return matched_tokens.select("post_id").distinct()


def _diff_chunk_counts(
    old_chunks: DataFrame, new_chunks: DataFrame, num_tasks: int | None
) -> DataFrame:
    all_chunks = old_chunks.withColumn("is_new", lit(False)).unionByName(
        new_chunks.withColumn("is_new", lit(True))
    )
    all_chunks = repartition_by_key(
        all_chunks.withColumn("mention", lower("chunk")), "post_id", tasks=num_tasks
    )
    counts = all_chunks.groupBy(*_MENTION_KEY).agg(
        count_if(~col("is_new")).cast("int").alias("chunks_before"),
        count_if("is_new").cast("int").alias("chunks_after"),
    )
    return counts.filter(col("chunks_before") != col("chunks_after"))
