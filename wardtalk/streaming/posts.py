"""Streaming jobs over incoming posts. Each post is counted once, even if duplicated or late."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, lower, window

from wardtalk.functions.days import floor_to_interval
from wardtalk.operators.chunks import get_drug_terms, find_chunks, find_mentions
from wardtalk.operators.polarity import score_documents
from wardtalk.operators.posts import DAY_POST_KEY, POST_KEY, cleaned_texts
from wardtalk.operators.sequences import merge_intervals
from wardtalk.sources.formats import PARQUET
from wardtalk.sources.partitions import repartition_by_day, repartition_texts
from wardtalk.sources.stored_table import StoredTable
from wardtalk.sources.tables import read_table
from wardtalk.streaming.job import StreamJob, append_batch

ALERT_WINDOW = "24 hours"
ALERT_SLIDE = "6 hours"
ALERT_MIN_POSTS = 5
BURST_GAP_MINUTES = 30


class PostStreamJob(StreamJob):
    """Base class for streaming jobs that deduplicate posts across micro-batches."""

    table = "posts"
    arrived_at = "received_at"
    key = "post_id"

    def prepare(self, input_df: DataFrame) -> DataFrame:
        """Drop rows containing nulls, since every selected column is required."""
        return input_df.dropna()

    def lookup_table(self, name: str) -> DataFrame:
        """Reload a lookup table for each micro-batch, so updates take effect without a restart."""
        return read_table(self.spark, self.data_dir, name)

    def daily_table(self, name: str, schema: str) -> StoredTable:
        return StoredTable(
            self.spark, f"{self.folder}/{name}", f"{schema}, day date", "day"
        )


class PostSentiment(PostStreamJob):
    """Labels each incoming post with its sentiment and appends it to a date-partitioned table."""

    name = "post_sentiment"
    columns = ("post_id", "batch_date", "contents")

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        texts_df = repartition_by_day(
            cleaned_texts(batch_df, "batch_date"), *DAY_POST_KEY
        )
        scored_df = score_documents(texts_df, self.lookup_table("polarity_lexicon"))
        labelled_df = scored_df.select("post_id", "batch_date", "document", "sentiment")
        append_batch(labelled_df, f"{self.folder}/sentiment", batch_id, rebalance=False)

    def result(self) -> DataFrame:
        schema = "post_id bigint, batch_date date, document string, sentiment string"
        return PARQUET.read(self.spark, f"{self.folder}/sentiment", schema)


class EntityCounts(PostStreamJob):
    """Maintains chunk and post counts by hour, model and label. Late posts update past hours."""

    name = "entity_counts"
    columns = ("post_id", "batch_date", "posted_at", "contents")

    @property
    def counts(self) -> StoredTable:
        return self.daily_table(
            "counts",
            "hour_start timestamp_ntz, model_name string, ner_label string, "
            "chunks bigint, posts bigint",
        )

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        key_cols = ["hour_start", "model_name", "ner_label"]
        hour_start = floor_to_interval("posted_at", 60).alias("hour_start")
        texts_df = repartition_texts(cleaned_texts(batch_df, hour_start), *POST_KEY)
        per_post_df = (
            find_chunks(texts_df, self.lookup_table("entity_lexicon"), POST_KEY)
            .groupBy(*POST_KEY, *key_cols)
            .agg(count("*").alias("chunks"), lit(1).alias("posts"))
            .withColumn("day", _to_date("hour_start"))
        )
        _upsert_counts(
            self.counts, per_post_df, key_cols, ["chunks", "posts"], batch_id
        )

    def result(self) -> DataFrame:
        return self.counts.read().drop("day")


class NegativeAlerts(PostStreamJob):
    """Alerts when at least half of a drug's posts in a 24-hour sliding window are negative.

    Counts are stored for all windows. A day's alerts are recomputed whenever its counts change,
    retracting any that no longer meet the threshold.
    """

    name = "negative_alerts"
    columns = ("post_id", "batch_date", "posted_at", "contents")
    schema = (
        "window_start timestamp_ntz, drug string, posts bigint, negative_posts bigint"
    )

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        texts_df = repartition_texts(cleaned_texts(batch_df, "posted_at"), *POST_KEY)
        scored_df = score_documents(texts_df, self.lookup_table("polarity_lexicon"))
        texts_df = scored_df.select(
            *POST_KEY, "posted_at", "sentiment", col("document").alias("text")
        )
        mentions_df = find_mentions(
            texts_df, get_drug_terms(self.lookup_table("entity_lexicon")), POST_KEY
        )
        per_post_df = mentions_df.select(
            window("posted_at", ALERT_WINDOW, ALERT_SLIDE)["start"].alias(
                "window_start"
            ),
            col("mention").alias("drug"),
            lit(1).alias("posts"),
            (col("sentiment") == "negative").cast("int").alias("negative_posts"),
        ).withColumn("day", _to_date("window_start"))
        counts = self.daily_table("counts", self.schema)
        key_cols = ["window_start", "drug"]
        measures = ["posts", "negative_posts"]
        days = _upsert_counts(counts, per_post_df, key_cols, measures, batch_id)

        post_count = col("posts")
        should_alert = (post_count >= ALERT_MIN_POSTS) & (
            col("negative_posts") * 2 >= post_count
        )
        self.daily_table("alerts", self.schema).replace(
            counts.read(days).filter(should_alert), days
        )

    def result(self) -> DataFrame:
        return self.daily_table("alerts", self.schema).read().drop("day")


class AuthorBursts(PostStreamJob):
    """Sessionizes each author's posts into bursts, splitting on gaps longer than 30 minutes.

    Stored bursts are split at midnight, so a late post rewrites only its own date partition, and
    are merged across days on read. Open and closed bursts are stored the same way.
    """

    name = "author_bursts"
    columns = ("post_id", "batch_date", "posted_at", "handle")

    @property
    def pieces(self) -> StoredTable:
        schema = "handle string, burst_start timestamp_ntz, burst_end timestamp_ntz, posts bigint"
        return self.daily_table("daily_bursts", schema)

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        # Posts in a time bucket share a burst, so pre-aggregate to at most 48 rows per author-day.
        time_buckets_df = (
            batch_df.filter(col("handle") != "")
            .groupBy(
                lower("handle").alias("handle"),
                _to_date("posted_at").alias("day"),
                floor_to_interval("posted_at", BURST_GAP_MINUTES).alias("slot"),
            )
            .agg(
                F.min("posted_at").alias("burst_start"),
                F.max("posted_at").alias("burst_end"),
                count("*").alias("posts"),
            )
            .drop("slot")
        )
        self.pieces.merge(
            time_buckets_df,
            lambda old, new: _merge_bursts(old.unionByName(new), "handle", "day"),
            str(batch_id),
        )

    def result(self) -> DataFrame:
        return _merge_bursts(self.pieces.read(), "handle")


def _merge_bursts(intervals_df: DataFrame, *key_cols: str) -> DataFrame:
    max_gap = timedelta(minutes=BURST_GAP_MINUTES)
    return merge_intervals(
        intervals_df, key_cols, "burst_start", "burst_end", "posts", max_gap
    )


def _to_date(timestamp_col: str) -> Column:
    return col(timestamp_col).cast("date")


def _upsert_counts(
    table: StoredTable,
    df: DataFrame,
    key_cols: Sequence[str],
    measures: Sequence[str],
    batch_id: int,
) -> list[str]:
    """Add a micro-batch's measures to the stored totals exactly once. Return the updated days."""

    def sum_measures(counts_df: DataFrame) -> DataFrame:
        return counts_df.groupBy(*key_cols, "day").agg(
            *[F.sum(c).alias(c) for c in measures]
        )

    return table.merge(
        sum_measures(df),
        lambda old, new: sum_measures(old.unionByName(new)),
        str(batch_id),
    )


def stream_post_sentiment(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Replay the archive as a stream, and return each post's sentiment."""
    return PostSentiment(spark, data_dir, output_dir).replay()


def stream_entity_counts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Replay the archive as a stream, and return the hourly entity counts by model and label."""
    return EntityCounts(spark, data_dir, output_dir).replay()


def stream_negative_alerts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Replay the archive as a stream, and return the drug alerts that have not been retracted."""
    return NegativeAlerts(spark, data_dir, output_dir).replay()


def stream_author_bursts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Replay the archive as a stream, and return every author's bursts of activity."""
    return AuthorBursts(spark, data_dir, output_dir).replay()
