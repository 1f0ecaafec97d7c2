"""Select and clean archived posts, and report on post volume and late arrivals."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    date_sub,
    datediff,
    greatest,
    grouping_id,
    length,
    lit,
)

from wardtalk.functions.days import midnight, window_end, window_start
from wardtalk.functions.labels import author, collection
from wardtalk.operators.posts import deduplicate_posts, post_texts
from wardtalk.sources.tables import get_day_range, read_table

MONITORED_COLLECTIONS = ("heart", "brain", "cancer", "immune")


def select_yesterday_posts(
    spark: SparkSession,
    data_dir: str,
    run_day: date | None = None,
    collections: Sequence[str] = MONITORED_COLLECTIONS,
    language: str = "en",
) -> DataFrame:
    """Select posts written yesterday (UTC) in the daily request's language and collections.

    ``run_day`` defaults to the archive's latest batch date. The window includes its entire last second.
    """
    posts = read_table(spark, data_dir, "posts")
    today = lit(run_day) if run_day else get_day_range(posts).last
    yesterday = date_sub(today, 1)
    filtered_posts = posts.filter(
        (col("posted_at") >= midnight(yesterday))
        & (col("posted_at") < midnight(today))
        & (col("lang") == language)
        & col("collection_name").isin(list(collections))
    )
    window_bounds = {
        "window_start": window_start(yesterday),
        "window_end": window_end(yesterday),
    }
    unique_posts = deduplicate_posts(
        filtered_posts, "collection_name", "handle", "contents", "posted_at"
    )
    return unique_posts.withColumns(window_bounds)


def clean_post_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate non-empty posts, strip quotes and keep the manual label as ``original_sentiment``."""
    posts = read_table(spark, data_dir, "posts")
    raw_length = length("contents").alias("raw_length")
    return post_texts(posts, "batch_date", "handle", "sentiment", raw_length).select(
        "post_id",
        "batch_date",
        "handle",
        col("text").alias("contents"),
        (col("raw_length") - length("text")).alias("quotes_removed"),
        col("sentiment").alias("original_sentiment"),
    )


def late_arrival_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each day's posts that arrived on a later day and would be missed by a daily extract."""
    posts = read_table(spark, data_dir, "posts").filter(col("posted_at").isNotNull())
    lag_days = greatest(datediff(col("received_at").cast("date"), "posted_day"), lit(0))
    return (
        deduplicate_posts(
            posts, col("posted_at").cast("date").alias("posted_day"), "received_at"
        )
        .groupBy("posted_day")
        .agg(
            count("*").alias("posts"),
            count_if(lag_days > 0).alias("late_posts"),
            (count_if(lag_days > 0) / count("*")).alias("late_share"),
            F.max(lag_days).alias("max_lag_days"),
            F.max("received_at").alias("complete_at"),
        )
    )


def post_volume_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count posts, reposts and distinct authors by collection and day, with subtotals and a total."""
    is_repost = col("contents").startswith("RT @").alias("is_repost")
    posts = read_table(spark, data_dir, "posts")
    # Pre-aggregate by author, because the cube replicates its input for each grouping set.
    author_counts = (
        deduplicate_posts(posts, collection(), "batch_date", author(), is_repost)
        .groupBy("collection_name", "batch_date", "author")
        .agg(count("*").alias("posts"), count_if("is_repost").alias("reposts"))
    )
    grains = lit(["collection_day", "collection", "day", "total"])
    totals = author_counts.cube("collection_name", "batch_date").agg(
        grains[grouping_id().cast("int")].alias("grain"),
        F.sum("posts").alias("posts"),
        F.sum("reposts").alias("reposts"),
        count_distinct("author").alias("authors"),
    )
    return totals.select(
        "grain",
        coalesce("collection_name", lit("all")).alias("collection_name"),
        coalesce(col("batch_date").cast("string"), lit("all")).alias("batch_day"),
        "posts",
        "reposts",
        "authors",
    )
