"""Report on the size and speed of repost cascades."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    count,
    count_distinct,
    lit,
    lower,
    regexp_extract,
    sha2,
    struct,
)

from wardtalk.functions.labels import author
from wardtalk.functions.text import HANDLE
from wardtalk.operators.joins import lookup_join
from wardtalk.operators.posts import deduplicate_posts
from wardtalk.operators.ranking import exact_medians
from wardtalk.sources.storage import materialize
from wardtalk.sources.tables import read_table

_REPOST_PATTERN = rf"(?s)\ART ({HANDLE}): (.*)"


def repost_cascades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match reposts to their original and compute the repost count, author count and median delay.

    A repost has the form ``RT @<name>: <message>``. Its original is the earliest post received from
    that handle with exactly that message. Delays are in seconds. Messages are joined by hash, and
    the median is distributed across tasks even for a hot key such as a viral message.
    """
    posts = read_table(spark, data_dir, "posts")
    source_handle, message = (
        regexp_extract("contents", _REPOST_PATTERN, group) for group in (1, 2)
    )
    reposts = materialize(
        deduplicate_posts(
            posts.filter(col("contents").startswith("RT @") & (source_handle != "")),
            lower(source_handle).alias("source_handle"),
            message.alias("message"),
            author(),
            "posted_at",
        ).withColumn("cascade", _cascade_key(col("source_handle"), col("message")))
    )
    originals = materialize(
        posts.withColumn("cascade", _cascade_key(author(), col("contents")))
        .filter(col("handle").rlike(rf"\A{HANDLE}\z"))
        .groupBy("cascade")
        .agg(F.min(struct("received_at", "post_id", "posted_at")).alias("original"))
        .join(reposts.select("cascade").distinct(), "cascade")
    )
    delay = (col("posted_at") - col("original.posted_at")).cast("decimal(20, 6)")
    delays = lookup_join(reposts, originals, "cascade", "inner").select(
        "cascade", delay.alias("delay")
    )
    return (
        reposts.groupBy("cascade", "source_handle", "message")
        .agg(count("*").alias("reposts"), count_distinct("author").alias("reposters"))
        .join(originals, "cascade", "left")
        .join(exact_medians(delays, ["cascade"], "delay"), "cascade", "left")
        .select(
            "source_handle",
            "message",
            col("original.post_id").alias("original_id"),
            "reposts",
            "reposters",
            col("median").cast("double").alias("median_delay"),
        )
    )


def _cascade_key(handle: Column, message: Column) -> Column:
    return sha2(concat(handle, lit(" "), message), 256)
