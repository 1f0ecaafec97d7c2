"""Approximate top hashtags per collection, using a fixed-size frequent-items sketch."""

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array_distinct,
    call_function,
    col,
    count,
    explode,
    inline,
    lit,
)

from wardtalk.functions.labels import collection
from wardtalk.functions.text import HASHTAG, extract_lowercase_matches
from wardtalk.operators.posts import deduplicate_posts
from wardtalk.sources.tables import Days, read_table

# A frequent-items sketch with m counters has an error of at most 3.5 / m of the total count.
_SKETCH_ERROR = 3.5


def approx_top_hashtags(
    spark: SparkSession, data_dir: str, days: Days = None, min_share: float = 0.01
) -> DataFrame:
    """Return all hashtags with at least ``min_share`` of a collection's hashtag uses.

    Hashtags below half that share are never returned. The sketch is sized to keep the error in
    ``posts`` under ``min_share / 8`` of all uses, and the threshold is midway between
    ``min_share / 2`` and ``min_share``.
    """
    num_counters = math.ceil(8 * _SKETCH_ERROR / min_share)
    max_tags = math.ceil(2 / min_share)
    top_k = call_function(
        "approx_top_k", col("hashtag"), lit(max_tags), lit(num_counters)
    )
    posts = read_table(spark, data_dir, "posts", days).filter(
        col("contents").contains("#")
    )
    hashtags = array_distinct(extract_lowercase_matches("contents", HASHTAG)).alias(
        "hashtags"
    )
    return (
        deduplicate_posts(posts, collection(), hashtags)
        .withColumn("hashtag", explode("hashtags"))
        .groupBy("collection_name")
        .agg(top_k.alias("top"), count("*").alias("total_uses"))
        .select(
            "collection_name", inline("top").alias("hashtag", "posts"), "total_uses"
        )
        .filter(col("posts") >= 0.75 * min_share * col("total_uses"))
    )
