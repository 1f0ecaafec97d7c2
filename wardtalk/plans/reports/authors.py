"""Author profiles, mention networks and influence scores. An author is a lowercased handle."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    coalesce,
    col,
    collect_set,
    count,
    desc,
    explode,
    explode_outer,
    max_by,
    size,
    struct,
    when,
)

from wardtalk.functions.labels import author
from wardtalk.functions.text import HANDLE, extract_lowercase_matches
from wardtalk.operators.chunks import DISEASES_MODEL, find_mentions, get_model_terms
from wardtalk.operators.graphs import connected_components, page_rank
from wardtalk.operators.joins import lookup_join
from wardtalk.operators.posts import POST_KEY, deduplicate_posts, post_texts
from wardtalk.operators.ranking import top_n_per_group
from wardtalk.sources.storage import materialize
from wardtalk.sources.tables import Days, read_table


def author_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each author's activity, latest name and categories, and most mentioned disease."""
    posts = _read_posts_with_handle(spark, data_dir)

    def get_latest_non_empty(column: str) -> Column:
        sort_key = when(col(column) != "", struct("received_at", "post_id"))
        return max_by(column, sort_key).alias(column)

    profile_cols = ["author_name", "stakeholder_categories"]
    activity = (
        deduplicate_posts(posts, author(), "batch_date", "received_at", *profile_cols)
        .groupBy("author")
        .agg(
            count("*").alias("posts"),
            size(collect_set("batch_date")).alias("active_days"),
            *map(get_latest_non_empty, profile_cols),
        )
    )
    terms = get_model_terms(
        read_table(spark, data_dir, "entity_lexicon"), DISEASES_MODEL
    )
    disease_counts = (
        find_mentions(post_texts(posts, author()), terms, POST_KEY)
        .groupBy("author", col("mention").alias("main_disease"))
        .agg(count("*").alias("disease_posts"))
    )
    top_df = top_n_per_group(
        disease_counts, ["author"], [desc("disease_posts"), "main_disease"], 1
    )
    profiles = activity.join(top_df.drop("place"), "author", "left").fillna(
        {"disease_posts": 0}
    )
    return profiles.withColumnRenamed("author", "handle")


def mention_influence(
    spark: SparkSession, data_dir: str, days: Days = None, iterations: int = 20
) -> DataFrame:
    """Score influence with PageRank on the mention and repost graph, weighted by post count."""
    posts = _read_posts_with_handle(spark, data_dir, days).filter(
        col("contents").contains("@")
    )
    edges = (
        deduplicate_posts(posts, author(), _mentioned_handles().alias("mentioned"))
        .select(col("author").alias("source"), explode("mentioned").alias("target"))
        .filter(col("source") != col("target"))
        .groupBy("source", "target")
        .agg(count("*").alias("weight"))
    )
    return page_rank(edges, iterations).toDF("handle", "influence", "mentioned_by")


def mention_networks(
    spark: SparkSession, data_dir: str, days: Days = None
) -> DataFrame:
    """Find the mention graph's connected components, each named by its first handle when sorted."""
    posts = _read_posts_with_handle(spark, data_dir, days)
    edges = posts.select(
        author().alias("source"), explode_outer(_mentioned_handles()).alias("target")
    )
    edges = materialize(edges.distinct())
    authors = edges.select(col("source").alias("node")).distinct()
    members = materialize(
        authors.join(connected_components(edges.dropna()), "node", "full").select(
            col("node").alias("handle"),
            coalesce("component", "node").alias("component"),
        )
    )
    networks = members.groupBy("component").agg(
        F.min("handle").alias("network"), count("*").alias("members")
    )
    return lookup_join(members, networks, "component").drop("component")


def _read_posts_with_handle(
    spark: SparkSession, data_dir: str, days: Days = None
) -> DataFrame:
    return read_table(spark, data_dir, "posts", days).filter(col("handle") != "")


def _mentioned_handles() -> Column:
    return array_distinct(extract_lowercase_matches("contents", HANDLE))
