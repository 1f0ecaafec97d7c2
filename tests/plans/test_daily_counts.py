"""Tests for map-side aggregation of authors in daily entity counts. All posts are synthetic."""

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_distinct, spark_partition_id

from tests.support.comparison import assert_matches_sql, collect_sorted_rows
from tests.support.shuffles import count_shuffled_rows
from tests.support.tables import MONDAY, TUESDAY, post
from wardtalk.operators.joins import BROADCAST_LIMIT_SETTING
from wardtalk.operators.posts import post_texts
from wardtalk.plans.reports.entities import entity_daily_counts
from wardtalk.plans.reports.sql import ENTITY_DAILY_COUNTS
from wardtalk.sources.partitions import IS_SPLIT, TEXT_PER_TASK_SETTING
from wardtalk.sources.tables import read_table

TEXT, POSTS_PER_TASK = "rash after zorvex", 200
UNIFORM_POSTS = [post(i, TEXT, handle=f"@user{i // 2}") for i in range(600)]
SKEWED_POSTS = [post(-i, TEXT, handle=("@wire", None)[i % 2]) for i in range(1, 1201)]


@pytest.fixture
def small_tasks(configure) -> None:
    configure(TEXT_PER_TASK_SETTING, POSTS_PER_TASK * len(TEXT))


def test_shuffles_partial_aggregates_instead_of_per_author_mentions(
    spark, make_tables, small_tasks
):
    counts = entity_daily_counts(spark, make_tables(posts=UNIFORM_POSTS))

    assert collect_sorted_rows(counts, "mention", "posts", "authors") == [
        ("rash", 600, 300),
        ("zorvex", 600, 300),
    ]
    assert 0 < count_shuffled_rows(counts, "mention") < 30


def test_only_skewed_authors_are_split_across_partitions(
    spark, make_tables, small_tasks
):
    posts = read_table(spark, make_tables(posts=UNIFORM_POSTS + SKEWED_POSTS), "posts")

    texts = post_texts(posts, "batch_date", "handle", together="handle")

    partitioned = texts.withColumn("task", spark_partition_id())
    authors = partitioned.groupBy("handle", IS_SPLIT).agg(
        count_distinct("task").alias("tasks")
    )
    split_authors = authors.filter(col(IS_SPLIT) | (col("tasks") > 1))
    assert collect_sorted_rows(split_authors, "handle", IS_SPLIT) == [
        (None, True),
        ("@wire", True),
    ]
    assert (
        partitioned.groupBy("task").count().agg(F.max("count")).first()[0]
        <= POSTS_PER_TASK
    )


@pytest.mark.parametrize("limit", [2**20, -1], ids=["broadcast", "no_broadcast"])
def test_author_split_across_partitions_is_counted_once(
    spark, make_tables, small_tasks, configure, limit
):
    configure(BROADCAST_LIMIT_SETTING, limit)
    configure("spark.sql.autoBroadcastJoinThreshold", limit)
    data_dir = make_tables(
        posts=[*UNIFORM_POSTS, *SKEWED_POSTS, post(600, TEXT, TUESDAY, handle="@WIRE")]
    )
    assert_matches_sql(
        entity_daily_counts(spark, data_dir), data_dir, ENTITY_DAILY_COUNTS
    )


def test_distinct_counts_deduplicate_ids_and_ignore_nulls(spark, make_tables):
    posts = [
        *[post(1, "rash, rash")] * 2,
        post(2, "Rash", handle="@ANN"),
        post(3, "rash", handle=None),
        post(4, "rash", handle=""),
        *[post(5, "rash", handle=handle) for handle in ("@bob", "@cy")],
        *[post(None, "rash")] * 2,
        post(6, "rash", batch_date=None),
        *[post(7 + i, text) for i, text in enumerate([None, "", '""', " "])],
    ]
    assert collect_sorted_rows(
        entity_daily_counts(spark, make_tables(posts=posts))
    ) == [
        (None, "ner_clinical", "rash", "PROBLEM", 1, 1, 1),
        (MONDAY, "ner_clinical", "rash", "PROBLEM", 7, 6, 2),
    ]


@pytest.mark.parametrize("posts", [[], [post(1, None)]], ids=["no_posts", "no_text"])
def test_input_without_text_returns_no_rows(spark, make_tables, posts):
    assert entity_daily_counts(spark, make_tables(posts=posts)).isEmpty()
