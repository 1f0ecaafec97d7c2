import random
from collections import Counter

from pyspark.sql.functions import col, desc, greatest, lit

from tests.support.comparison import sort_rows, collect_sorted_rows
from tests.support.tables import make_df
from wardtalk.operators.ranking import (
    greatest_rows,
    top_n_per_group,
    with_rank,
    with_range_buckets,
)


def test_greatest_rows_preserves_nulls(spark):
    rows = [("a", 1, "old"), ("a", 2, None), (None, 1, "only")]
    notes = make_df(spark, "name string, day int, note string", rows)
    assert collect_sorted_rows(greatest_rows(notes, ["name"], ["day"])) == [
        (None, 1, "only"),
        ("a", 2, None),
    ]


def test_top_n_assigns_consecutive_row_numbers_to_ties(spark):
    rows = [(1, "c", 5), (1, "b", 5), (1, "a", 1), (2, "a", 0)]
    counts = make_df(spark, "day int, name string, posts int", rows)
    top_n = top_n_per_group(counts, ["day"], [desc("posts"), "name"], 2)
    assert collect_sorted_rows(top_n, "day", "place", "name") == [
        (1, 1, "b"),
        (1, 2, "c"),
        (2, 1, "a"),
    ]


def test_range_buckets_are_balanced_with_skewed_key(spark, many_tasks):
    skewed_df = spark.range(24_000).withColumn("key", greatest(col("id"), lit(20_000)))
    buckets = [
        bucket
        for _, bucket in collect_sorted_rows(
            with_range_buckets(skewed_df, ["key", "id"]), "id", "slice"
        )
    ]
    assert buckets == sorted(buckets)
    assert max(Counter(buckets).values()) < 1.5 * 24_000 / 8


def test_rank_is_one_plus_count_of_greater_values(spark, many_tasks):
    rng = random.Random(2)
    values = [
        0.0,
        -3.5,
        1e-9,
        50.0,
        50.0001,
        50.0002,
        1e12,
        *[rng.random() for _ in range(50)],
    ]
    rows = [(row_id, row_id % 3, rng.choice(values)) for row_id in range(600)]

    ranked = with_rank(
        make_df(spark, "id int, day int, rank double", rows), ["day"], "rank"
    )

    assert collect_sorted_rows(ranked, "id", "place") == sort_rows(
        (
            row_id,
            1
            + sum(
                other_day == day and other_value > value
                for _, other_day, other_value in rows
            ),
        )
        for row_id, day, value in rows
    )
