from collections import Counter
from pathlib import Path

from pyspark.sql.functions import col, spark_partition_id, when

from tests.support.comparison import collect_sorted_rows
from tests.support.tables import MONDAY, at, make_df
from wardtalk.sources.arrivals import arrival_period_filters
from wardtalk.sources.formats import PARQUET
from wardtalk.sources.partitions import (
    partition_path,
    replace_partitions,
    repartition_by_day,
    repartition_small_scan,
)

SCHEMA = "part string, value int"


def test_only_target_partitions_are_overwritten_or_cleared(spark, output_dir):
    initial_rows = [("replaced", 1), ("emptied: a/b", 2), ("kept", 3)]
    replace_partitions(make_df(spark, SCHEMA, initial_rows), output_dir, ["part"])

    target_partitions = [("replaced",), ("emptied: a/b",), ("never filled",)]
    replace_partitions(
        make_df(spark, SCHEMA, [("replaced", 4)]),
        output_dir,
        ["part"],
        target_partitions,
    )

    assert collect_sorted_rows(PARQUET.read(spark, output_dir, SCHEMA)) == [
        ("kept", 3),
        ("replaced", 4),
    ]


def test_partition_path_matches_spark_escaping(spark, output_dir):
    characters = "".join(map(chr, range(1, 128)))
    values = [characters[:64], characters[64:]]
    replace_partitions(
        make_df(spark, SCHEMA, [(value, 1) for value in values]), output_dir, ["part"]
    )
    assert all(
        Path(partition_path(output_dir, ["part"], (value,))).is_dir()
        for value in values
    )


def test_skewed_day_is_split_across_partitions(spark, many_tasks):
    day = when(col("id") % 3 == 0, 7).otherwise(col("id") % 28)
    repartitioned_df = repartition_by_day(
        spark.range(24_000).withColumn("day", day), "day", "id"
    )
    assignments = collect_sorted_rows(
        repartitioned_df.select(spark_partition_id(), "day")
    )

    rows_per_partition = Counter(partition_id for partition_id, _ in assignments)
    assert max(rows_per_partition.values()) < 1.3 * 24_000 / 8
    assert len(set(assignments)) < 28 + 8


def test_only_small_scans_are_repartitioned_to_default_parallelism(spark):
    parallelism = spark.sparkContext.defaultParallelism
    small_df, large_df = (
        spark.range(0, 1000, 1, num_partitions)
        for num_partitions in (1, parallelism + 1)
    )
    assert repartition_small_scan(small_df, "id").rdd.getNumPartitions() == parallelism
    assert repartition_small_scan(large_df, "id") is large_df


def test_each_row_matches_exactly_one_arrival_period(spark):
    df = make_df(
        spark, "hour int, at timestamp_ntz", [(n, at(MONDAY, n)) for n in range(7)]
    )
    batches = [
        collect_sorted_rows(df.filter(period_filter), "hour")
        for period_filter in arrival_period_filters(df, "at", 3)
    ]
    assert batches == [[(0,), (1,)], [(2,), (3,)], [(4,), (5,), (6,)]]
