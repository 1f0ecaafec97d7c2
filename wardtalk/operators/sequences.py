"""Time-series operators for skewed keys that have too many rows for a single task."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    lag,
    last,
    lead,
    lit,
    struct,
    when,
)

from wardtalk.operators.joins import lookup_join
from wardtalk.operators.ranking import with_range_buckets


def with_previous(
    df: DataFrame, key_col: str, order: Sequence[str], value_col: str
) -> DataFrame:
    """Add ``previous``, the per-key ``lag`` of ``value_col``, which must be non-null.

    Each key's rows are range-bucketed, so most lags resolve within a bucket. Only the first and last
    rows of each bucket share a cross-bucket window. ``df`` is scanned twice.
    """
    bucket_window = Window.partitionBy(key_col, "slice").orderBy(*order)
    prev_value = lag(value_col).over(bucket_window)
    next_value = lead(value_col).over(bucket_window)
    # Interior rows are already resolved, so salt each into its own window partition.
    salt = when(prev_value.isNotNull() & next_value.isNotNull(), struct(*order))
    boundary_window = Window.partitionBy(key_col, "apart").orderBy(*order)
    return (
        with_range_buckets(df, [key_col, *order])
        .withColumns({"previous": prev_value, "apart": salt})
        .withColumn(
            "previous", coalesce("previous", lag(value_col).over(boundary_window))
        )
        .drop("slice", "apart")
    )


def merge_intervals(
    intervals: DataFrame,
    key_cols: Sequence[str],
    start_col: str,
    end_col: str,
    weight_col: str,
    max_gap: timedelta,
) -> DataFrame:
    """Merge each key's intervals that overlap or are at most ``max_gap`` apart, summing weights.

    All intervals for a key are processed in one task, so events must be pre-aggregated to one
    interval per time bucket.
    """
    window = Window.partitionBy(*key_cols).orderBy(start_col, end_col)
    prev_max_end = F.max(end_col).over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        intervals.withColumn("opens", col(start_col) - prev_max_end > lit(max_gap))
        .withColumn("interval_no", count_if("opens").over(window))
        .groupBy(*key_cols, "interval_no")
        .agg(
            F.min(start_col).alias(start_col),
            F.max(end_col).alias(end_col),
            F.sum(weight_col).alias(weight_col),
        )
        .drop("interval_no")
    )


def join_as_of(
    df: DataFrame, snapshots: DataFrame, key_col: str, date_col: str
) -> DataFrame:
    """Join each row to the latest snapshot for its key on or before its date.

    Expects at most one snapshot per key and date. The match is computed once per distinct key and
    date, so each window partition is bounded by the number of dates.
    """
    value_cols = snapshots.drop(key_col, date_col).columns
    snapshot_structs = snapshots.select(
        key_col, date_col, struct(*value_cols).alias("snapshot")
    )
    lookup_keys = df.select(key_col, date_col).distinct()
    fill_window = Window.partitionBy(key_col).orderBy(date_col, "is_asked")
    matched_snapshots = (
        snapshot_structs.unionByName(lookup_keys, allowMissingColumns=True)
        .withColumn("is_asked", col("snapshot").isNull())
        .withColumn("snapshot", last("snapshot", ignorenulls=True).over(fill_window))
        .filter(col("is_asked") & col("snapshot").isNotNull())
        .select(key_col, date_col, "snapshot.*")
    )
    return lookup_join(df, matched_snapshots, [key_col, date_col])
