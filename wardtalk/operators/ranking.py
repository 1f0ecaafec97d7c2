"""Select and rank rows within groups without sorting an entire group in a single task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, desc, spark_partition_id, struct

from wardtalk.operators.joins import lookup_join
from wardtalk.sources.storage import materialize


def greatest_rows(
    rows: DataFrame, group: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Return each group's maximum row by ``order``, using partial aggregation before the shuffle."""
    sort_cols = [c for c in dict.fromkeys([*order, *rows.columns]) if c not in group]
    max_rows = rows.groupBy(*group).agg(F.max(struct(*sort_cols)).alias("greatest"))
    return max_rows.select(*group, "greatest.*").select(rows.columns)


def top_n_per_group(
    rows: DataFrame, group: Sequence[str], order: Sequence[Column | str], n: int
) -> DataFrame:
    """Return the top ``n`` rows per group, with their 1-based row number in ``place``.

    For ``n`` up to 1,000, Spark applies the limit in each task before the shuffle.
    """
    row_number = F.row_number().over(Window.partitionBy(*group).orderBy(*order))
    return rows.withColumn("place", row_number).filter(col("place") <= n)


def with_range_buckets(rows: DataFrame, order: Sequence[str]) -> DataFrame:
    """Range-partition into roughly equal buckets, with a ``slice`` ID that increases with ``order``.

    Bucket boundaries are sampled, so they adapt to skew but are nondeterministic across
    evaluations. ``rows`` is scanned twice.
    """
    return rows.repartitionByRange(*order).withColumn("slice", spark_partition_id())


def with_rank(rows: DataFrame, group: Sequence[str], value_col: str) -> DataFrame:
    """Add ``place``, the rank within the group by descending ``value_col``, as in SQL ``RANK``.

    ``rows`` is scanned more than once.
    """
    return lookup_join(
        rows,
        _rank_values(rows, group, value_col).drop("rows", "total"),
        [*group, value_col],
    )


def exact_medians(rows: DataFrame, group: Sequence[str], value_col: str) -> DataFrame:
    """Compute each group's ``median``, ignoring nulls. Even counts average the two middle values."""
    ranks = _rank_values(rows.dropna(subset=value_col), group, value_col)
    preceding_count = col("place") - 1
    midpoint = col("total") / 2
    middle_values = ranks.filter(
        (preceding_count <= midpoint) & (midpoint <= preceding_count + col("rows"))
    )
    return middle_values.groupBy(*group).agg(avg(value_col).alias("median"))


def _rank_values(rows: DataFrame, group: Sequence[str], value_col: str) -> DataFrame:
    """Return each group's values with count (``rows``), rank (``place``) and group size (``total``).

    Rows are counted by value, and the values are range-bucketed. The rank is 1 plus the row counts
    of all higher buckets and of the higher values in the same bucket.
    """
    value_counts = rows.groupBy(*group, value_col).agg(count("*").alias("rows"))
    bucketed_counts = materialize(with_range_buckets(value_counts, [*group, value_col]))
    total = F.sum("rows").over(Window.partitionBy(*group)).alias("total")
    bucket_offsets = (
        bucketed_counts.groupBy(*group, "slice")
        .agg(F.sum("rows").alias("rows"))
        .select(
            *group,
            "slice",
            _count_preceding_rows(group, "slice").alias("in_higher_slices"),
            total
        )
    )
    rank = (
        1
        + col("in_higher_slices")
        + _count_preceding_rows([*group, "slice"], value_col)
    )
    joined = bucketed_counts.join(bucket_offsets, [*group, "slice"])
    return joined.select(*group, value_col, rank.alias("place"), "rows", "total")


def _count_preceding_rows(group: Sequence[str], value_col: str) -> Column:
    cumulative_window = Window.partitionBy(*group).orderBy(desc(value_col))
    return F.sum("rows").over(cumulative_window) - col("rows")
