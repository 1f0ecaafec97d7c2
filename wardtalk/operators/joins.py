"""Lookup joins that tolerate skewed join keys."""

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, xxhash64

BROADCAST_LIMIT_SETTING = "spark.wardtalk.broadcastLimitBytes"
DEFAULT_BROADCAST_LIMIT = 16 * 1024 * 1024


def get_broadcast_limit(df: DataFrame) -> int:
    """Return the library's broadcast size limit in bytes."""
    return int(
        df.sparkSession.conf.get(BROADCAST_LIMIT_SETTING, str(DEFAULT_BROADCAST_LIMIT))
    )


def fits_broadcast(df: DataFrame) -> bool:
    """Check whether the optimizer's size estimate for ``df`` is within the broadcast limit."""
    size_bytes = int(
        str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())
    )
    return size_bytes <= get_broadcast_limit(df)


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Add a broadcast hint only if the estimated size of ``df`` is within the broadcast limit.

    Otherwise the join shuffles both sides, and adaptive query execution splits skewed partitions.
    """
    return broadcast(df) if fits_broadcast(df) else df


def lookup_join(
    df: DataFrame, lookup_df: DataFrame, on: str | Sequence[str], how: str = "left"
) -> DataFrame:
    """Equi-join ``lookup_df`` to ``df`` on the ``on`` columns, whose types must match.

    The join key is a 64-bit hash of those columns, and a residual condition compares the columns
    themselves, so the result is exact. This has two benefits. A broadcast join probes by a long
    instead of a string, which is several times faster. A shuffle join gets a new exchange on both
    sides, even if ``lookup_df`` was just grouped by the same columns, which adaptive query
    execution requires in order to split skewed partitions.
    """
    join_keys = [on] if isinstance(on, str) else list(on)
    key_aliases = {key: f"looked_up_{key}" for key in join_keys}
    condition = xxhash64(*join_keys) == xxhash64(*key_aliases.values())
    for key, alias in key_aliases.items():
        # Use between() because Spark would add an equality predicate to the join key.
        condition &= col(key).between(col(alias), col(alias))
    return df.join(lookup_df.withColumnsRenamed(key_aliases), condition, how).drop(
        *key_aliases.values()
    )


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, dfs)
