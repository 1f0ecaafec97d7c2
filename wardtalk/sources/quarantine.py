"""Quarantine invalid input, along with its rejection reason, for inspection and replay.

Readers flag invalid rows with a non-null ``reason`` and store their text in ``raw``. A row with a
null ``record_no`` represents an entire response or file.
"""

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from wardtalk.sources.partitions import Partition, replace_partitions


def filter_accepted(rows: DataFrame) -> DataFrame:
    """Return the records that passed validation."""
    is_valid = col("reason").isNull() & col("record_no").isNotNull()
    return rows.filter(is_valid).drop("reason", "raw")


def filter_rejected(rows: DataFrame, *source_columns: str) -> DataFrame:
    """Return rejected records, responses and files, with the columns that identify their source."""
    rejected_df = rows.filter(col("reason").isNotNull())
    return rejected_df.select(*source_columns, "record_no", "reason", "raw")


def write_quarantine(
    rows: DataFrame,
    path: str,
    source_id: str,
    days: Iterable[Partition],
    day: str = "batch_date",
) -> None:
    """Write rejected rows partitioned by day, overwriting any earlier output for ``days``."""
    replace_partitions(filter_rejected(rows, source_id, day), path, [day], days)
