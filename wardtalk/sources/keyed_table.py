"""Keyed Parquet tables for workloads where each batch updates keys across the whole table."""

import json
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit
from pyspark.sql.types import StructType

from wardtalk.sources.formats import PARQUET
from wardtalk.sources.storage import exists, read_text_file, write_text_file
from wardtalk.sources.tables import create_empty_df


@dataclass(frozen=True)
class KeyedTable:
    """A merge-on-read table: each merge appends only its batch, and reads combine the batches.

    ``combine`` reduces rows in the table's schema to the current records. It must be idempotent,
    tolerating both duplicates and previously combined rows, so that replays and interruptions at
    any point are safe. Concurrent writers are not supported.
    """

    spark: SparkSession
    path: str
    schema: str
    combine: Callable[[DataFrame], DataFrame]
    compact_every: int = 30

    def read(self, keys_df: DataFrame | None = None) -> DataFrame:
        """Return the current records, optionally filtered by a semi join with ``keys_df``."""
        df = self.stored_rows()
        return self.combine(
            df if keys_df is None else df.join(keys_df, keys_df.columns, "semi")
        )

    def stored_rows(self) -> DataFrame:
        return PARQUET.read(self.spark, self.path, self.schema)

    def merge(self, df: DataFrame) -> None:
        side, batch_count = self._state()
        self._append(self.combine(df), side)
        self._note_state(side, batch_count + 1)
        if batch_count + 1 >= self.compact_every:
            self.compact()

    def compact(self) -> None:
        """Copy the current records to the inactive folder before clearing the active one."""
        side, _ = self._state()
        self._append(self.read(), 1 - side)
        self._note_state(1 - side, 0)
        PARQUET.writer(create_empty_df(self.spark, self.schema)).save(
            f"{self.path}/side={side}"
        )

    def _append(self, df: DataFrame, side: int) -> None:
        typed_df = df.to(StructType.fromDDL(self.schema))
        typed_df.write.mode("append").parquet(f"{self.path}/side={side}")

    def _state(self) -> tuple[int, int]:
        """Return the active folder's index and batch count. Lost state only delays compaction."""
        state_path = f"{self.path}/_state"
        text = (
            read_text_file(self.spark, state_path)
            if exists(self.spark, state_path)
            else ""
        )
        return tuple(json.loads(text)) if text.endswith("]") else (0, 0)

    def _note_state(self, side: int, batch_count: int) -> None:
        write_text_file(
            self.spark, f"{self.path}/_state", json.dumps([side, batch_count])
        )


class RevisedTable:
    """A versioned keyed table in which each key's few rows are recomputed and replaced as a set."""

    def __init__(self, spark: SparkSession, path: str, schema: str, key: str):
        def filter_latest_revision(df: DataFrame) -> DataFrame:
            is_latest = col("revision") == F.max("revision").over(
                Window.partitionBy(key)
            )
            return (
                df.withColumn("stands", is_latest)
                .filter("stands")
                .drop("stands")
                .distinct()
            )

        self._revisions = KeyedTable(
            spark, path, f"{schema}, revision bigint", filter_latest_revision
        )

    def read(self) -> DataFrame:
        return self._revisions.read().drop("revision")

    def replace_keys(self, df: DataFrame) -> None:
        last_revision = (
            self._revisions.stored_rows().agg(F.max("revision")).first()[0] or 0
        )
        self._revisions.merge(df.withColumn("revision", lit(last_revision + 1)))
