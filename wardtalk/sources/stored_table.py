"""A plain partitioned Parquet table that supports incremental merges."""

import json
from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from wardtalk.sources.formats import PARQUET
from wardtalk.sources.partitions import (
    iter_distinct_partitions,
    read_partitions,
    replace_partitions,
)
from wardtalk.sources.storage import list_names, read_text_file, write_text_file


@dataclass(frozen=True)
class StoredTable:
    """A single-writer table. Any Parquet reader can read ``path``."""

    spark: SparkSession
    path: str
    schema: str
    partition_column: str

    def read(self, partitions: Sequence[str] | None = None) -> DataFrame:
        if partitions is None:
            return PARQUET.read(self.spark, self.path, self.schema)
        column = self.partition_column
        return read_partitions(self.spark, self.path, self.schema, column, partitions)

    def replace(self, df: DataFrame, partitions: Iterable[str]) -> None:
        """Overwrite the given partitions with ``df``, projected to the table's columns."""
        target_partitions = ((value,) for value in partitions)
        df = df.select(StructType.fromDDL(self.schema).names)
        replace_partitions(df, self.path, [self.partition_column], target_partitions)

    def merge(
        self,
        incoming_df: DataFrame,
        combine: Callable[[DataFrame, DataFrame], DataFrame],
        change_id: str | None = None,
    ) -> list[str]:
        """Overwrite the partitions in ``incoming_df`` with ``combine(existing_df, incoming_df)``.

        The result is staged in a write-ahead journal before being published, so an interrupted run
        loses no data: the next merge finishes publishing it. A merge with the same ``change_id`` as
        the previous one is treated as a replay and skipped.

        Returns the affected partitions.
        """
        last_change_id = self.recover()
        incoming_df = incoming_df.persist()
        try:
            partitions = [
                value
                for (value,) in iter_distinct_partitions(
                    incoming_df, self.partition_column
                )
            ]
            change = {"id": change_id or uuid4().hex, "partitions": partitions}
            if partitions and change["id"] != last_change_id:
                PARQUET.writer(combine(self.read(partitions), incoming_df)).save(
                    self._journal
                )
                write_text_file(
                    self.spark, f"{self._journal}/_change", json.dumps(change)
                )
                write_text_file(self.spark, f"{self._journal}/_ready")
        finally:
            incoming_df.unpersist()
        self.recover()
        return partitions

    def recover(self) -> str | None:
        """Publish the journaled change if pending and return its ID, or None if none is ready."""
        journal_files = list_names(self.spark, self._journal)
        if not {"_change", "_ready"} <= journal_files:
            return None
        change = json.loads(read_text_file(self.spark, f"{self._journal}/_change"))
        if change["id"] != self._published_change():
            self.replace(
                PARQUET.read(self.spark, self._journal, self.schema),
                change["partitions"],
            )
            write_text_file(self.spark, f"{self.path}/_published", change["id"])
        return change["id"]

    def _published_change(self) -> str | None:
        if "_published" not in list_names(self.spark, self.path):
            return None
        return read_text_file(self.spark, f"{self.path}/_published")

    @property
    def _journal(self) -> str:
        return f"{self.path}.journal"
