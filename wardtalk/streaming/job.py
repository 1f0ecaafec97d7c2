"""Shared streaming job logic: file ingestion, deduplication, checkpoint recovery and replay.

Rows may arrive arbitrarily late, so no watermark could evict entries from Spark's state store, and
streaming ``dropDuplicates`` would shuffle all duplicates of a row to one task. Seen keys and
results are stored in date-partitioned tables instead. A micro-batch reads and rewrites only the
affected partitions, so its cost doesn't grow with the history.
"""

from abc import ABC, abstractmethod
from collections.abc import Sequence
from typing import ClassVar

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    asc_nulls_first,
    col,
    isnotnull,
    lit,
    row_number,
    struct,
)
from pyspark.sql.streaming import StreamingQuery

from wardtalk.session import run_concurrently
from wardtalk.sources.arrivals import DEFAULT_BATCHES, arrival_period_filters
from wardtalk.sources.partitions import (
    iter_distinct_partitions,
    read_partitions,
    replace_partitions,
)
from wardtalk.sources.storage import new_shared_path
from wardtalk.sources.tables import SCHEMAS, read_table

# Spark's placeholder for null values in partition directory names.
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


class StreamJob(ABC):
    """Base class for streaming jobs over one input table, with lookup tables in ``data_dir``.

    The checkpoint and output tables are stored in ``<output_dir>/<name>``. Restarting with the same
    directory resumes from the checkpoint.
    """

    name: ClassVar[str]
    table: ClassVar[str]
    # The arrival timestamp column and the input columns to select.
    arrived_at: ClassVar[str]
    columns: ClassVar[Sequence[str]] = ("*",)
    # Deduplication key of the prepared rows; duplicates must also share ``batch_date``. Only the
    # first occurrence is processed. None for jobs that are unaffected by duplicates.
    key: ClassVar[str | None] = None

    def __init__(
        self, spark: SparkSession, data_dir: str, output_dir: str | None = None
    ):
        self.spark = spark
        self.data_dir = data_dir
        self.folder = f"{output_dir or new_shared_path(spark, 'stream')}/{self.name}"

    @abstractmethod
    def prepare(self, input_df: DataFrame) -> DataFrame:
        """Apply row-level transformations, leaving ``batch_date`` unchanged."""

    @abstractmethod
    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        """Write a micro-batch. Must be idempotent, as the batch may be retried after a restart."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the output written so far."""

    def start(
        self, inbox: str, every: str | None = None, files_per_batch: int | None = None
    ) -> StreamingQuery:
        """Process the files in ``inbox`` and stop, or poll at an interval like ``15 minutes``."""
        reader = self.spark.readStream.schema(SCHEMAS[self.table])
        # By default Spark ignores files more than a week older than the latest file it has seen.
        reader = reader.option("maxFileAge", "36500d")
        if files_per_batch:
            reader = reader.option("maxFilesPerTrigger", files_per_batch)
        trigger = {"processingTime": every} if every else {"availableNow": True}
        return (
            reader.parquet(inbox)
            .select(*self.columns)
            .writeStream.option("checkpointLocation", f"{self.folder}/checkpoint")
            .trigger(**trigger)
            .foreachBatch(self._apply_unseen if self.key else self._apply_all)
            .start()
        )

    def replay(self, num_batches: int = DEFAULT_BATCHES) -> DataFrame:
        """Backfill the job's tables by replaying the input table in arrival order.

        The stream stops after each batch and restarts from its checkpoint for the next, simulating
        scheduled runs.
        """
        inbox = f"{self.folder}/inbox"
        history_df = read_table(self.spark, self.data_dir, self.table)
        for predicate in arrival_period_filters(
            history_df, self.arrived_at, num_batches
        ):
            history_df.filter(predicate).select(*self.columns).write.mode(
                "append"
            ).parquet(inbox)
            self.start(inbox).awaitTermination()
        return self.result()

    def _apply_all(self, input_df: DataFrame, batch_id: int) -> None:
        self.apply(self.prepare(input_df), batch_id)

    def _apply_unseen(self, input_df: DataFrame, batch_id: int) -> None:
        """Process rows whose keys were not seen in earlier micro-batches, and record those keys.

        A single shuffle by key deduplicates both within and across batches. The result is staged
        to avoid recomputing it for each output.
        """
        staging_path = f"{self.folder}/current_batch"
        seen_keys_path = f"{self.folder}/seen_keys"
        batch_df = self.prepare(input_df)
        key_cols = [self.key, "batch_date"]
        # Get the partition dates from the raw input to avoid parsing it.
        dates_df = input_df.select(col("batch_date").cast("string")).fillna(
            _NULL_PARTITION
        )
        days = [day for (day,) in iter_distinct_partitions(dates_df, "batch_date")]
        schema = f"{batch_df.select(key_cols).schema.toDDL()}, batch_id bigint"
        seen_keys_df = read_partitions(
            self.spark, seen_keys_path, schema, "batch_date", days
        )
        prior_keys_df = seen_keys_df.filter(col("batch_id") < batch_id)

        deduped_df = _deduplicate_batch(batch_df, prior_keys_df, self.key)
        deduped_df.write.mode("overwrite").parquet(staging_path)
        staged_df = self.spark.read.schema(deduped_df.schema).parquet(staging_path)
        run_concurrently(
            self.spark,
            lambda: append_batch(staged_df.select(key_cols), seen_keys_path, batch_id),
            lambda: self.apply(staged_df, batch_id),
        )


def append_batch(
    df: DataFrame, path: str, batch_id: int, rebalance: bool = True
) -> None:
    """Append a micro-batch, partitioned by date and batch ID. A retry overwrites its partitions."""
    df = df.withColumn("batch_id", lit(batch_id))
    replace_partitions(df, path, ["batch_date", "batch_id"], rebalance=rebalance)


def _deduplicate_batch(
    batch_df: DataFrame, prior_keys_df: DataFrame, key_col: str
) -> DataFrame:
    """Return one row per key in the batch, excluding keys present in ``prior_keys_df``.

    Prior keys have a null ``row`` struct, so they rank ahead of their duplicates. A join would need
    a second sort in each task. Duplicates are dropped both before and after the shuffle.
    """
    keyed_df = batch_df.select(
        key_col, struct(*batch_df.drop(key_col).columns).alias("row")
    )
    dedup_window = Window.partitionBy(key_col).orderBy(asc_nulls_first("row"))
    return (
        keyed_df.unionByName(prior_keys_df.select(key_col), allowMissingColumns=True)
        .withColumn("copy_no", row_number().over(dedup_window))
        .filter((col("copy_no") == 1) & isnotnull("row"))
        .select(key_col, "row.*")
    )
