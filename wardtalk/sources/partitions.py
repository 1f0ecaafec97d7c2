"""Repartitioning helpers and partition overwrites that leave no stale data after a rerun."""

import logging
import math
import re
from collections.abc import Iterable, Iterator, Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    col,
    concat_ws,
    floor,
    get,
    lit,
    octet_length,
    pmod,
    when,
    xxhash64,
)

from wardtalk.operators.joins import broadcast_if_small, lookup_join
from wardtalk.sources.formats import PARQUET, Format
from wardtalk.sources.storage import exists, list_names, materialize, write_text_file
from wardtalk.sources.tables import Days, create_empty_df

logger = logging.getLogger(__name__)

Partition = tuple[str, ...]

TEXT_PER_TASK_SETTING = "spark.wardtalk.textBytesPerTask"
# Sorting and grouping tokens can use up to 50 times the size of the input text in memory.
DEFAULT_TEXT_PER_TASK = 8 * 1024 * 1024
TASK_NO = "task_no"
IS_SPLIT = "is_split"

# For small inputs, the target bytes per task may shrink by up to this factor to use all cores.
_MAX_COMPRESSION_RATIO = 16
_BUCKETS_PER_DAY = 512
# A group is split if its size exceeds the per-task byte budget divided by this value.
_GROUPS_PER_TASK = 64
# Allocate extra tasks because unsplit groups distribute less evenly and are aggregated in-task.
_GROUP_HEADROOM_FACTOR = 1.5
# Approximate in-memory size of a token row, excluding its text.
_TOKEN_ROW_BYTES = 200
# Characters that Spark escapes as %XX in partition folder names.
_PARTITION_ESCAPE_PATTERN = re.compile(r"""[\x01-\x1f\x7f"#%'*/:=?\[\\\]^{]""")


def iter_distinct_partitions(rows: DataFrame, *columns: str) -> Iterator[Partition]:
    """Yield distinct partition values as strings. No Spark job runs until iteration starts."""
    values_df = (
        rows.select(*columns)
        .distinct()
        .select([col(c).cast("string") for c in columns])
    )
    yield from sorted(map(tuple, values_df.collect()))


def get_target_day_partitions(
    rows: DataFrame, days: Days, column: str = "batch_date"
) -> Iterable[Partition]:
    """Return a run's target partitions: all ``days`` if given, otherwise the days in ``rows``."""
    return (
        iter_distinct_partitions(rows, column)
        if days is None
        else [(str(d),) for d in sorted(set(days))]
    )


def read_partitions(
    spark: SparkSession, path: str, schema: str, column: str, values: Iterable[str]
) -> DataFrame:
    """Read selected partitions of a Parquet table without listing files in the others."""
    folders = [partition_path(path, [column], (value,)) for value in values]
    folders = [folder for folder in folders if exists(spark, folder)]
    if not folders:
        return create_empty_df(spark, schema)
    return spark.read.schema(schema).option("basePath", path).parquet(*folders)


def estimate_task_count(rows: DataFrame, text_bytes: Column) -> int | None:
    """Return the task count that bounds text bytes per task, or None if Spark's default suffices.

    Spark sizes tasks by shuffle bytes, which doesn't account for later tokenization. The text is
    measured directly because its on-disk size is skewed by filters and compression. This eagerly
    evaluates ``rows``, so it should be cheap to compute.
    """
    spark = rows.sparkSession
    tasks = math.ceil(
        (rows.agg(F.sum(text_bytes)).first()[0] or 0) / _get_text_bytes_per_task(spark)
    )
    shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    if tasks <= min(shuffle_partitions, spark.sparkContext.defaultParallelism):
        return None
    # Spark eliminates a shuffle identical to the previous one and may then coalesce its partitions.
    return tasks + 1 if tasks == shuffle_partitions else tasks


def estimate_exploded_bytes(text_column: str) -> Column:
    """Estimate a text's cost against the task budget when every token and chunk row repeats it."""
    text_bytes = octet_length(text_column)
    return text_bytes * (1 + text_bytes / _TOKEN_ROW_BYTES)


def repartition_by_key(rows: DataFrame, *keys: str, tasks: int | None) -> DataFrame:
    """Hash-partition by ``keys`` so that windows and aggregations on them need no extra shuffle."""
    return rows.repartition(tasks, *keys) if tasks else rows.repartition(*keys)


def repartition_texts(df: DataFrame, *keys: str) -> DataFrame:
    """Repartition by ``keys``, deriving the partition count from the total size of ``text``."""
    return repartition_by_key(
        df, *keys, tasks=estimate_task_count(df, octet_length("text"))
    )


def repartition_by_day(
    rows: DataFrame, day_column: str, *keys: str, tasks: int | None = None
) -> DataFrame:
    """Range-partition evenly so that each task covers few days and large days span many tasks.

    Call this before parsing or tagging, while the row count is still low. Windows and aggregations
    on ``day_column`` and ``keys``, and writes partitioned by day, then need no extra shuffle.
    """
    if tasks:
        return rows.repartitionByRange(tasks, day_column, *keys)
    return rows.repartitionByRange(day_column, *keys)


def repartition_by_text_size(
    rows: DataFrame,
    text_bytes: Column,
    day_column: str,
    *keys: str,
    source: DataFrame | None = None,
) -> DataFrame:
    """Repartition like ``repartition_by_day``, balancing by ``text_bytes`` instead of row count.

    Each day's rows are hashed by ``keys`` into buckets, which spreads out long texts that arrived
    together. Tasks are assigned by cumulative bucket size, so a large bucket spans multiple tasks.
    Windows and aggregations whose keys include the added ``TASK_NO`` column need no extra shuffle.

    Computing sizes eagerly evaluates ``rows``, so it should be cheap to compute. Otherwise, pass a
    superset as ``source``, such as the table before deduplication, to be measured instead.
    """
    spark = rows.sparkSession
    hash_position = pmod(xxhash64(*keys), lit(2**32)) / 2**32 * _BUCKETS_PER_DAY
    bucket_columns = {
        "slice_day": concat_ws("", day_column),
        "slice_no": floor(hash_position),
    }
    bucketed_df = rows.withColumns(bucket_columns)
    bucket_size = col("slice_size")
    sizing_df = bucketed_df if source is None else source.withColumns(bucket_columns)
    buckets_df = (
        sizing_df.groupBy(*bucket_columns)
        .agg(F.sum(text_bytes).alias("slice_size"))
        .fillna(0)
    )
    bucket_offset = (
        F.sum(bucket_size).over(Window.partitionBy("slice_day").orderBy("slice_no"))
        - bucket_size
    )
    buckets_df = materialize(buckets_df.withColumn("slice_start", bucket_offset))

    bytes_by_day = dict(
        sorted(buckets_df.groupBy("slice_day").agg(F.sum(bucket_size)).collect())
    )
    day_offsets = list(accumulate(bytes_by_day.values(), initial=0.0))
    total_bytes = day_offsets[-1]
    max_bytes = _get_text_bytes_per_task(spark)
    bytes_per_task = min(
        max_bytes,
        max(
            total_bytes / spark.sparkContext.defaultParallelism,
            max_bytes / _MAX_COMPRESSION_RATIO,
        ),
    )

    day_no = array_position(
        lit(list(bytes_by_day)).cast("array<string>"), col("slice_day")
    )
    day_start = get(lit(day_offsets), day_no.cast("int") - 1)
    row_offset = day_start + col("slice_start") + hash_position % 1 * bucket_size
    return (
        bucketed_df.join(broadcast_if_small(buckets_df), list(bucket_columns))
        .select(*rows.columns, (row_offset / bytes_per_task).cast("int").alias(TASK_NO))
        .repartitionById(max(math.ceil(total_bytes / bytes_per_task), 1), TASK_NO)
    )


def repartition_by_group(
    rows: DataFrame,
    text_bytes: Column,
    day_column: str,
    group: str,
    *keys: str,
    source: DataFrame,
) -> DataFrame:
    """Repartition like ``repartition_by_day``, co-locating rows with the same day and ``group``.

    Oversized groups are split by ``keys`` and flagged in ``IS_SPLIT``. Windows and aggregations
    whose keys include the added ``TASK_NO`` column need no extra shuffle.

    ``source`` is evaluated eagerly to compute group sizes. It must contain all of ``rows`` and may
    include duplicates.
    """
    spark = rows.sparkSession
    group_size = col("group_size")
    max_bytes = _get_text_bytes_per_task(spark)
    group_columns = {
        "group_day": concat_ws("", day_column),
        "group_hash": xxhash64(group),
    }
    groups_df = (
        source.withColumns(group_columns)
        .groupBy(*group_columns)
        .agg(F.sum(text_bytes).alias("group_size"))
    )
    # Keep one row per oversized group and aggregate the remaining groups into one row per day.
    oversized_group_hash = when(
        group_size > max_bytes / _GROUPS_PER_TASK, col("group_hash")
    )
    sizes = groups_df.groupBy("group_day", oversized_group_hash.alias("group_hash"))
    sizes = materialize(
        sizes.agg(F.sum(group_size).alias("group_size")).fillna(0, "group_size")
    )

    bytes_by_day = dict(
        sorted(sizes.groupBy("group_day").agg(F.sum(group_size)).collect())
    )
    day_offsets = list(accumulate(bytes_by_day.values(), initial=0.0))
    total_bytes = day_offsets[-1] or 1
    small_input_tasks = min(
        spark.sparkContext.defaultParallelism,
        total_bytes / max_bytes * _MAX_COMPRESSION_RATIO,
    )
    tasks = math.ceil(
        (estimate_task_count(sizes, group_size) or small_input_tasks)
        * _GROUP_HEADROOM_FACTOR
    )

    # Days occupy consecutive byte ranges, and a hash determines each row's offset within its day.
    day_no = array_position(
        lit(list(bytes_by_day)).cast("array<string>"), col("group_day")
    )
    day_start, day_end = (
        get(lit(day_offsets), index.cast("int")) for index in (day_no - 1, day_no)
    )
    partition_hash = when(group_size.isNotNull(), xxhash64(*keys)).otherwise(
        col("group_hash")
    )
    row_offset = day_start + pmod(partition_hash, lit(2**32)) / 2**32 * (
        day_end - day_start
    )
    return (
        lookup_join(
            rows.withColumns(group_columns),
            broadcast_if_small(sizes),
            list(group_columns),
        )
        .withColumns(
            {
                IS_SPLIT: group_size.isNotNull(),
                TASK_NO: (row_offset / total_bytes * tasks).cast("int"),
            }
        )
        .select(*rows.columns, IS_SPLIT, TASK_NO)
        .repartitionById(tasks, TASK_NO)
    )


def repartition_small_scan(df: DataFrame, key: str) -> DataFrame:
    """Repartition a scan by ``key`` unless it already has more partitions than there are cores.

    Parsing bodies costs far more than shuffling them, and a small table may consist of a single
    row group, which only one task can read.
    """
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    return (
        df
        if df.rdd.getNumPartitions() > parallelism
        else df.repartition(parallelism, key)
    )


def repartition_for_parsing(df: DataFrame, key: str, days: Days) -> DataFrame:
    """Repartition bodies for parsing and writing by day. One day needs no range partitioning."""
    is_single_day = days is not None and len(days) == 1
    return (
        repartition_small_scan(df, key)
        if is_single_day
        else repartition_by_day(df, "batch_date", key)
    )


def replace_partitions(
    rows: DataFrame,
    path: str,
    columns: Sequence[str],
    owned: Iterable[Partition] = (),
    file_format: Format = PARQUET,
    rebalance: bool = True,
) -> None:
    """Dynamically overwrite the partitions present in ``rows``.

    ``owned`` lists the partitions this run is responsible for. Any that contain data from an
    earlier run but receive no new rows are cleared. All other partitions are left unchanged.

    By default, rows are rebalanced so that a small partition becomes one file and a large one is
    split across tasks. Output of ``repartition_by_day`` doesn't need ``rebalance``.
    """
    spark = rows.sparkSession
    existing_files = {}
    if exists(spark, path):
        folders = [partition_path(path, columns, partition) for partition in owned]
        existing_files = {folder: list_names(spark, folder) for folder in folders}

    logger.info("Writing %s", path)
    writer = file_format.writer(rows.hint("rebalance", *columns) if rebalance else rows)
    writer.option("partitionOverwriteMode", "dynamic").partitionBy(*columns).save(path)

    for folder, files in existing_files.items():
        if files and list_names(spark, folder) == files:
            logger.info("Emptying %s, which got no rows this time", folder)
            file_format.writer(rows.drop(*columns).limit(0)).save(folder)


def overwrite_csv_partitions(
    rows: DataFrame,
    path: str,
    columns: Sequence[str],
    owned: Sequence[Partition],
    csv_format: Format,
) -> None:
    """Overwrite partitions as CSV with a header. ``rows`` should already be repartitioned by day.

    An ``owned`` partition with no rows gets a header-only file, so readers can distinguish an empty
    result from a job that hasn't run.
    """
    replace_partitions(rows, path, columns, owned, csv_format, rebalance=False)
    header = csv_format.options["sep"].join(rows.drop(*columns).columns)
    for partition in owned:
        folder = partition_path(path, columns, partition)
        if not exists(rows.sparkSession, folder):
            write_text_file(
                rows.sparkSession, f"{folder}/part-00000.csv", f"{header}\n"
            )


def partition_path(path: str, columns: Sequence[str], partition: Partition) -> str:
    """Return the Hive-style path for the given partition values."""
    escaped_values = [
        _PARTITION_ESCAPE_PATTERN.sub(lambda match: f"%{ord(match[0]):02X}", value)
        for value in partition
    ]
    return "/".join([path, *map("{}={}".format, columns, escaped_values)])


def _get_text_bytes_per_task(spark: SparkSession) -> int:
    return int(spark.conf.get(TEXT_PER_TASK_SETTING, str(DEFAULT_TEXT_PER_TASK)))
