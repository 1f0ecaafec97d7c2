"""Helpers to run Arrow code in Spark tasks with bounded memory and store intermediate results."""

import io
import zipfile
from collections.abc import Callable, Iterable, Iterator
from pathlib import Path
from typing import TypeVar
from uuid import uuid4

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf
from pyspark.sql.types import DataType

import wardtalk
from wardtalk.sources.storage import ScratchTable, create_scratch_folder, write_bytes

Rows = TypeVar("Rows", pa.Array, pa.RecordBatch)

# Intermediate arrays are many times larger than the text, so slice Spark's batches to this size.
SLICE_BYTES = 4 * 1024 * 1024
BATCH_BYTES = 15 * 1024 * 1024

_BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_shipped_app_ids: set[str] = set()


def map_column(
    spark: SparkSession,
    column: Column,
    function: Callable[[pa.Array], pa.Array],
    result_type: DataType | str,
) -> Column:
    """Apply ``function`` to each slice of ``column`` using an Arrow UDF."""
    _prepare_session(spark)

    def run(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            yield from map(function, _iter_slices(batch))

    return arrow_udf(run, result_type)(column)


def map_batches(
    df: DataFrame,
    function: Callable[[pa.RecordBatch], Iterable[pa.RecordBatch]],
    schema: str,
) -> DataFrame:
    """Apply ``function`` to each Arrow batch slice of ``df`` and return all output rows."""
    _prepare_session(df.sparkSession)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for batch_slice in _iter_slices(batch):
                yield from function(batch_slice)

    return df.mapInArrow(run, schema)


def map_groups(
    df: DataFrame,
    group_cols: list[str],
    function: Callable[[pa.Table], pa.Table],
    schema: str,
) -> DataFrame:
    """Apply ``function`` to each group as an Arrow table. The caller must keep groups small."""
    _prepare_session(df.sparkSession)

    def run(group: pa.Table) -> pa.Table:
        return function(group)

    return df.groupBy(*group_cols).applyInArrow(run, schema)


def store_step(df: DataFrame, weight: Column | None = None) -> ScratchTable:
    """Write an intermediate result to shared scratch storage and clean up its shuffle files.

    Spark would otherwise keep those files until a later garbage collection.
    """
    conf = df.sparkSession.conf
    previous_value = conf.get(_SHUFFLE_CLEANUP_SETTING)
    conf.set(_SHUFFLE_CLEANUP_SETTING, "true")
    try:
        return ScratchTable(df, weight)
    finally:
        conf.set(_SHUFFLE_CLEANUP_SETTING, previous_value)


def get_shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def to_list_array(values: np.ndarray | pa.Array, sizes: np.ndarray) -> pa.ListArray:
    """Split ``values`` into consecutive lists of the given sizes."""
    offsets = np.concatenate([[0], np.cumsum(sizes)]).astype(np.int32)
    return pa.ListArray.from_arrays(offsets, values)


def _iter_slices(batch: Rows) -> Iterator[Rows]:
    if batch.nbytes > SLICE_BYTES and len(batch) > 1:
        yield from _iter_slices(batch.slice(0, len(batch) // 2))
        yield from _iter_slices(batch.slice(len(batch) // 2))
    elif len(batch):
        yield batch


def _prepare_session(spark: SparkSession) -> None:
    """Lower the Arrow batch size unless already configured, and ship this package to executors.

    Batches are held off-heap, once in the JVM and again in Python. Spark only reads the setting
    when a plan executes, so it must remain set.
    """
    if spark.conf.get(_BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(_BATCH_BYTES_SETTING, BATCH_BYTES)
    _ship_package(spark)


def _ship_package(spark: SparkSession) -> None:
    """Ship this package to executors once per application, so they don't need it installed."""
    context = spark.sparkContext
    if context.applicationId in _shipped_app_ids:
        return
    package = Path(wardtalk.__file__).parent
    # If the package is not a directory, it came from an archive that Spark already distributed.
    if package.is_dir():
        buffer = io.BytesIO()
        with zipfile.ZipFile(buffer, "w") as archive:
            for module in package.rglob("*.py"):
                archive.writestr(
                    module.relative_to(package.parent).as_posix(), module.read_bytes()
                )
        path = f"{create_scratch_folder(spark)}/wardtalk-{uuid4().hex}.zip"
        write_bytes(spark, path, buffer.getvalue())
        context.addPyFile(path)
    _shipped_app_ids.add(context.applicationId)
