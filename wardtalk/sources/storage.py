"""Helpers for Hadoop-compatible file systems and the session's shared scratch storage."""

import tempfile
from uuid import uuid4

from py4j.java_gateway import JavaObject
from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

CHECKPOINT_SETTING = "spark.checkpoint.dir"


def exists(spark: SparkSession, path: str) -> bool:
    file_system, hadoop_path = _get_filesystem_and_path(spark, path)
    return file_system.exists(hadoop_path)


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the absolute path with its file system scheme, as it appears in Spark listings."""
    file_system, hadoop_path = _get_filesystem_and_path(spark, path)
    return file_system.makeQualified(hadoop_path).toString()


def list_names(spark: SparkSession, folder: str) -> set[str]:
    """Return the names of a folder's entries, or an empty set if it doesn't exist."""
    file_system, hadoop_path = _get_filesystem_and_path(spark, folder)
    if not file_system.exists(hadoop_path):
        return set()
    return {entry.getPath().getName() for entry in file_system.listStatus(hadoop_path)}


def write_text_file(spark: SparkSession, path: str, text: str = "") -> None:
    """Write a small text file, such as a completion marker."""
    write_bytes(spark, path, text.encode())


def write_bytes(spark: SparkSession, path: str, content: bytes) -> None:
    file_system, hadoop_path = _get_filesystem_and_path(spark, path)
    stream = file_system.create(hadoop_path, True)
    try:
        stream.write(content)
    finally:
        stream.close()


def read_text_file(spark: SparkSession, path: str) -> str:
    file_system, hadoop_path = _get_filesystem_and_path(spark, path)
    stream = file_system.open(hadoop_path)
    try:
        return stream.readAllBytes().decode()
    finally:
        stream.close()


def get_shared_folder(spark: SparkSession) -> str:
    """The folder that every executor can reach, as named by ``spark.checkpoint.dir``.

    Only a local session without that setting falls back on a temporary folder.
    """
    sc = spark.sparkContext
    folder = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if folder:
        return folder.rstrip("/")
    if sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            f"Set {CHECKPOINT_SETTING} to a folder that all executors share."
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="wardtalk-"))
    return sc.getCheckpointDir()


def new_shared_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the shared folder, for jobs with no configured output folder."""
    return f"{get_shared_folder(spark)}/wardtalk/{prefix}-{uuid4().hex}"


def create_scratch_folder(spark: SparkSession) -> str:
    """Create a scratch folder in shared storage that is deleted when the application exits."""
    folder = new_shared_path(spark, "scratch")
    file_system, hadoop_path = _get_filesystem_and_path(spark, folder)
    file_system.mkdirs(hadoop_path)
    file_system.deleteOnExit(hadoop_path)
    return folder


def materialize(rows: DataFrame) -> DataFrame:
    """Write ``rows`` to a scratch table and return a DataFrame that reads from it.

    This truncates the lineage and, unlike caching, survives executor loss.
    """
    return _store(rows, create_scratch_folder(rows.sparkSession))


def persist_on_disk(rows: DataFrame) -> DataFrame:
    """Eagerly persist ``rows`` to executor disks until ``unpersist`` is called.

    Unlike a scratch table, this preserves partitioning, so downstream operations need no extra
    shuffle. Partitions on a lost executor are recomputed.
    """
    rows.persist(StorageLevel.DISK_ONLY)
    try:
        # Spark only knows a cached DataFrame's partitioning once it has been materialized.
        rows.select().write.format("noop").mode("overwrite").save()
    except BaseException:
        rows.unpersist()
        raise
    return rows


class ScratchTable:
    """A temporary table of materialized ``rows`` that can be deleted once it is no longer read.

    ``total`` is the row count, or the sum of ``weight`` if given, observed during the write.
    """

    def __init__(self, rows: DataFrame, weight: Column | None = None) -> None:
        observation = Observation()
        total = F.sum(lit(1) if weight is None else weight).alias("total")
        self._folder = create_scratch_folder(rows.sparkSession)
        self.rows = _store(rows.observe(observation, total), self._folder)
        self.total = observation.get["total"] or 0

    def remove(self) -> None:
        file_system, hadoop_path = _get_filesystem_and_path(
            self.rows.sparkSession, self._folder
        )
        file_system.delete(hadoop_path, True)
        file_system.cancelDeleteOnExit(hadoop_path)


def _store(rows: DataFrame, folder: str) -> DataFrame:
    path = f"{folder}/rows"
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def _get_filesystem_and_path(
    spark: SparkSession, path: str
) -> tuple[JavaObject, JavaObject]:
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path
