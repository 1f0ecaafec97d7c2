"""Landing zone listings: one row per file, with ``path``, ``modified_at`` and ``content``."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    convert_timezone,
    isnotnull,
    lit,
    substr,
    substring_index,
    try_validate_utf8,
    when,
    xxhash64,
)

from wardtalk.sources.partitions import repartition_small_scan
from wardtalk.sources.post_files import file_records
from wardtalk.sources.storage import qualify_path

_BYTE_ORDER_MARK = "\ufeff"


def list_folder(spark: SparkSession, folder: str) -> DataFrame:
    """List a folder recursively, with relative paths. Spark skips hidden and empty files."""
    files_df = (
        spark.read.format("binaryFile").option("recursiveFileLookup", True).load(folder)
    )
    prefix = f"{qualify_path(spark, folder).rstrip('/')}/"
    return files_df.select(
        substr("path", lit(len(prefix) + 1)).alias("path"),
        convert_timezone(None, lit("UTC"), "modificationTime").alias("modified_at"),
        "content",
    )


def file_name() -> Column:
    return substring_index("path", "/", -1).alias("file_name")


def decode_file_body() -> Column:
    """Decode ``content`` as UTF-8 and strip one leading BOM. Invalid UTF-8 yields null."""
    text = try_validate_utf8(col("content").cast("string"))
    return substr(text, text.startswith(_BYTE_ORDER_MARK).cast("int") + 1).alias("body")


def parse_csv_listing(
    listing_df: DataFrame, required_columns: Sequence[str]
) -> DataFrame:
    """Parse the pipe-delimited CSV files in a listing, like ``csv_files.read_csv_records``."""
    files_df = repartition_small_scan(listing_df, "path")
    files_df = files_df.select(
        xxhash64("path").alias("file_id"), "path", decode_file_body()
    )
    records_df = file_records(
        files_df.withColumn("is_utf8", isnotnull("body")), required_columns, "|"
    )
    reason = when(col("is_utf8"), col("reason")).otherwise("not_utf8")
    return records_df.withColumn("reason", reason).drop("is_utf8")
