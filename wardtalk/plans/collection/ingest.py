"""Ingest daily landing files into the input tables used by all other jobs."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    isnotnull,
    isnull,
    regexp_extract,
    when,
    xxhash64,
)

from wardtalk.operators.joins import union_all
from wardtalk.session import run_concurrently
from wardtalk.sources.feeds import FEEDS
from wardtalk.sources.formats import PARQUET
from wardtalk.sources.landing import decode_file_body, file_name, list_folder
from wardtalk.sources.partitions import get_target_day_partitions, replace_partitions
from wardtalk.sources.storage import materialize, new_shared_path
from wardtalk.sources.stored_table import StoredTable
from wardtalk.sources.tables import SCHEMAS, Days, read_table, table_path

# Map each feed's folder to its target table and expected file extension.
TARGETS = {feed.name: (feed.table, ".json") for feed in FEEDS} | {
    "handoff": ("post_files", ".csv")
}

_PATH_PATTERN = (
    r"\A([^/]+)/account_id=(\d+)/batch_date=((?!0000)\d{4}-\d\d-\d\d)/[^/]+\z"
)


def ingest_landed_files(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    days: Days = None,
    landing_dir: str | None = None,
) -> DataFrame:
    """Load landed files into the response tables and ``post_files``; return each file's status.

    Files are read from ``<feed>/account_id=<id>/batch_date=<yyyy-MM-dd>/<name>`` under
    ``landing_dir``, or from the ``landed_files`` table if it is unset. A file's ID is a hash of that
    path. Daily partitions are fully overwritten, so files deleted from the source are removed.
    Non-UTF-8 files are recorded by day under ``landing_quarantine/not_utf8``;
    ``landing_quarantine/bad_path`` lists the files with invalid paths from the latest run.
    """
    output_dir = output_dir or new_shared_path(spark, "tables")
    if landing_dir:
        files = _parse_file_paths(list_folder(spark, landing_dir))
    else:
        files = _parse_file_paths(read_table(spark, data_dir, "landed_files"))
    if days is not None:
        files = files.filter(
            col("batch_date").isNull() | col("batch_date").isin(list(days))
        )
    status = when(isnull("target_table"), "bad_path").when(isnull("body"), "not_utf8")
    files = files.withColumn(
        "body", when(isnotnull("target_table"), decode_file_body())
    )
    files = materialize(
        files.withColumn("status", status.otherwise("packed")).drop("content")
    )
    target_partitions = list(
        get_target_day_partitions(files.dropna(subset="batch_date"), days)
    )

    def select_rejected(reason: str, *columns: str) -> DataFrame:
        rejected = files.filter(col("status") == reason)
        return rejected.select("path", col("status").alias("reason"), *columns)

    quarantine_dir = f"{output_dir}/landing_quarantine"
    non_utf8_files = select_rejected("not_utf8", "batch_date")
    *stored_dfs, _, _ = run_concurrently(
        spark,
        *[
            partial(_overwrite_table_days, files, table, output_dir, target_partitions)
            for table, _ in TARGETS.values()
        ],
        lambda: replace_partitions(
            non_utf8_files,
            f"{quarantine_dir}/not_utf8",
            ["batch_date"],
            target_partitions,
        ),
        lambda: PARQUET.writer(select_rejected("bad_path")).save(
            f"{quarantine_dir}/bad_path"
        ),
    )
    metadata_columns = [
        "status",
        "target_table",
        "account_id",
        "batch_date",
        "file_name",
        "landed_at",
    ]
    join_condition = xxhash64("path") == col("stored_id")
    return files.select("path", *metadata_columns).join(
        union_all(stored_dfs), join_condition, "left"
    )


def _parse_file_paths(listing: DataFrame) -> DataFrame:
    """Drop hidden files and parse the target table, account and batch date from valid paths."""
    feed, account, day = (
        regexp_extract("path", _PATH_PATTERN, group) for group in (1, 2, 3)
    )
    table_cases = [
        when((feed == name) & file_name().endswith(extension), table)
        for name, (table, extension) in TARGETS.items()
    ]
    path_columns = {
        "target_table": coalesce(*table_cases),
        "account_id": account.try_cast("bigint"),
        "batch_date": day.try_cast("date"),
    }
    is_valid_path = (
        isnotnull("target_table") & isnotnull("account_id") & isnotnull("batch_date")
    )
    return (
        listing.filter(~file_name().rlike(r"\A[._]"))
        .select("path", file_name(), col("modified_at").alias("landed_at"), "content")
        .withColumns(path_columns)
        .withColumns({name: when(is_valid_path, col(name)) for name in path_columns})
    )


def _overwrite_table_days(
    files: DataFrame, name: str, output_dir: str, owned: list[tuple[str]]
) -> DataFrame:
    """Overwrite the daily partitions in ``owned`` and read back their ``body`` and ``stored_id``."""
    path = table_path(output_dir, name)
    table = StoredTable(files.sparkSession, path, SCHEMAS[name], "batch_date")
    id_column = "file_id" if name == "post_files" else "response_id"
    days = [day for (day,) in owned]
    table_files = files.filter(
        (col("status") == "packed") & (col("target_table") == name)
    )
    table_files = table_files.withColumns(
        {id_column: xxhash64("path"), "fetched_at": col("landed_at")}
    )
    table.replace(table_files, days)
    return table.read(days).select("body", col(id_column).alias("stored_id"))
