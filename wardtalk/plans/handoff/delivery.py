"""Scheduled entity delivery: read the previous day's hand-off and write one folder per model.

Writes ``delivery/folder=<yyyyMMdd><model>`` under ``output_dir``, named after the run date, along
with ``delivery_manifest`` and ``delivery_quarantine``, both partitioned by ``batch_date``.
"""

from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    create_map,
    date_add,
    explode,
    lit,
    regexp_extract,
    when,
)

from wardtalk.functions.days import day_file_name
from wardtalk.functions.text import strip_quotes
from wardtalk.plans.handoff.entities import (
    REQUIRED_COLUMNS,
    dated_folder,
    entity_rows,
    build_lexicon_tagger,
    write_dated_folders,
)
from wardtalk.session import run_concurrently
from wardtalk.sources.csv_files import read_csv_records
from wardtalk.sources.formats import ENTITY_HEADER, PIPE_CSV
from wardtalk.sources.landing import file_name, list_folder, parse_csv_listing
from wardtalk.sources.partitions import (
    get_target_day_partitions,
    iter_distinct_partitions,
    replace_partitions,
)
from wardtalk.sources.quarantine import filter_accepted, write_quarantine
from wardtalk.sources.storage import materialize, new_shared_path
from wardtalk.sources.tables import Days, create_days_df, read_table


def deliver_entity_folders(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    run_days: Days = None,
    collector_dir: str | None = None,
) -> DataFrame:
    """Tag the previous day's pipe-delimited CSV, write a folder per model and return the manifest.

    Files are matched by date hash under ``collector_dir``, or in the ``landed_files`` table if it
    is unset. ``run_days`` defaults to every day on which a file landed.
    """
    path = f"{output_dir or new_shared_path(spark, 'delivery')}/delivery"
    tagger, models = build_lexicon_tagger(read_table(spark, data_dir, "entity_lexicon"))
    if collector_dir:
        listing = list_folder(spark, collector_dir)
    else:
        listing = read_table(spark, data_dir, "landed_files")
    arrival_dates = listing.select(col("modified_at").cast("date").alias("run_day"))
    run_partitions = list(get_target_day_partitions(arrival_dates, run_days, "run_day"))
    days = [
        date.fromisoformat(run_day) - timedelta(days=1) for (run_day,) in run_partitions
    ]
    target_partitions = list(get_target_day_partitions(arrival_dates, days))

    input_records = records_of_days(
        spark, collector_dir or listing, days, REQUIRED_COLUMNS
    )
    records = materialize(
        input_records.withColumn("run_day", date_add("batch_date", 1))
    )
    posts = filter_accepted(records).withColumn("contents", strip_quotes("contents"))
    folders, _ = run_concurrently(
        spark,
        lambda: write_dated_folders(
            entity_rows(posts, tagger, "run_day"), path, run_partitions, models
        ),
        lambda: write_quarantine(
            records, f"{path}_quarantine", "path", target_partitions
        ),
    )

    schema = ", ".join(f"{name} string" for name in (*ENTITY_HEADER.values(), "folder"))
    delivered = PIPE_CSV.read(spark, path, schema).filter(col("folder").isin(folders))
    manifest = materialize(
        _manifest(create_days_df(spark, days), models, records, delivered)
    )
    replace_partitions(manifest, f"{path}_manifest", ["batch_date"], target_partitions)
    return manifest


def records_of_days(
    spark: SparkSession,
    source: str | DataFrame,
    days: Sequence[date],
    required_columns: Sequence[str],
) -> DataFrame:
    """Read the days' pipe-delimited CSV files, matched by date hash, and add ``batch_date``.

    ``source`` is a file listing or a directory. In a directory, the hashed name may also identify a
    subdirectory of part files, as written by the collectors.
    """
    expected_files = create_days_df(spark, days).withColumn(
        "name", day_file_name(col("batch_date"))
    )
    day_by_name = dict(iter_distinct_partitions(expected_files, "name", "batch_date"))
    if isinstance(source, str):
        pattern = f"/(?:file_name=)?({'|'.join(day_by_name) or '(?!)'})(?:/|$)"
        records = read_csv_records(spark, source, required_columns, "|", pattern)
        name = regexp_extract("path", pattern, 1)
    else:
        name = file_name()
        records = parse_csv_listing(
            source.filter(name.isin(list(day_by_name))), required_columns
        )
    day_lookup = create_map(
        *[lit(value) for pair in day_by_name.items() for value in pair]
    )
    return records.withColumn("batch_date", day_lookup.cast("map<string, date>")[name])


def _manifest(
    days: DataFrame, models: Sequence[str], records: DataFrame, delivered: DataFrame
) -> DataFrame:
    is_record = col("record_no").isNotNull()
    is_accepted = col("reason").isNull()
    input_counts = records.groupBy("batch_date").agg(
        count_distinct(when(is_record | is_accepted, col("path"))).alias("files"),
        count_if(is_record & is_accepted).alias("records"),
    )
    return (
        days.withColumn("run_day", date_add("batch_date", 1))
        .withColumn("model_name", explode(lit(list(models)).cast("array<string>")))
        .withColumn("folder", dated_folder())
        .join(input_counts, "batch_date", "left")
        .join(
            delivered.groupBy("folder").agg(count("*").alias("chunks")),
            "folder",
            "left",
        )
        .select("batch_date", "model_name", "folder", "files", "records", "chunks")
        .fillna(0)
    )
