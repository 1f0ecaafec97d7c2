"""Daily entity extraction: read CSV posts, write ``IDs|Contents|chunk|ner_label`` by model and day.

All models share a single pass over the text. Each chunk row repeats its post's text, so the output
is many times larger than the input. Only posts are shuffled, never chunks, and chunks are written
only once: the returned DataFrame is recomputed on each action. Every model gets a folder for each
day of a run, with header-only output if it found no entities or the day's input no longer exists.
"""

from collections.abc import Iterable, Mapping, Sequence
from datetime import date
from functools import partial
from typing import Protocol

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, concat, create_map, date_format, date_sub, lit

from wardtalk.functions.days import day_file_name
from wardtalk.functions.text import strip_quotes
from wardtalk.operators.chunks import find_chunks, get_model_names
from wardtalk.session import run_concurrently
from wardtalk.sources.csv_files import read_daily_csv
from wardtalk.sources.formats import ENTITY_HEADER, PIPE_CSV, alias_to_header
from wardtalk.sources.partitions import (
    TASK_NO,
    Partition,
    estimate_exploded_bytes,
    overwrite_csv_partitions,
    get_target_day_partitions,
    repartition_by_text_size,
    repartition_small_scan,
)
from wardtalk.sources.post_files import RECORD_KEY, file_records
from wardtalk.sources.quarantine import filter_accepted, write_quarantine
from wardtalk.sources.storage import materialize, new_shared_path
from wardtalk.sources.tables import Days, read_table

REQUIRED_COLUMNS = ("handle", "contents")


class Tagger(Protocol):
    def __call__(self, texts: DataFrame, *, key: Sequence[str]) -> DataFrame:
        """Replace ``text`` with ``model_name``, ``chunk`` and ``ner_label``, one row per chunk."""


def extract_entities_daily(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    days: Days = None,
    models: Sequence[str] | None = None,
    export_folders: Mapping[str, str] | None = None,
) -> DataFrame:
    """Extract entities from uploaded pipe-delimited CSV files and write them by model and day.

    Quotes are stripped before tagging. ``models`` defaults to all models in the lexicon. Output is
    written to ``entities/export=<folder>/batch_date=<day>``; ``export_folders`` maps a model to its
    folder, which defaults to the model name.
    """
    tagger, models = build_lexicon_tagger(
        read_table(spark, data_dir, "entity_lexicon"), models
    )
    files = read_table(spark, data_dir, "post_files", days)
    return tag_records(
        file_records(
            repartition_small_scan(files, "file_id"), REQUIRED_COLUMNS, separator="|"
        ),
        get_target_day_partitions(files, days),
        tagger,
        resolve_export_folders(models, export_folders),
        output_dir or new_shared_path(spark, "entities"),
    )


def extract_entities_from_csv(
    spark: SparkSession,
    data_dir: str,
    csv_path: str,
    day: date,
    output_dir: str | None = None,
    separator: str = "|",
    models: Sequence[str] | None = None,
    export_folders: Mapping[str, str] | None = None,
) -> DataFrame:
    """Run the daily entity job on one day's CSV file or folder, such as the collector's output."""
    tagger, models = build_lexicon_tagger(
        read_table(spark, data_dir, "entity_lexicon"), models
    )
    return tag_records(
        read_daily_csv(spark, csv_path, day, REQUIRED_COLUMNS, separator),
        [(day.isoformat(),)],
        tagger,
        resolve_export_folders(models, export_folders),
        output_dir or new_shared_path(spark, "entities"),
    )


def extract_entities_by_day_hash(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    run_day: date | None = None,
) -> DataFrame:
    """Extract entities from the previous day's comma-delimited CSV files, matched by hashed name.

    Processes the files that landed on ``run_day``, or all run days if it is omitted. Quotes are
    preserved. Output is written to ``dated_entities/folder=<yyyyMMdd><model>``. Files missing a
    required column, such as pipe-delimited files parsed with commas, are quarantined.
    """
    output_dir = output_dir or new_shared_path(spark, "dated-entities")
    tagger, models = build_lexicon_tagger(read_table(spark, data_dir, "entity_lexicon"))
    run_day_col = col("run_day") if run_day is None else lit(run_day)
    files = (
        read_table(spark, data_dir, "post_files")
        .withColumn("run_day", col("landed_at").cast("date"))
        .filter(col("run_day") == run_day_col)
        .filter(col("file_name") == day_file_name(date_sub(run_day_col, 1)))
    )
    repartitioned_files = repartition_small_scan(files, "file_id")
    records = materialize(
        file_records(repartitioned_files, REQUIRED_COLUMNS, separator=",")
    )
    run_days = list(get_target_day_partitions(files, run_day and [run_day], "run_day"))

    def extract_and_write() -> DataFrame:
        entities = entity_rows(filter_accepted(records), tagger, "run_day")
        write_dated_folders(entities, f"{output_dir}/dated_entities", run_days, models)
        return entities.select("file_id", dated_folder(), "model_name", *ENTITY_HEADER)

    def quarantine_rejected() -> None:
        path = f"{output_dir}/dated_entities_quarantine"
        write_quarantine(records, path, "file_id", run_days, day="run_day")

    return run_concurrently(spark, extract_and_write, quarantine_rejected)[0]


def tag_records(
    records: DataFrame,
    days: Iterable[Partition],
    tagger: Tagger,
    folders: Mapping[str, str],
    output_dir: str,
) -> DataFrame:
    """Run the daily job with ``tagger``. ``records`` must be the full CSV input for ``days``."""
    spark = records.sparkSession
    input_df = records.select(
        *RECORD_KEY, "batch_date", *REQUIRED_COLUMNS, "reason", "raw"
    )
    records, days = run_concurrently(
        spark, partial(materialize, input_df), partial(list, days)
    )
    posts = filter_accepted(records).withColumn("contents", strip_quotes("contents"))

    def extract_and_write() -> DataFrame:
        entities = entity_rows(posts, tagger, "batch_date")
        write_entities(entities, f"{output_dir}/entities", days, folders)
        return entities

    def quarantine_rejected() -> None:
        write_quarantine(records, f"{output_dir}/entities_quarantine", "file_id", days)

    return run_concurrently(spark, extract_and_write, quarantine_rejected)[0]


def write_entities(
    entities: DataFrame,
    path: str,
    days: Iterable[Partition],
    folders: Mapping[str, str],
    header: Mapping[str, str] = ENTITY_HEADER,
) -> None:
    """Overwrite each model's partitions for ``days``. Expects input repartitioned by day."""
    folder_map = create_map(*[lit(name) for pair in folders.items() for name in pair])
    export_col = folder_map.cast("map<string, string>")[col("model_name")].alias(
        "export"
    )
    output_df = entities.select(*alias_to_header(header), export_col, "batch_date")
    target_partitions = [
        (folder, day) for (day,) in days for folder in folders.values()
    ]
    overwrite_csv_partitions(
        output_df, path, ["export", "batch_date"], target_partitions, PIPE_CSV
    )


def dated_folder() -> Column:
    """Build a scheduled run's ``folder`` column: ``run_day`` as yyyyMMdd, then ``model_name``."""
    return concat(date_format("run_day", "yyyyMMdd"), "model_name").alias("folder")


def write_dated_folders(
    entities: DataFrame, path: str, run_days: Iterable[Partition], models: Sequence[str]
) -> list[str]:
    """Overwrite each model's ``dated_folder`` for ``run_days`` and return the folder names."""
    folders = [day.replace("-", "") + model for (day,) in run_days for model in models]
    output_df = entities.select(*alias_to_header(ENTITY_HEADER), dated_folder())
    overwrite_csv_partitions(
        output_df, path, ["folder"], [(name,) for name in folders], PIPE_CSV
    )
    return folders


def resolve_export_folders(
    models: Sequence[str], export_folders: Mapping[str, str] | None
) -> dict[str, str]:
    """Map each model to its export folder, defaulting to the model name."""
    folders = {model: model for model in models} | dict(export_folders or {})
    if unused := sorted(set(folders) - set(models)):
        raise ValueError(
            f"There is an export folder for {', '.join(unused)}, which isn't run."
        )
    if len(set(folders.values())) < len(folders):
        raise ValueError("Two models can't share an export folder.")
    return folders


def entity_rows(posts: DataFrame, tagger: Tagger, day_col: str) -> DataFrame:
    """Repartition CSV records by ``day_col`` and text size, and return one row per tagged chunk."""
    key = (day_col, *RECORD_KEY)
    texts = repartition_by_text_size(
        posts.select(*key, *REQUIRED_COLUMNS), estimate_exploded_bytes("contents"), *key
    )
    chunks = tagger(texts.withColumn("text", col("contents")), key=(*key, TASK_NO))
    return chunks.select("file_id", day_col, "model_name", *ENTITY_HEADER)


def build_lexicon_tagger(
    lexicon: DataFrame, models: Sequence[str] | None = None
) -> tuple[Tagger, Sequence[str]]:
    """Return a tagger and its model names. ``models`` defaults to all models in the lexicon."""
    known = get_model_names(lexicon)
    models = known if models is None else list(models)
    if unknown := sorted(set(models) - set(known)):
        raise ValueError(
            f"The lexicon has no model {', '.join(unknown)}, only {', '.join(known)}."
        )
    return (
        partial(find_chunks, lexicon=lexicon.filter(col("model_name").isin(models))),
        models,
    )
