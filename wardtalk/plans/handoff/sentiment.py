"""Daily sentiment job: read pipe-delimited posts, write headerless ``document|sentiment`` CSV."""

from collections.abc import Callable, Iterable
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from wardtalk.functions.text import strip_quotes
from wardtalk.operators.polarity import score_documents
from wardtalk.session import run_concurrently
from wardtalk.sources.csv_files import read_daily_csv
from wardtalk.sources.formats import HEADERLESS_PIPE_CSV
from wardtalk.sources.partitions import (
    Partition,
    get_target_day_partitions,
    replace_partitions,
    repartition_by_day,
    repartition_small_scan,
)
from wardtalk.sources.post_files import RECORD_KEY, file_records
from wardtalk.sources.quarantine import filter_accepted, write_quarantine
from wardtalk.sources.storage import materialize, new_shared_path
from wardtalk.sources.tables import SCHEMAS, Days, read_table, table_path

# A sentiment model adds a ``sentiment`` column and renames ``text`` to ``document``.
SentimentModel = Callable[[DataFrame], DataFrame]

REQUIRED_COLUMNS = ("contents",)
WRITTEN_COLUMNS = ("document", "sentiment")


def score_sentiment_daily(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    days: Days = None,
    model: str = "polarity_lexicon",
) -> DataFrame:
    """Score non-empty texts in uploaded pipe-delimited CSV files and write daily partitions.

    ``model`` names the lexicon table in ``data_dir``, with ``word`` and ``polarity`` columns.
    """
    files = read_table(spark, data_dir, "post_files", days)
    return label_records(
        file_records(
            repartition_small_scan(files, "file_id"), REQUIRED_COLUMNS, separator="|"
        ),
        get_target_day_partitions(files, days),
        _load_polarity_model(spark, data_dir, model),
        output_dir or new_shared_path(spark, "sentiment"),
    )


def score_sentiment_from_csv(
    spark: SparkSession,
    data_dir: str,
    csv_path: str,
    day: date,
    output_dir: str | None = None,
    separator: str = "|",
    model: str = "polarity_lexicon",
) -> DataFrame:
    """Run the daily sentiment job on one day's CSV file or folder with a ``Contents`` column."""
    return label_records(
        read_daily_csv(spark, csv_path, day, REQUIRED_COLUMNS, separator),
        [(day.isoformat(),)],
        _load_polarity_model(spark, data_dir, model),
        output_dir or new_shared_path(spark, "sentiment"),
    )


def label_records(
    records: DataFrame,
    days: Iterable[Partition],
    model: SentimentModel,
    output_dir: str,
) -> DataFrame:
    """Run the daily job with ``model``. ``records`` must be the full CSV input for ``days``.

    The input ``Sentiment`` column is passed through as ``original_sentiment`` and does not affect
    scoring. Labels are persisted only as CSV; the returned DataFrame is recomputed on each action.
    """
    spark = records.sparkSession
    key = ("batch_date", *RECORD_KEY)
    text_col = strip_quotes("contents").alias("text")
    input_df = records.select(*key, text_col, "original_sentiment", "reason", "raw")
    records, days = run_concurrently(
        spark, partial(materialize, input_df), partial(list, days)
    )

    def score_and_write() -> DataFrame:
        texts = repartition_by_day(
            filter_accepted(records).filter(col("text") != ""), *key
        )
        labelled = model(texts)
        df = labelled.select(*WRITTEN_COLUMNS, "batch_date")
        path = f"{output_dir}/sentiment"
        replace_partitions(
            df, path, ["batch_date"], days, HEADERLESS_PIPE_CSV, rebalance=False
        )
        return labelled.select(
            "file_id", "batch_date", *WRITTEN_COLUMNS, "original_sentiment"
        )

    def quarantine_rejected() -> None:
        write_quarantine(records, f"{output_dir}/sentiment_quarantine", "file_id", days)

    return run_concurrently(spark, score_and_write, quarantine_rejected)[0]


def _load_polarity_model(
    spark: SparkSession, data_dir: str, table: str
) -> SentimentModel:
    lexicon = spark.read.schema(SCHEMAS["polarity_lexicon"]).parquet(
        table_path(data_dir, table)
    )
    return partial(score_documents, polarity_lexicon=lexicon)
