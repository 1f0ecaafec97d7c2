"""Sentiment models that are saved by name and applied to CSV files without retraining."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from wardtalk.functions.labels import normalize_manual_label
from wardtalk.functions.text import strip_quotes
from wardtalk.learning.classifier import Classifier
from wardtalk.learning.text_labels import predict_sentiment
from wardtalk.learning.text_models import TERM_REGRESSION
from wardtalk.operators.posts import post_texts
from wardtalk.plans.handoff.delivery import records_of_days
from wardtalk.plans.handoff.sentiment import REQUIRED_COLUMNS, WRITTEN_COLUMNS
from wardtalk.session import run_concurrently
from wardtalk.sources.csv_files import read_csv_records
from wardtalk.sources.formats import HEADERLESS_PIPE_CSV, PARQUET
from wardtalk.sources.landing import parse_csv_listing
from wardtalk.sources.partitions import partition_path
from wardtalk.sources.quarantine import filter_accepted, filter_rejected
from wardtalk.sources.storage import materialize, new_shared_path
from wardtalk.sources.tables import read_table


def apply_saved_sentiment_model(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    model_name: str = "sentiment",
) -> DataFrame:
    """Train a model on all manual labels, save it by name, and label the landed CSV files.

    The model is saved under ``<output_dir>/models`` for reuse by later ``label_csv_files`` runs.
    """
    output_dir = output_dir or new_shared_path(spark, "named-model")
    labelled_df = read_table(spark, data_dir, "posts").filter(
        normalize_manual_label().isNotNull()
    )
    examples = post_texts(labelled_df, normalize_manual_label().alias("label"))
    model = Classifier.fit(
        TERM_REGRESSION, examples, read_table(spark, data_dir, "word_vectors")
    )
    model.save(spark, _model_folder(f"{output_dir}/models", model_name))
    return label_csv_files(
        spark, data_dir, f"{output_dir}/models", model_name, output_dir
    )


def label_csv_files(
    spark: SparkSession,
    data_dir: str,
    models_dir: str,
    model_name: str,
    output_dir: str,
    csv_path: str | None = None,
    day: date | None = None,
) -> DataFrame:
    """Label pipe-delimited CSV files with a saved sentiment model.

    Reads the ``.csv`` files at ``csv_path``, or those listed in ``landed_files`` by default. If
    ``day`` is set, reads only files named with that day's hash (the collector's naming scheme).
    Overwrites ``<output_dir>/labelled`` with the results as headerless CSV.
    """
    source = csv_path or read_table(spark, data_dir, "landed_files")
    if day:
        records = records_of_days(spark, source, [day], REQUIRED_COLUMNS)
    elif csv_path:
        records = read_csv_records(spark, csv_path, REQUIRED_COLUMNS, "|", r"\.csv$")
    else:
        records = parse_csv_listing(
            source.filter(col("path").endswith(".csv")), REQUIRED_COLUMNS
        )
    text = strip_quotes("contents").alias("text")
    projected_df = records.select(
        "path", "record_no", text, "original_sentiment", "reason", "raw"
    )
    records = materialize(projected_df)

    predictions = predict_sentiment(
        filter_accepted(records).filter(col("text") != ""),
        _model_folder(models_dir, model_name),
        read_table(spark, data_dir, "word_vectors"),
    )
    path = f"{output_dir}/labelled"
    run_concurrently(
        spark,
        lambda: HEADERLESS_PIPE_CSV.writer(predictions.select(*WRITTEN_COLUMNS)).save(
            path
        ),
        lambda: PARQUET.writer(filter_rejected(records, "path")).save(
            f"{path}_quarantine"
        ),
    )
    return predictions.select("path", "document", "original_sentiment", "sentiment")


def _model_folder(models_dir: str, model_name: str) -> str:
    return partition_path(models_dir, ["model_name"], (model_name,))
