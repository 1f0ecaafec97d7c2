"""Variants of the daily entity and sentiment jobs that use saved models instead of lexicons.

The library does not ship model weights. Use ``taggers.train_taggers`` and
``text_labels.train_sentiment`` to train and save compatible models. Inputs, outputs and quarantine
handling are the same as in the daily jobs.
"""

from collections.abc import Mapping, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from wardtalk.learning.taggers import predict_chunks
from wardtalk.learning.text_labels import predict_sentiment
from wardtalk.operators.chunks import MODELS
from wardtalk.plans.handoff import entities, sentiment
from wardtalk.sources.partitions import (
    get_target_day_partitions,
    repartition_small_scan,
)
from wardtalk.sources.post_files import file_records
from wardtalk.sources.storage import new_shared_path
from wardtalk.sources.tables import Days, read_table


def pretrained_entities(
    spark: SparkSession,
    data_dir: str,
    model_dir: str,
    output_dir: str | None = None,
    days: Days = None,
    models: Sequence[str] = tuple(MODELS.values()),
    export_folders: Mapping[str, str] | None = None,
) -> DataFrame:
    """Extract entities from uploaded pipe-delimited CSV files with the taggers in ``model_dir``."""
    files = read_table(spark, data_dir, "post_files", days)
    word_vectors = read_table(spark, data_dir, "word_vectors")
    return entities.tag_records(
        file_records(
            repartition_small_scan(files, "file_id"),
            entities.REQUIRED_COLUMNS,
            separator="|",
        ),
        get_target_day_partitions(files, days),
        partial(
            predict_chunks,
            model_dir=model_dir,
            models=models,
            word_vectors=word_vectors,
        ),
        entities.resolve_export_folders(models, export_folders),
        output_dir or new_shared_path(spark, "entities"),
    )


def pretrained_sentiment(
    spark: SparkSession,
    data_dir: str,
    model_dir: str,
    output_dir: str | None = None,
    days: Days = None,
) -> DataFrame:
    """Predict sentiment for uploaded pipe-delimited CSV files with the model in ``model_dir``."""
    files = read_table(spark, data_dir, "post_files", days)
    word_vectors = read_table(spark, data_dir, "word_vectors")
    return sentiment.label_records(
        file_records(
            repartition_small_scan(files, "file_id"),
            sentiment.REQUIRED_COLUMNS,
            separator="|",
        ),
        get_target_day_partitions(files, days),
        partial(predict_sentiment, model_dir=model_dir, word_vectors=word_vectors),
        output_dir or new_shared_path(spark, "sentiment"),
    )
