"""Log held-out evaluation metrics and save them alongside the model."""

import logging

from pyspark.sql import DataFrame

logger = logging.getLogger(__name__)


def report_scores(scores: DataFrame, model_dir: str) -> DataFrame:
    """Write the scores (one row per model) to ``<model_dir>/held_out`` as JSON and log them."""
    path = f"{model_dir}/held_out"
    scores.write.mode("overwrite").json(path)
    saved_scores = scores.sparkSession.read.schema(scores.schema).json(path)
    for row in saved_scores.collect():
        logger.info("Held-out scores of %s: %s", model_dir, row.asDict())
    return saved_scores
