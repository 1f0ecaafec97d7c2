"""Manually annotated (gold) entity spans, and evaluation of predicted spans against them."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import bool_or, col, count_if, inline, lit, try_divide

from wardtalk.sources.partitions import repartition_texts

ANNOTATION_KEY = ("annotation_id",)
_SPAN_COLUMNS = (*ANNOTATION_KEY, "model_name", "first_char", "last_char", "ner_label")


def filter_annotated(annotations: DataFrame) -> DataFrame:
    """Keep annotated texts. An empty ``ner_chunk`` means the annotator found no entities."""
    return annotations.filter(col("ner_chunk").isNotNull())


def annotation_texts(annotations: DataFrame) -> DataFrame:
    """Select the annotation key, ``model_name`` and ``text``, partitioned by the key."""
    texts = annotations.select(
        *ANNOTATION_KEY, "model_name", col("contents").alias("text")
    )
    return repartition_texts(texts, *ANNOTATION_KEY)


def gold_spans(annotations: DataFrame) -> DataFrame:
    """Return the annotated spans that have both offsets and a label. Duplicates are preserved."""
    spans = annotations.select(*ANNOTATION_KEY, "model_name", inline("ner_chunk"))
    return (
        spans.withColumn("ner_label", col("metadata")["entity"])
        .select(*_SPAN_COLUMNS)
        .dropna()
    )


def score_spans(
    predicted: DataFrame, gold: DataFrame, group_cols: Sequence[str]
) -> DataFrame:
    """Compute counts, precision, recall and F1 per group, matching on exact offsets and label."""
    all_spans = predicted.select(
        *_SPAN_COLUMNS, lit(False).alias("is_gold")
    ).unionByName(gold.select(*_SPAN_COLUMNS, lit(True).alias("is_gold")))
    distinct_spans = all_spans.groupBy(*_SPAN_COLUMNS).agg(
        bool_or(~col("is_gold")).alias("is_predicted"),
        bool_or("is_gold").alias("is_gold"),
    )
    counts = distinct_spans.groupBy(*group_cols).agg(
        count_if("is_predicted").alias("predicted"),
        count_if("is_gold").alias("gold"),
        count_if(col("is_predicted") & col("is_gold")).alias("matched"),
    )
    return counts.withColumns(
        {
            "span_precision": try_divide("matched", "predicted"),
            "span_recall": try_divide("matched", "gold"),
            "f1": 2 * col("matched") / (col("predicted") + col("gold")),
        }
    )
