"""Naive Bayes text classifier that scales to any number of labels.

The model is a sparse table with one row per observed (term, label) pair. Training is an aggregation
and prediction is a join, so neither the labels nor the vocabulary need to fit on one machine.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_distinct,
    broadcast,
    col,
    count_distinct,
    desc,
    explode,
    explode_outer,
    lit,
    ln,
    lower,
    size,
    struct,
    when,
    xxhash64,
)

from wardtalk.functions.text import TOKEN, extract_matches
from wardtalk.operators.joins import (
    broadcast_if_small,
    get_broadcast_limit,
    fits_broadcast,
    lookup_join,
)
from wardtalk.sources.formats import PARQUET
from wardtalk.sources.partitions import repartition_by_key, estimate_task_count
from wardtalk.sources.storage import materialize

SMOOTHING = 0.3

# Sentinel term appended to every text. Its rows hold each label's prior and ``term_cost``, the
# penalty applied per term as if it were unseen. The weights of seen terms offset part of it.
_PRIOR_TERM = ""
_SCHEMA = "term string, label string, weight bigint, term_cost bigint"
# Approximate size of one model row when broadcast.
_WEIGHT_ROW_BYTES = 64
# Bytes of text that, once tokenised, use about as much memory as one (post, label) score.
_SCORE_AS_TEXT = 8


def fit_term_bayes(examples: DataFrame, model_dir: str) -> None:
    """Fit and save a model that predicts ``label`` from ``text``. Labels must be non-null."""
    label_terms = examples.select("label", explode(_extract_terms()).alias("term"))
    counts = materialize(label_terms.groupBy("label", "term").count())
    count = col("count")
    is_prior = col("term") == _PRIOR_TERM
    vocab_size = counts.agg(count_distinct("term")).scalar()
    totals = counts.groupBy("label").agg(
        F.sum(when(is_prior, 0).otherwise(count)).alias("total")
    )
    unseen_prob = SMOOTHING / (col("total") + SMOOTHING * vocab_size)
    weights = lookup_join(counts, totals, "label").select(
        "term",
        "label",
        _fixed_point_log(when(is_prior, count).otherwise(1 + count / SMOOTHING)).alias(
            "weight"
        ),
        when(is_prior, -_fixed_point_log(unseen_prob)).otherwise(0).alias("term_cost"),
    )
    PARQUET.writer(weights).save(f"{model_dir}/term_weights")


def predict_by_terms(
    spark: SparkSession, texts: DataFrame, model_dir: str
) -> DataFrame:
    """Replace ``text`` with the most likely ``label`` per ``post_id``; null for an empty model."""
    weights = spark.read.schema(_SCHEMA).parquet(f"{model_dir}/term_weights")
    weights = weights.withColumn("label_id", xxhash64("label"))
    terms = texts.select("post_id", _extract_terms().alias("terms")).withColumn(
        "size", size("terms") - 1
    )
    terms = terms.select("post_id", "size", explode_outer("terms").alias("term"))
    best_labels = (
        _partial_scores(terms, weights.drop("label"))
        .groupBy("post_id", "label_id")
        .agg(F.sum("score").alias("score"))
        .groupBy("post_id")
        .agg(F.max(struct("score", "label_id"))["label_id"].alias("label_id"))
    )
    # Materialize the label names, or Spark would estimate them to be as large as the whole model.
    label_names = materialize(
        weights.filter(col("term") == _PRIOR_TERM).select("label_id", "label")
    )
    predictions = best_labels.join(broadcast_if_small(label_names), "label_id").drop(
        "label_id"
    )
    return texts.drop("text").join(predictions, "post_id", "left")


def _partial_scores(terms: DataFrame, weights: DataFrame) -> DataFrame:
    """Return partial ``score`` rows, to be summed by ``post_id`` and ``label_id``.

    The model grows with the vocabulary, and a shuffle join against a large one would shuffle a row
    per post, term and label. Instead, frequent terms are broadcast-joined and aggregated map-side.
    Only rare terms, which make up most of the model but little of any text, use a shuffle join.
    """
    score = col("weight") - col("size") * col("term_cost")

    def score_terms(post_terms: DataFrame, model: DataFrame) -> DataFrame:
        matched = lookup_join(post_terms, model, "term", "inner")
        return matched.select("post_id", "label_id", score.alias("score"))

    if fits_broadcast(weights):
        return score_terms(terms, broadcast(weights))
    is_rare = col("label_id").isNull()
    partial_sums = materialize(
        lookup_join(terms, broadcast(_select_broadcast_weights(weights)), "term")
        .groupBy(
            "post_id", "size", "label_id", when(is_rare, col("term")).alias("term")
        )
        .agg(F.sum(score).alias("score"))
    )
    rare_scores = score_terms(
        partial_sums.filter(is_rare).select(terms.columns), weights
    )
    scores = (
        partial_sums.filter(~is_rare)
        .select(rare_scores.columns)
        .unionByName(rare_scores)
    )
    return repartition_by_key(
        scores, "post_id", tasks=estimate_task_count(partial_sums, lit(_SCORE_AS_TEXT))
    )


def _select_broadcast_weights(weights: DataFrame) -> DataFrame:
    """Return all weight rows for as many of the most frequent terms as fit in a broadcast."""
    num_labels = max(weights.filter(col("term") == _PRIOR_TERM).count(), 1)
    max_terms = get_broadcast_limit(weights) // (num_labels * _WEIGHT_ROW_BYTES)
    totals = weights.groupBy("term").agg(F.sum("weight").alias("total"))
    top_terms = totals.orderBy(desc("total"), "term").limit(max_terms)
    return weights.join(broadcast(top_terms), "term", "semi")


def _extract_terms() -> Column:
    return array_append(
        array_distinct(extract_matches(lower("text"), TOKEN)), _PRIOR_TERM
    )


def _fixed_point_log(value: Column) -> Column:
    """Return the natural log in integer millionths.

    Integer sums are order-independent, so identical texts always get the same label.
    """
    return F.round(ln(value) * 1_000_000).cast("long")
