"""Post-level sentiment and stakeholder group classifiers that use only the post text.

The archive's last seven days are held out of training. Held-out accuracy is stored with the model.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    lit,
    substring_index,
    try_divide,
)

from wardtalk.functions.labels import CATEGORY_SEPARATOR, normalize_manual_label
from wardtalk.functions.text import empty_to_null
from wardtalk.learning.classifier import Classifier
from wardtalk.learning.reporting import report_scores
from wardtalk.learning.term_bayes import fit_term_bayes, predict_by_terms
from wardtalk.learning.text_models import (
    TERM_REGRESSION,
    TEXT_ARCHITECTURES,
    TEXT_NETWORK,
)
from wardtalk.operators.posts import is_recent, post_texts
from wardtalk.sources.storage import materialize, new_shared_path
from wardtalk.sources.tables import read_table


def train_sentiment(
    spark: SparkSession, data_dir: str, model_dir: str, neural: bool = False
) -> DataFrame:
    """Fit a sentiment model on the manual labels, save it and return its held-out accuracy.

    Uses logistic regression on terms, or a neural network on pooled word vectors if ``neural``.
    """
    architecture = TEXT_NETWORK if neural else TERM_REGRESSION
    posts = read_table(spark, data_dir, "posts")
    word_vectors = read_table(spark, data_dir, "word_vectors")
    labelled = posts.filter(normalize_manual_label().isNotNull())
    is_held_out = is_recent(posts)

    examples = post_texts(
        labelled.filter(~is_held_out), normalize_manual_label().alias("label")
    )
    classifier = Classifier.fit(architecture, examples, word_vectors)
    classifier.save(spark, model_dir)

    held_out = post_texts(
        labelled.filter(is_held_out), normalize_manual_label().alias("truth")
    )
    return _report_accuracy(classifier.predict(held_out, word_vectors), model_dir)


def predict_sentiment(
    texts: DataFrame, model_dir: str, word_vectors: DataFrame
) -> DataFrame:
    """Add a saved model's ``sentiment`` and ``confidence``, and rename ``text`` to ``document``.

    A model trained on no examples predicts neutral for every text, with a confidence of 1/3.
    """
    classifier = Classifier.load(texts.sparkSession, model_dir, TEXT_ARCHITECTURES)
    predictions = classifier.predict(texts, word_vectors)
    predictions = predictions.withColumnsRenamed(
        {"text": "document", "label": "sentiment"}
    )
    return predictions.fillna({"sentiment": "neutral", "confidence": 1 / 3})


def learned_sentiment(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Train and save a sentiment model, then reload it and label the whole archive."""
    model_dir = f"{output_dir or new_shared_path(spark, 'models')}/sentiment_model"
    train_sentiment(spark, data_dir, model_dir)
    posts = read_table(spark, data_dir, "posts")
    texts = post_texts(posts, is_recent(posts), normalize_manual_label())
    word_vectors = read_table(spark, data_dir, "word_vectors")
    return predict_sentiment(texts, model_dir, word_vectors).drop("document")


def learned_stakeholders(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Train a text classifier for the author's first stakeholder category and label all posts."""
    model_dir = f"{output_dir or new_shared_path(spark, 'models')}/stakeholder_model"
    first_category = substring_index("stakeholder_categories", CATEGORY_SEPARATOR, 1)
    posts = read_table(spark, data_dir, "posts").withColumn(
        "truth", empty_to_null(first_category)
    )
    is_labelled = col("truth").isNotNull()
    is_held_out = is_recent(posts)

    examples = post_texts(
        posts.filter(is_labelled & ~is_held_out), col("truth").alias("label")
    )
    fit_term_bayes(examples, model_dir)

    texts = post_texts(posts, is_held_out, "truth")
    predictions = materialize(predict_by_terms(spark, texts, model_dir))
    _report_accuracy(predictions.filter(is_labelled & col("is_recent")), model_dir)
    return predictions.withColumnsRenamed(
        {"truth": "known_category", "label": "category"}
    )


def _report_accuracy(predictions: DataFrame, model_dir: str) -> DataFrame:
    class_counts = predictions.groupBy("truth").agg(
        count("*").alias("posts"), count_if(col("label") == col("truth")).alias("hits")
    )
    scores = class_counts.agg(
        coalesce(F.sum("posts"), lit(0)).alias("posts"),
        try_divide(F.sum("hits"), F.sum("posts")).alias("accuracy"),
        try_divide(F.max("posts"), F.sum("posts")).alias("commonest_label_share"),
    )
    return report_scores(scores, model_dir)
