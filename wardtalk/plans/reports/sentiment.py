"""Sentiment reports: daily trends, stakeholder breakdowns and agreement with manual labels."""

from itertools import product

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    count_distinct,
    explode,
    lit,
    split,
    struct,
    try_divide,
    unix_date,
)

from wardtalk.functions.labels import (
    CATEGORY_SEPARATOR,
    SENTIMENTS,
    author,
    collection,
    distinct_categories,
    normalize_manual_label,
    sentiment_counts,
)
from wardtalk.operators.polarity import score_texts
from wardtalk.operators.posts import post_texts
from wardtalk.sources.tables import Days, read_table


def sentiment_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily and trailing 7-day net sentiment for each collection."""
    texts = post_texts(read_table(spark, data_dir, "posts"), collection(), "batch_date")
    net_count = col("positive") - col("negative")
    post_count = col("positive") + col("negative") + col("neutral")
    date_window = Window.partitionBy("collection_name").orderBy(unix_date("batch_date"))
    window_7d = date_window.rangeBetween(-6, Window.currentRow)
    return (
        _score_sentiment(spark, data_dir, texts)
        .groupBy("collection_name", "batch_date")
        .agg(*sentiment_counts())
        .withColumn("net_sentiment", net_count / post_count)
        .withColumn(
            "net_sentiment_7d",
            F.sum(net_count).over(window_7d) / F.sum(post_count).over(window_7d),
        )
    )


def stakeholder_sentiment(
    spark: SparkSession, data_dir: str, days: Days = None
) -> DataFrame:
    """Aggregate sentiment and author counts by stakeholder category and collection."""
    posts = read_table(spark, data_dir, "posts", days)
    texts = post_texts(posts, collection(), author(), "stakeholder_categories")
    categories = distinct_categories(
        split("stakeholder_categories", CATEGORY_SEPARATOR)
    )
    return (
        _score_sentiment(spark, data_dir, texts)
        .withColumn("category", explode(categories))
        .groupBy("category", "collection_name")
        .agg(
            *sentiment_counts(),
            count_distinct("author").alias("authors"),
            avg("score").alias("mean_score"),
        )
    )


def sentiment_agreement(
    spark: SparkSession, data_dir: str, days: Days = None
) -> DataFrame:
    """Build the confusion matrix of manual labels vs. computed sentiment, including empty cells."""
    posts = read_table(spark, data_dir, "posts", days).filter(
        normalize_manual_label().isNotNull()
    )
    label_columns = ["original_sentiment", "sentiment"]
    labelled = _score_sentiment(
        spark, data_dir, post_texts(posts, normalize_manual_label())
    ).select("post_id", *label_columns)

    def build_empty_cell(labels: tuple[str, str]) -> Column:
        return struct(
            *[lit(label).alias(name) for name, label in zip(label_columns, labels)]
        )

    cells = spark.tvf.inline(
        array(*map(build_empty_cell, product(SENTIMENTS, repeat=2)))
    )
    label_window = Window.partitionBy("original_sentiment")
    return (
        labelled.unionByName(cells, allowMissingColumns=True)
        .groupBy(*label_columns)
        .agg(count("post_id").alias("posts"))
        .withColumn("share", try_divide("posts", F.sum("posts").over(label_window)))
    )


def _score_sentiment(spark: SparkSession, data_dir: str, texts: DataFrame) -> DataFrame:
    return score_texts(texts, read_table(spark, data_dir, "polarity_lexicon"))
