"""Reports on the influence ranks assigned to people by the analytics service."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import col, count, explode, lag, percentile_approx

from wardtalk.functions.json_values import score
from wardtalk.functions.labels import distinct_categories
from wardtalk.operators.posts import deduplicate_posts
from wardtalk.operators.ranking import greatest_rows, with_rank
from wardtalk.operators.sequences import join_as_of
from wardtalk.sources.feeds import (
    PEOPLE,
    RECENCY_COLUMNS,
    extract_typed_records,
    ranked_people,
    read_responses,
)
from wardtalk.sources.storage import materialize
from wardtalk.sources.tables import Days, read_table

QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
# The rank error of a quantile estimate over n values is at most n / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 2000


def influencer_rank_moves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank influencers per day and compute their position change since their last appearance."""
    ranks = materialize(_read_daily_ranks(spark, data_dir))
    influencer_window = Window.partitionBy("influencer_name").orderBy("batch_date")
    return with_rank(ranks, ["batch_date"], "influence_rank").withColumns(
        {
            "previous_day": lag("batch_date").over(influencer_window),
            "places_gained": lag("place").over(influencer_window) - col("place"),
        }
    )


def influencer_posts(
    spark: SparkSession, data_dir: str, days: Days = None
) -> DataFrame:
    """Join each post to its author's latest influence rank as of the post's batch date."""
    posts = deduplicate_posts(
        read_table(spark, data_dir, "posts", days), "batch_date", "author_name"
    )
    ranks = _read_daily_ranks(spark, data_dir).withColumnRenamed(
        "influencer_name", "author_name"
    )
    ranks = ranks.withColumn("rank_day", col("batch_date"))
    return join_as_of(posts, ranks, "author_name", "batch_date")


def approx_score_quantiles(
    spark: SparkSession, data_dir: str, days: Days = None
) -> DataFrame:
    """Estimate the median, 90th and 99th percentile of influence rank per stakeholder category."""
    records = extract_typed_records(
        read_responses(spark, data_dir, PEOPLE, days), PEOPLE
    )
    category_names = col("record.user.stakeholder_categories.name")
    estimates = percentile_approx("rank", list(QUANTILES.values()), QUANTILE_ACCURACY)
    return (
        records.filter(col("record.user").isNotNull())
        .withColumn("rank", score(col("record.influence_rank")))
        .filter(col("rank").isNotNull())
        .withColumn("category", explode(distinct_categories(category_names)))
        .groupBy("category")
        .agg(
            count("*").alias("records"),
            *[estimates[index].alias(name) for index, name in enumerate(QUANTILES)],
        )
    )


def _read_daily_ranks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest influence rank per person and day, across all accounts."""
    people = ranked_people(read_responses(spark, data_dir, PEOPLE)).drop("account_id")
    dedup_key = ["batch_date", "influencer_name"]
    return greatest_rows(people, dedup_key, RECENCY_COLUMNS).select(
        *dedup_key, "influence_rank"
    )
