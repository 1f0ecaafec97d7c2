"""Definitions of the analytics service's three JSON feeds and parsers for their responses.

Each response is a JSON object containing one array of records. Parsing is row-wise, requires no
shuffle, supports both batch and streaming DataFrames, and processes each body only once.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    exists,
    isnull,
    lit,
    posexplode_outer,
    to_json,
    try_variant_get,
    when,
)

from wardtalk.functions.evaluation import once
from wardtalk.functions.json_values import (
    is_single_json_value,
    exceeds_parser_limits,
    get_field,
    parse_with_sentinel,
    score,
)
from wardtalk.functions.labels import join_categories
from wardtalk.functions.text import null_to_empty
from wardtalk.sources.partitions import repartition_small_scan
from wardtalk.sources.tables import Days, read_table

RESPONSE_COLUMNS = ("response_id", "account_id", "batch_date", "fetched_at")
# Sort order for records with the same key; greater values are more recent.
RECENCY_COLUMNS = ("batch_date", "fetched_at", "response_id", "record_no")


@dataclass(frozen=True)
class Feed:
    """A feed's landing table, record schema, and collector rules for flattening and validation."""

    name: str
    table: str
    array_key: str
    record_schema: str
    field_paths: tuple[str, ...]
    columns: Callable[[Column], dict[str, Column]]
    reject_reason: Callable[[Column], Column]


def _category_reject_reason(user: Column) -> Column:
    has_null_name = exists(user["stakeholder_categories"]["name"], isnull)
    return when(has_null_name, "category_without_name")


def _post_columns(record: Column) -> dict[str, Column]:
    user = record["tweet"]["user"]
    return {
        "author_name": null_to_empty(user["display_name"]),
        "handle": null_to_empty(concat(lit("@"), user["screen_name"])),
        "stakeholder_categories": join_categories(
            user["stakeholder_categories"]["name"]
        ),
        "contents": null_to_empty(record["tweet"]["text"]),
        "posted": null_to_empty(record["timestamp"]),
    }


def _person_columns(record: Column) -> dict[str, Column]:
    user = record["user"]
    return {
        "influencer_name": null_to_empty(user["display_name"]),
        "influence_rank": score(record["influence_rank"]),
        "hsg_score": score(user["hsg_score"]),
        "profile_image": null_to_empty(user["profile_image"]),
        "stakeholder_categories": join_categories(
            user["stakeholder_categories"]["name"]
        ),
    }


def _person_reject_reason(record: Column) -> Column:
    user = record["user"]
    return when(user.isNull(), "missing_user").otherwise(_category_reject_reason(user))


def _link_columns(record: Column) -> dict[str, Column]:
    return {
        "url": null_to_empty(record["url"]),
        "resolved_url": null_to_empty(record["resolved_url"]),
        "title": null_to_empty(record["meta"]["title"]),
        "description": null_to_empty(record["meta"]["description"]),
    }


POSTS = Feed(
    name="posts",
    table="post_responses",
    array_key="tweets",
    record_schema=(
        "struct<timestamp: string, tweet: struct<text: string, user: struct<display_name: string, "
        "screen_name: string, stakeholder_categories: array<struct<name: string>>>>>"
    ),
    field_paths=(
        "timestamp",
        "tweet.text",
        "tweet.user.display_name",
        "tweet.user.screen_name",
        "tweet.user.stakeholder_categories",
    ),
    columns=_post_columns,
    reject_reason=lambda record: _category_reject_reason(record["tweet"]["user"]),
)
PEOPLE = Feed(
    name="people",
    table="people_responses",
    array_key="influencers",
    record_schema=(
        "struct<influence_rank: variant, user: struct<display_name: string, hsg_score: variant, "
        "profile_image: string, stakeholder_categories: array<struct<name: string>>>>"
    ),
    field_paths=(
        "influence_rank",
        "user.display_name",
        "user.hsg_score",
        "user.profile_image",
        "user.stakeholder_categories",
    ),
    columns=_person_columns,
    reject_reason=_person_reject_reason,
)
LINKS = Feed(
    name="links",
    table="link_responses",
    array_key="urls",
    record_schema=(
        "struct<url: string, resolved_url: string, "
        "meta: struct<title: string, description: string>>"
    ),
    field_paths=("url", "resolved_url", "meta.title", "meta.description"),
    columns=_link_columns,
    reject_reason=lambda record: when(record["meta"].isNull(), "missing_meta"),
)
FEEDS = (POSTS, PEOPLE, LINKS)


def read_responses(
    spark: SparkSession, data_dir: str, feed: Feed, days: Days = None
) -> DataFrame:
    """Read a feed's raw responses, repartitioning small scans so parsing uses all cores."""
    return repartition_small_scan(
        read_table(spark, data_dir, feed.table, days), "response_id"
    )


def parse_response_bodies(responses: DataFrame, feed: Feed) -> DataFrame:
    """Parse each body into ``records`` (array of variant), setting ``problem`` on failure.

    ``problem`` is one of ``empty``, ``not_json`` (including truncated bodies), ``no_array`` or
    ``over_parser_limits`` (the body may be valid but exceeds the limits of Spark's parser).

    Enables ``spark.sql.variant.allowDuplicateKeys`` so that a duplicate key doesn't fail the whole
    body. The setting stays enabled on the session because Spark reads it at execution time.
    """
    responses.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    body, document = col("body"), col("document")
    records = try_variant_get(document, f"$[0].{feed.array_key}", "array<variant>")
    parse_error = when(exceeds_parser_limits(body), "over_parser_limits").otherwise(
        "not_json"
    )
    problem = (
        when(body.isNull() | ~body.rlike(r"\S"), "empty")
        .when(~is_single_json_value(document), parse_error)
        .when(col("records").isNull(), "no_array")
    )
    return (
        responses.withColumn("document", once(parse_with_sentinel(body)))
        .withColumn("records", when(is_single_json_value(document), records))
        .withColumn("problem", problem)
        .drop("document")
    )


def explode_records(parsed_df: DataFrame) -> DataFrame:
    """Explode responses into one row per record, stored in the ``json`` variant column.

    A response with no records yields one row with a null ``record_no``. That row retains ``body``
    only if ``problem`` is set.
    """
    is_valid = col("problem").isNull()
    return parsed_df.withColumn("body", when(~is_valid, col("body"))).select(
        *RESPONSE_COLUMNS,
        "problem",
        "body",
        posexplode_outer(when(is_valid, col("records"))).alias("record_no", "json"),
    )


def extract_json_records(responses: DataFrame, feed: Feed) -> DataFrame:
    """Return all records from valid responses, without applying record-level validation."""
    records_df = explode_records(parse_response_bodies(responses, feed))
    return records_df.filter(col("record_no").isNotNull()).drop("problem", "body")


def extract_typed_records(responses: DataFrame, feed: Feed) -> DataFrame:
    """Extend ``extract_json_records`` with a ``record`` column cast to the feed's schema."""
    return _with_typed_record(extract_json_records(responses, feed), feed)


def _with_typed_record(df: DataFrame, feed: Feed) -> DataFrame:
    return df.withColumn("record", once(get_field("json", "", feed.record_schema)))


def flatten(responses: DataFrame, feed: Feed) -> DataFrame:
    """Flatten each record and mark it for ``quarantine.filter_accepted``/``filter_rejected``."""
    record = col("record")
    df = _with_typed_record(
        explode_records(parse_response_bodies(responses, feed)), feed
    )
    df = df.withColumn(
        "reason",
        when(col("record_no").isNull(), col("problem")).otherwise(
            feed.reject_reason(record)
        ),
    )
    return df.select(
        *RESPONSE_COLUMNS,
        "record_no",
        *[column.alias(name) for name, column in feed.columns(record).items()],
        "reason",
        when(col("reason").isNotNull(), coalesce("body", to_json("json"))).alias("raw"),
    )


def ranked_people(responses: DataFrame) -> DataFrame:
    """Return people records with a non-empty name and a valid influence rank."""
    return (
        extract_typed_records(responses, PEOPLE)
        .select(
            "account_id",
            *RECENCY_COLUMNS,
            col("record.user.display_name").alias("influencer_name"),
            score(col("record.influence_rank")).alias("influence_rank"),
        )
        .filter((col("influencer_name") != "") & col("influence_rank").isNotNull())
    )
