"""Strict collectors that accept or reject each response as a whole and write comma-delimited CSV.

Every record must contain every key; a JSON null counts as present and is read as null. Rejected
responses are quarantined with their body and a reason such as ``missing_key:user.hsg_score``.
"""

from collections.abc import Callable, Mapping
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, exists, when

from wardtalk.functions.days import day_file_name
from wardtalk.functions.json_values import get_field, score
from wardtalk.plans.collection.collectors import Collector
from wardtalk.sources import feeds
from wardtalk.sources.feeds import (
    RESPONSE_COLUMNS,
    Feed,
    explode_records,
    parse_response_bodies,
)
from wardtalk.sources.formats import COMMA_CSV
from wardtalk.sources.tables import Days

# Map each output column to its JSON path and value parser.
FieldSpecs = Mapping[str, tuple[str, Callable[[Column], Column]]]


def flatten_strictly(responses: DataFrame, feed: Feed, fields: FieldSpecs) -> DataFrame:
    """Like ``feeds.flatten``, but one missing key in any record rejects the whole response."""

    def check_required_key(path: str) -> Column:
        is_missing = exists("records", lambda record: get_field(record, path).isNull())
        return when(is_missing, f"missing_key:{path}")

    rejection_reason = coalesce(
        "problem", *[check_required_key(path) for path, _ in fields.values()]
    )
    validated = parse_response_bodies(responses, feed).withColumn(
        "problem", rejection_reason
    )
    return explode_records(validated).select(
        *RESPONSE_COLUMNS,
        "record_no",
        *[
            parse(get_field("json", path)).alias(name)
            for name, (path, parse) in fields.items()
        ],
        col("problem").alias("reason"),
        col("body").alias("raw"),
    )


def _as_string(value: Column) -> Column:
    return get_field(value, "", "string")


def _build_strict_collector(
    feed: Feed, hashed_suffix: str, fields: FieldSpecs
) -> Collector:
    return Collector(
        name=f"{feed.name}_strict",
        feed=feed,
        header={"window_start": "date", **{name: name for name in fields}},
        file_name=partial(day_file_name, hashed_suffix=hashed_suffix),
        file_format=COMMA_CSV,
        flatten=partial(flatten_strictly, fields=fields),
    )


PEOPLE = _build_strict_collector(
    feeds.PEOPLE,
    "_influencers",
    {
        "influencer_name": ("user.display_name", _as_string),
        "influence_rank": ("influence_rank", score),
        "hsg_score": ("user.hsg_score", score),
    },
)
LINKS = _build_strict_collector(
    feeds.LINKS,
    "_urls",
    {
        "url": ("url", _as_string),
        "resolved_url": ("resolved_url", _as_string),
        "title": ("meta.title", _as_string),
        "description": ("meta.description", _as_string),
    },
)


def collect_people_strict(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, days: Days = None
) -> DataFrame:
    """Write influencer names and scores from complete responses as comma-delimited CSV."""
    people = PEOPLE.collect(spark, data_dir, output_dir, days)
    return people.select("response_id", "record_no", *PEOPLE.header, "file_name")


def collect_links_strict(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, days: Days = None
) -> DataFrame:
    """Write links from complete responses as comma-delimited CSV."""
    links = LINKS.collect(spark, data_dir, output_dir, days)
    return links.select("response_id", "record_no", *LINKS.header, "file_name")
