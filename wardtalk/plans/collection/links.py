"""A persistent link catalogue that keeps the latest non-empty value of each field."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct, when

from wardtalk.sources.arrivals import DEFAULT_BATCHES, arrival_period_filters
from wardtalk.sources.feeds import LINKS, RECENCY_COLUMNS, flatten, read_responses
from wardtalk.sources.keyed_table import KeyedTable
from wardtalk.sources.quarantine import filter_accepted
from wardtalk.sources.storage import new_shared_path
from wardtalk.sources.tables import Days

FIELDS = ("resolved_url", "title", "description")


def catalogue_table(spark: SparkSession, output_dir: str) -> KeyedTable:
    """Return the catalogue, keyed by URL. Each field stores its ``value`` and source metadata."""
    field_type = (
        "struct<batch_date: date, fetched_at: timestamp_ntz, response_id: bigint, "
        "record_no: int, value: string>"
    )
    fields_ddl = ", ".join(f"{field} {field_type}" for field in FIELDS)
    schema = f"url string, {fields_ddl}, first_day date, last_day date"
    return KeyedTable(
        spark, f"{output_dir}/link_catalogue", schema, _merge_latest_fields
    )


def extract_link_records(responses: DataFrame) -> DataFrame:
    """Return one catalogue row, plus ``fetched_at``, for each accepted record with a URL."""

    def with_recency(field: str) -> Column:
        return when(
            col(field) != "", struct(*RECENCY_COLUMNS, col(field).alias("value"))
        )

    links = filter_accepted(flatten(responses, LINKS)).filter(col("url") != "")
    return links.select(
        "url",
        *[with_recency(field).alias(field) for field in FIELDS],
        col("batch_date").alias("first_day"),
        col("batch_date").alias("last_day"),
        "fetched_at",
    )


def _merge_latest_fields(sightings: DataFrame) -> DataFrame:
    """Keep each field's latest non-null value per URL. Idempotent and order-independent."""
    return sightings.groupBy("url").agg(
        *[F.max(field).alias(field) for field in FIELDS],
        F.min("first_day").alias("first_day"),
        F.max("last_day").alias("last_day"),
    )


def upsert_links(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    days: Days = None,
    batches: int = DEFAULT_BATCHES,
) -> DataFrame:
    """Upsert link records in batches into a catalogue with one row per URL."""
    catalogue = catalogue_table(
        spark, output_dir or new_shared_path(spark, "link-catalogue")
    )
    responses = read_responses(spark, data_dir, LINKS, days)
    link_records = extract_link_records(responses)
    for period_filter in arrival_period_filters(responses, "fetched_at", batches):
        catalogue.merge(link_records.filter(period_filter))
    value_columns = [col(field)["value"].alias(field) for field in FIELDS]
    return catalogue.read().select("url", *value_columns, "first_day", "last_day")
