"""Persistent tables of current influencer profiles and their history.

Stored rows track their source record, so responses can be loaded late, out of order or more than
once. A batch writes rows only for the people it contains.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_max,
    array_min,
    col,
    collect_set,
    lag,
    lead,
    row_number,
    size,
    sort_array,
    struct,
)

from wardtalk.operators.ranking import greatest_rows
from wardtalk.sources.arrivals import DEFAULT_BATCHES, arrival_period_filters
from wardtalk.sources.feeds import PEOPLE, RECENCY_COLUMNS, flatten, read_responses
from wardtalk.sources.keyed_table import KeyedTable, RevisedTable
from wardtalk.sources.quarantine import filter_accepted
from wardtalk.sources.storage import materialize, new_shared_path
from wardtalk.sources.tables import Days

_PERSON_KEY = "influencer_name"
_STATE_COLUMNS = ("profile_image", "stakeholder_categories")
_PROFILE_COLUMNS = ("influence_rank", "hsg_score", *_STATE_COLUMNS)
_RECENCY_SCHEMA = (
    "batch_date date, fetched_at timestamp_ntz, response_id bigint, record_no int"
)
_STATE_SCHEMA = "profile_image string, stakeholder_categories string"


def registry_table(spark: SparkSession, output_dir: str) -> KeyedTable:
    """Return the registry, with one row per person: their latest record and the days seen."""
    schema = (
        f"influencer_name string, {_RECENCY_SCHEMA}, influence_rank double, hsg_score double, "
        f"{_STATE_SCHEMA}, days array<date>"
    )
    return KeyedTable(
        spark, f"{output_dir}/people_registry", schema, _get_latest_profiles
    )


def _get_latest_profiles(people: DataFrame) -> DataFrame:
    latest_profile = F.max(struct(*RECENCY_COLUMNS, *_PROFILE_COLUMNS)).alias("newest")
    days = sort_array(array_distinct(F.flatten(collect_set("days")))).alias("days")
    return (
        people.groupBy(_PERSON_KEY)
        .agg(latest_profile, days)
        .select(_PERSON_KEY, "newest.*", "days")
    )


def upsert_people(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    days: Days = None,
    batches: int = DEFAULT_BATCHES,
) -> DataFrame:
    """Upsert people records in batches into a registry with one current row per person."""
    registry = registry_table(
        spark, output_dir or new_shared_path(spark, "people-registry")
    )
    for batch in _split_into_batches(
        read_responses(spark, data_dir, PEOPLE, days), batches
    ):
        registry.merge(batch.withColumn("days", array("batch_date")))
    return registry.read().select(
        "influencer_name",
        *_PROFILE_COLUMNS,
        array_min("days").alias("first_day"),
        array_max("days").alias("last_day"),
        size("days").alias("days_seen"),
    )


class PeopleHistory:
    """SCD Type 2 profile history. In ``versions``, ``valid_to`` is null for the current version.

    Late-arriving data can split a version, and the versions alone don't record when the person was
    next seen. Daily snapshots are therefore stored too, and versions are derived from them.
    """

    def __init__(self, spark: SparkSession, output_dir: str):
        path = f"{output_dir}/people_history"
        key_schema = "influencer_name string"
        schema = f"{key_schema}, version_no int, {_STATE_SCHEMA}, valid_from date, valid_to date"
        self.versions = RevisedTable(spark, path, schema, _PERSON_KEY)
        schema = f"{key_schema}, {_RECENCY_SCHEMA}, {_STATE_SCHEMA}"
        self._daily_states = KeyedTable(
            spark, f"{path}_days", schema, _get_latest_per_day
        )

    def load(self, people: DataFrame) -> None:
        """Merge a batch of ``named_people`` records, closing or splitting versions as needed."""
        states = materialize(
            people.select(_PERSON_KEY, *RECENCY_COLUMNS, *_STATE_COLUMNS)
        )
        self._daily_states.merge(states)
        affected_keys = states.select(_PERSON_KEY).distinct()
        self.versions.replace_keys(
            _build_versions(self._daily_states.read(affected_keys))
        )


def _get_latest_per_day(records: DataFrame) -> DataFrame:
    return greatest_rows(records, [_PERSON_KEY, "batch_date"], RECENCY_COLUMNS)


def _build_versions(daily_states: DataFrame) -> DataFrame:
    """Start a new version at each state change. Expects at most one row per person and day."""
    person_window = Window.partitionBy("influencer_name").orderBy("batch_date")
    state = struct(*_STATE_COLUMNS)
    flagged_states = daily_states.withColumn(
        "same", lag(state).over(person_window).eqNullSafe(state)
    )
    return flagged_states.filter(~col("same")).select(
        _PERSON_KEY,
        row_number().over(person_window).alias("version_no"),
        *_STATE_COLUMNS,
        col("batch_date").alias("valid_from"),
        lead("batch_date").over(person_window).alias("valid_to"),
    )


def people_history(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    days: Days = None,
    batches: int = DEFAULT_BATCHES,
) -> DataFrame:
    """Load daily people snapshots in batches and return the SCD Type 2 profile history."""
    history = PeopleHistory(
        spark, output_dir or new_shared_path(spark, "people-history")
    )
    for batch in _split_into_batches(
        read_responses(spark, data_dir, PEOPLE, days), batches
    ):
        history.load(batch)
    return history.versions.read()


def named_people(responses: DataFrame) -> DataFrame:
    """Return the accepted people records with a non-empty name."""
    return filter_accepted(flatten(responses, PEOPLE)).filter(col(_PERSON_KEY) != "")


def _split_into_batches(responses: DataFrame, batches: int) -> list[DataFrame]:
    people = named_people(responses)
    return [
        people.filter(period_filter)
        for period_filter in arrival_period_filters(responses, "fetched_at", batches)
    ]
