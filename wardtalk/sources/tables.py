"""Input tables and their schemas. Each table is stored at ``<data_dir>/<name>.parquet``."""

from collections.abc import Iterable, Sequence
from datetime import date
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, lit

Days = Sequence[date] | None

_RESPONSES_SCHEMA = "response_id bigint, account_id bigint, batch_date date, fetched_at timestamp_ntz, body string"

SCHEMAS = {
    "post_responses": _RESPONSES_SCHEMA,
    "people_responses": _RESPONSES_SCHEMA,
    "link_responses": _RESPONSES_SCHEMA,
    "post_files": (
        "file_id bigint, account_id bigint, batch_date date, file_name string, "
        "landed_at timestamp_ntz, body string"
    ),
    "landed_files": "landing_id bigint, path string, modified_at timestamp_ntz, content binary",
    "posts": (
        "post_id bigint, batch_date date, collection_name string, lang string, "
        "author_name string, handle string, stakeholder_categories string, contents string, "
        "sentiment string, posted_at timestamp_ntz, received_at timestamp_ntz"
    ),
    "annotated_posts": (
        "annotation_id bigint, model_name string, fold string, handle string, contents string, "
        "ner_chunk array<struct<first_char: int, last_char: int, result: string, "
        "metadata: map<string, string>>>"
    ),
    "entity_lexicon": "model_name string, term string, entity string, added_in int",
    "polarity_lexicon": "word string, polarity int",
    "word_vectors": "word string, embedding array<float>",
}


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir}/{name}.parquet"


def read_table(
    spark: SparkSession, data_dir: str, name: str, days: Days = None
) -> DataFrame:
    """Read an input table, optionally filtered to rows whose ``batch_date`` is in ``days``."""
    return filter_by_days(
        spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name)), days
    )


def filter_by_days(df: DataFrame, days: Days) -> DataFrame:
    return df if days is None else df.filter(col("batch_date").isin(list(days)))


class DayRange(NamedTuple):
    first: Column
    last: Column


def get_day_range(df: DataFrame) -> DayRange:
    """Return the min and max ``batch_date`` as literals to enable predicate pushdown."""
    bounds = df.agg(F.min("batch_date"), F.max("batch_date")).first()
    return DayRange(*[lit(day).cast("date") for day in bounds])


def create_days_df(spark: SparkSession, days: Iterable[date | str]) -> DataFrame:
    """Create a DataFrame with one ``batch_date`` row for each of ``days``."""
    date_array = lit([str(day) for day in days]).cast("array<date>")
    return spark.range(0, 1, 1, 1).select(explode(date_array).alias("batch_date"))


def create_empty_df(spark: SparkSession, schema: str) -> DataFrame:
    """Create an empty DataFrame. ``limit(0)`` lets the optimizer treat it as an empty relation."""
    return spark.createDataFrame([], schema).limit(0)
