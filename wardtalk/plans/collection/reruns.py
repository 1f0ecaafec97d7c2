"""A posts table where a rerun overwrites the rows for its account and day instead of appending."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct

from wardtalk.operators.ranking import greatest_rows
from wardtalk.sources.feeds import POSTS, RESPONSE_COLUMNS, flatten, read_responses
from wardtalk.sources.storage import materialize, new_shared_path
from wardtalk.sources.stored_table import StoredTable
from wardtalk.sources.tables import Days

ACCOUNT_DAY_KEY = ("account_id", "batch_date")


def current_posts_table(spark: SparkSession, output_dir: str) -> StoredTable:
    """Return the table of posts from the latest valid response per account and day.

    A response that is empty or whose first record is rejected leaves a tombstone row with
    ``is_post`` false. This prevents an older response loaded later from restoring stale posts.
    """
    schema = (
        "response_id bigint, account_id bigint, batch_date date, fetched_at timestamp_ntz, "
        "record_no int, handle string, contents string, is_post boolean"
    )
    return StoredTable(spark, f"{output_dir}/current_posts", schema, "batch_date")


def extract_post_rows(responses: DataFrame) -> DataFrame:
    """Return the post and tombstone rows for each valid response."""
    is_record = col("record_no").isNotNull()
    is_accepted = col("reason").isNull()
    return (
        flatten(responses, POSTS)
        .filter(is_accepted | (col("record_no") == 0))
        .withColumn("is_post", is_record & is_accepted)
        .select(*RESPONSE_COLUMNS, "record_no", "handle", "contents", "is_post")
    )


def upsert_pulls(table: StoredTable, post_rows: DataFrame) -> None:
    """Upsert ``extract_post_rows`` output idempotently, in any order. Rewrites only affected days."""
    table.merge(post_rows, _keep_latest_responses)


def _keep_latest_responses(stored: DataFrame, incoming: DataFrame) -> DataFrame:
    rows = stored.withColumn("is_new", lit(False)).unionByName(
        incoming.withColumn("is_new", lit(True))
    )
    order_columns = ["fetched_at", "response_id", "is_new"]
    latest_responses = greatest_rows(
        rows.select(*ACCOUNT_DAY_KEY, *order_columns).distinct(),
        ACCOUNT_DAY_KEY,
        order_columns,
    )
    return rows.join(latest_responses, ["response_id", "is_new"], "left_semi").drop(
        "is_new"
    )


def replace_rerun_days(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, days: Days = None
) -> DataFrame:
    """Load the first response per account and day, upsert reruns, and return the current posts."""
    table = current_posts_table(
        spark, output_dir or new_shared_path(spark, "current-posts")
    )
    post_rows = materialize(
        extract_post_rows(read_responses(spark, data_dir, POSTS, days))
    )
    first_response_ids = (
        post_rows.groupBy(*ACCOUNT_DAY_KEY)
        .agg(F.min(struct("fetched_at", "response_id")).alias("first"))
        .select("first.response_id")
    )
    upsert_pulls(table, post_rows.join(first_response_ids, "response_id", "left_semi"))
    upsert_pulls(table, post_rows.join(first_response_ids, "response_id", "left_anti"))
    posts = table.read().filter("is_post")
    return posts.select(
        *ACCOUNT_DAY_KEY, "record_no", "response_id", "handle", "contents"
    )
