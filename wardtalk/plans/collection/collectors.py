"""Daily collectors that convert raw API responses to one pipe-delimited CSV folder per feed and day.

Outputs under ``output_dir``:

* ``<feed>/file_name=<hash of the day>.csv/``: accepted records;
* ``quarantine/feed=<feed>/batch_date=<day>/``: invalid bodies and rejected records, with reasons;
* ``manifest/batch_date=<day>/``: response and row counts for a full run.

A rerun overwrites only the requested days, even if their input no longer exists.
``days=None`` processes every day that has input.
"""

from collections.abc import Callable, Mapping
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, count_if, lit

from wardtalk.functions.days import day_file_name, window_start
from wardtalk.operators.joins import union_all
from wardtalk.session import run_concurrently
from wardtalk.sources import feeds
from wardtalk.sources.feeds import Feed
from wardtalk.sources.formats import PIPE_CSV, POST_HEADER, Format, alias_to_header
from wardtalk.sources.partitions import (
    overwrite_csv_partitions,
    get_target_day_partitions,
    iter_distinct_partitions,
    replace_partitions,
    repartition_for_parsing,
)
from wardtalk.sources.quarantine import filter_accepted, write_quarantine
from wardtalk.sources.storage import materialize, new_shared_path
from wardtalk.sources.tables import Days, create_days_df, read_table


@dataclass(frozen=True)
class Collector:
    """Flattens one feed and writes daily CSV with the configured file name, header and format."""

    name: str
    feed: Feed
    header: Mapping[str, str]
    file_name: Callable[[Column], Column]
    file_format: Format = PIPE_CSV
    flatten: Callable[[DataFrame, Feed], DataFrame] = feeds.flatten

    def run(
        self, spark: SparkSession, data_dir: str, output_dir: str, days: Days
    ) -> DataFrame:
        """Write the CSV and quarantine outputs, and return both accepted and rejected rows."""
        responses = read_table(spark, data_dir, self.feed.table, days)
        responses = repartition_for_parsing(responses, "response_id", days)
        day = col("batch_date")
        rows = materialize(self.flatten(responses, self.feed)).withColumns(
            {"window_start": window_start(day), "file_name": self.file_name(day)}
        )
        write_rejects = partial(
            write_quarantine,
            rows,
            f"{output_dir}/quarantine/feed={self.name}",
            "response_id",
            get_target_day_partitions(rows, days),
        )
        run_concurrently(
            spark, partial(self._write_csv, rows, output_dir, days), write_rejects
        )
        return rows

    def collect(
        self, spark: SparkSession, data_dir: str, output_dir: str | None, days: Days
    ) -> DataFrame:
        """Run the collector and return only the accepted records."""
        output_dir = output_dir or new_shared_path(spark, f"collect-{self.name}")
        return filter_accepted(self.run(spark, data_dir, output_dir, days))

    def _write_csv(self, rows: DataFrame, output_dir: str, days: Days) -> None:
        """Write daily CSV. Empty days get a header-only file so downstream jobs find them by name."""
        target_days = rows if days is None else create_days_df(rows.sparkSession, days)
        target_files = target_days.withColumn(
            "file_name", self.file_name(col("batch_date"))
        )
        path = f"{output_dir}/{self.name}"
        partitions = list(iter_distinct_partitions(target_files, "file_name"))
        records = filter_accepted(rows).select(
            *alias_to_header(self.header), "file_name"
        )
        overwrite_csv_partitions(
            records, path, ["file_name"], partitions, self.file_format
        )


# Map internal column names to CSV header names for the people and link files, in output order.
PEOPLE_HEADER = {
    "window_start": "date",
    "influencer_name": "influencer_name",
    "influence_rank": "influence_rank",
    "hsg_score": "hsg_score",
    "profile_image": "profile_image",
    "stakeholder_categories": "stakeholder_categories",
}
LINK_HEADER = {
    "window_start": "date",
    "url": "url",
    "resolved_url": "resolved_url",
    "title": "title",
    "description": "description",
}

POSTS = Collector("posts", feeds.POSTS, POST_HEADER, day_file_name)
PEOPLE = Collector(
    "people", feeds.PEOPLE, PEOPLE_HEADER, partial(day_file_name, suffix="_influencers")
)
LINKS = Collector(
    "links", feeds.LINKS, LINK_HEADER, partial(day_file_name, suffix="_urls")
)


def collect_posts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, days: Days = None
) -> DataFrame:
    """Flatten post responses to one row per post and write daily pipe-delimited CSV.

    Missing values become empty strings. A post with an unnamed stakeholder category is skipped.
    """
    posts = POSTS.collect(spark, data_dir, output_dir, days)
    return posts.select("response_id", "record_no", "batch_date", *POST_HEADER)


def collect_people(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, days: Days = None
) -> DataFrame:
    """Flatten people responses to one row per influencer and write daily pipe-delimited CSV.

    A record without a user, or with an unnamed stakeholder category, is skipped.
    """
    people = PEOPLE.collect(spark, data_dir, output_dir, days)
    return people.select("response_id", "record_no", *PEOPLE_HEADER)


def collect_links(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, days: Days = None
) -> DataFrame:
    """Flatten link responses to one row per shared link and write daily pipe-delimited CSV.

    A record without page metadata is skipped.
    """
    links = LINKS.collect(spark, data_dir, output_dir, days)
    return links.select("response_id", "record_no", *LINK_HEADER)


def collect_daily_run(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, days: Days = None
) -> DataFrame:
    """Run all three collectors, then write and return a manifest with one row per feed and day."""
    output_dir = output_dir or new_shared_path(spark, "collect")

    def run_collector(collector: Collector) -> DataFrame:
        return _manifest(collector.run(spark, data_dir, output_dir, days), collector)

    feed_manifests = run_concurrently(
        spark,
        *[partial(run_collector, collector) for collector in (POSTS, PEOPLE, LINKS)],
    )
    manifest = materialize(union_all(feed_manifests))
    path = f"{output_dir}/manifest"
    replace_partitions(
        manifest, path, ["batch_date"], get_target_day_partitions(manifest, days)
    )
    return manifest


def _manifest(rows: DataFrame, collector: Collector) -> DataFrame:
    is_record = col("record_no").isNotNull()
    is_rejected = col("reason").isNotNull()
    count_conditions = {
        "responses": ~is_record | (col("record_no") == 0),
        "bad_responses": ~is_record & is_rejected,
        "rows_written": is_record & ~is_rejected,
        "rows_rejected": is_record & is_rejected,
    }
    return (
        rows.groupBy("batch_date")
        .agg(
            *[
                count_if(condition).alias(name)
                for name, condition in count_conditions.items()
            ]
        )
        .select(
            "batch_date",
            lit(collector.name).alias("feed"),
            collector.file_name(col("batch_date")).alias("file_name"),
            *count_conditions,
        )
    )
