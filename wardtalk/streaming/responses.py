"""Streaming jobs over incoming JSON responses."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, desc, sha2, struct, to_json, unhex, when

from wardtalk.operators.ranking import greatest_rows, top_n_per_group
from wardtalk.session import run_concurrently
from wardtalk.sources.feeds import (
    PEOPLE,
    POSTS,
    RECENCY_COLUMNS,
    flatten,
    ranked_people,
)
from wardtalk.sources.formats import PARQUET
from wardtalk.sources.keyed_table import KeyedTable, RevisedTable
from wardtalk.sources.quarantine import filter_accepted, filter_rejected
from wardtalk.sources.storage import ScratchTable
from wardtalk.streaming.job import StreamJob, append_batch

LEADERBOARD_SIZE = 10


class PostCollector(StreamJob):
    """Flattens post responses and appends new posts, dropping duplicates delivered by reruns."""

    name = "collected_posts"
    table = POSTS.table
    arrived_at = "fetched_at"
    key = "digest"
    identity = ("account_id", "batch_date", "handle", "posted", "contents")

    def prepare(self, input_df: DataFrame) -> DataFrame:
        is_valid_post = col("reason").isNull() & col("record_no").isNotNull()
        dedup_key = when(is_valid_post, to_json(struct(*self.identity))).otherwise(
            to_json(struct("response_id", "record_no"))
        )
        # Deduplication state stores a 32-byte hash per post instead of the full text.
        df = flatten(input_df, POSTS).withColumn(self.key, unhex(sha2(dedup_key, 256)))
        return df.select(
            self.key, *self.identity, "response_id", "record_no", "reason", "raw"
        )

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        posts_df = filter_accepted(batch_df).select(*self.identity)
        rejected_df = filter_rejected(batch_df, "response_id", "batch_date")
        run_concurrently(
            self.spark,
            lambda: append_batch(posts_df, f"{self.folder}/posts", batch_id),
            lambda: append_batch(rejected_df, f"{self.folder}/quarantine", batch_id),
        )

    def result(self) -> DataFrame:
        schema = "account_id bigint, batch_date date, handle string, posted string, contents string"
        return PARQUET.read(self.spark, f"{self.folder}/posts", schema)


class InfluencerBoard(StreamJob):
    """Maintains each account's top influencers, ordered by their latest influence rank.

    Ranks are stored for all influencers, since a drop in one rank can promote anyone outside the
    leaderboard.
    """

    name = "influencer_board"
    table = PEOPLE.table
    arrived_at = "fetched_at"

    @property
    def ranks(self) -> KeyedTable:
        schema = (
            "account_id bigint, influencer_name string, influence_rank double, batch_date date, "
            "fetched_at timestamp_ntz, response_id bigint, record_no int"
        )
        get_latest = partial(
            greatest_rows,
            group=["account_id", "influencer_name"],
            order=RECENCY_COLUMNS,
        )
        return KeyedTable(self.spark, f"{self.folder}/ranks", schema, get_latest)

    @property
    def board(self) -> RevisedTable:
        schema = (
            "account_id bigint, place int, influencer_name string, influence_rank double, "
            "rank_day date"
        )
        return RevisedTable(self.spark, f"{self.folder}/board", schema, "account_id")

    def prepare(self, input_df: DataFrame) -> DataFrame:
        return ranked_people(input_df)

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        staging_table = ScratchTable(batch_df)
        self.ranks.merge(staging_table.rows)
        ranks_df = self.ranks.read(staging_table.rows.select("account_id").distinct())
        order_by = [desc("influence_rank"), "influencer_name"]
        leaderboard_df = top_n_per_group(
            ranks_df, ["account_id"], order_by, LEADERBOARD_SIZE
        )
        self.board.replace_keys(
            leaderboard_df.withColumnRenamed("batch_date", "rank_day")
        )
        staging_table.remove()

    def result(self) -> DataFrame:
        return self.board.read()


def stream_collect_posts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Replay the post responses as a stream, and return the distinct posts per account and day."""
    return PostCollector(spark, data_dir, output_dir).replay()


def stream_influencer_board(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Replay the people responses as a stream, and return each account's top 10 influencers."""
    return InfluencerBoard(spark, data_dir, output_dir).replay()
