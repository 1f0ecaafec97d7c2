"""Backfill the archive's entity chunks in batches, so an interrupted run can resume.

Chunks are stored in ``backfill/chunks/batch_date=<day>/model_name=<model>``. A day is complete once
it is recorded in ``backfill/ledger``, which is written after its chunks and identifies the lexicon
used. A restart skips days completed with the current lexicon and overwrites the rest.
"""

import logging
from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_xor,
    concat_ws,
    count,
    count_distinct,
    explode,
    lit,
    xxhash64,
)
from pyspark.sql.types import StructType

from wardtalk.operators.chunks import find_chunks, get_model_names
from wardtalk.operators.posts import DAY_POST_KEY, post_texts_by_day
from wardtalk.sources.formats import PARQUET
from wardtalk.sources.partitions import (
    TASK_NO,
    iter_distinct_partitions,
    replace_partitions,
)
from wardtalk.sources.storage import exists, new_shared_path
from wardtalk.sources.stored_table import StoredTable
from wardtalk.sources.tables import (
    SCHEMAS,
    Days,
    create_days_df,
    filter_by_days,
    read_table,
)

logger = logging.getLogger(__name__)

CHUNK_SCHEMA = (
    "post_id bigint, sentence_no int, first_token int, chunk string, ner_label string, "
    "batch_date date, model_name string"
)
LEDGER_SCHEMA = (
    "batch_date date, model_name string, posts bigint, posts_with_chunks bigint, chunks bigint, "
    "release string"
)
CHUNK_PARTITIONS = ("batch_date", "model_name")


@dataclass(frozen=True)
class Release:
    """A persisted lexicon snapshot, identified by a fingerprint of its entries."""

    name: str
    lexicon: DataFrame
    models: list[str]


class ChunkStore:
    """The shared chunk table, populated by the backfill, updated by retagging and read by reports."""

    def __init__(self, spark: SparkSession, output_dir: str):
        self.spark = spark
        self.folder = f"{output_dir}/backfill"
        self.path = f"{self.folder}/chunks"
        self.ledger = StoredTable(
            spark, f"{self.folder}/ledger", LEDGER_SCHEMA, "batch_date"
        )

    def chunks(self, days: Days = None) -> DataFrame:
        return filter_by_days(PARQUET.read(self.spark, self.path, CHUNK_SCHEMA), days)

    def releases_by_day(self) -> dict[date, str | None]:
        """Map each ledger day to its release name, or ``None`` while it is being overwritten."""
        return dict(
            self.ledger.read().select("batch_date", "release").distinct().collect()
        )

    def keep_release(self, lexicon: DataFrame) -> Release:
        fingerprint = F.hex(bit_xor(xxhash64("model_name", "term", "entity")))
        name = lexicon.agg(concat_ws("-", count("*"), fingerprint)).first()[0]
        if not exists(self.spark, f"{self.folder}/releases/{name}/_SUCCESS"):
            PARQUET.writer(lexicon).save(f"{self.folder}/releases/{name}")
        return self.release(name)

    def release(self, name: str) -> Release:
        path = f"{self.folder}/releases/{name}"
        lexicon = self.spark.read.schema(SCHEMAS["entity_lexicon"]).parquet(path)
        return Release(name, lexicon, get_model_names(lexicon))

    def tag_days(
        self, archive: DataFrame, days: Sequence[date], release: Release
    ) -> None:
        if days:
            chunks = build_chunk_rows(filter_by_days(archive, days), release.lexicon)
            self.replace_days(archive, days, release, chunks)

    def replace_days(
        self,
        archive: DataFrame,
        days: Sequence[date],
        release: Release,
        chunks: DataFrame,
    ) -> None:
        """Overwrite ``days`` with ``chunks`` (already repartitioned by day) and update the ledger."""
        day_partitions = [str(day) for day in days]
        if existing_models := get_model_names(self.ledger.read(day_partitions)):
            self.ledger.replace(
                _pending_ledger_rows(create_days_df(self.spark, days), existing_models),
                day_partitions,
            )
        target_partitions = [
            (day, model)
            for day in day_partitions
            for model in {*existing_models, *release.models}
        ]
        replace_partitions(
            chunks, self.path, CHUNK_PARTITIONS, target_partitions, rebalance=False
        )
        counts = _build_ledger_rows(
            filter_by_days(archive, days), self.chunks(days), release.models
        )
        self.ledger.replace(
            counts.withColumn("release", lit(release.name)), day_partitions
        )


def list_archive_days(archive: DataFrame) -> list[date]:
    return [
        date.fromisoformat(day)
        for (day,) in iter_distinct_partitions(archive, "batch_date")
    ]


def build_chunk_rows(posts: DataFrame, lexicon: DataFrame) -> DataFrame:
    """Extract entity chunks from posts as ``CHUNK_SCHEMA`` rows, repartitioned by day."""
    return find_chunks(
        post_texts_by_day(posts), lexicon, (*DAY_POST_KEY, TASK_NO)
    ).select(
        "post_id", "sentence_no", "first_token", "chunk", "ner_label", *CHUNK_PARTITIONS
    )


def backfill_entities(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    days: Days = None,
    days_per_step: int = 14,
) -> DataFrame:
    """Backfill chunks for all pending days, oldest first, and return the ledger."""
    store = ChunkStore(spark, output_dir or new_shared_path(spark, "backfill"))
    archive = read_table(spark, data_dir, "posts", days)
    release = store.keep_release(read_table(spark, data_dir, "entity_lexicon"))

    releases_by_day = store.releases_by_day()
    pending_days = [
        day
        for day in list_archive_days(archive)
        if releases_by_day.get(day) != release.name
    ]
    for start in range(0, len(pending_days), days_per_step):
        logger.info(
            "Backfilling from %s; %d days are left",
            pending_days[start],
            len(pending_days) - start,
        )
        store.tag_days(archive, pending_days[start : start + days_per_step], release)
    return filter_by_days(store.ledger.read(), days).drop("release")


def _pending_ledger_rows(days: DataFrame, models: list[str]) -> DataFrame:
    """Build placeholder ledger rows with every column null except the day and model."""
    day_models = days.withColumn("model_name", explode(lit(models)))
    return day_models.to(StructType.fromDDL(LEDGER_SCHEMA))


def _build_ledger_rows(
    posts: DataFrame, chunks: DataFrame, models: list[str]
) -> DataFrame:
    post_counts = (
        posts.groupBy("batch_date")
        .agg(count_distinct("post_id").alias("posts"))
        .withColumn("model_name", explode(lit(models).cast("array<string>")))
    )
    chunk_counts = chunks.groupBy(*CHUNK_PARTITIONS).agg(
        count_distinct("post_id").alias("posts_with_chunks"), count("*").alias("chunks")
    )
    return post_counts.join(chunk_counts, list(CHUNK_PARTITIONS), "left").fillna(0)
