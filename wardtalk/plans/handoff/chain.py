"""End-to-end daily pipeline: convert responses to CSV posts, then derive entities and sentiment.

The CSV files have the same columns as the standalone jobs, followed by ``response_id`` and
``record_no`` so that every output row can be traced to its post. Each stage checkpoints its
completed days and their input fingerprints in ``chain/_finished``. Later runs process only the days
that are missing from the checkpoint, or whose responses or lexicon have changed.
"""

import json
import logging
from collections.abc import Callable, Iterable, Mapping, Sequence
from datetime import date
from functools import partial
from threading import Lock

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_xor,
    col,
    concat_ws,
    count,
    monotonically_increasing_id,
    xxhash64,
)

from wardtalk.functions.text import strip_quotes
from wardtalk.operators.chunks import MODELS, find_chunks
from wardtalk.operators.polarity import score_documents
from wardtalk.plans.handoff.entities import write_entities
from wardtalk.session import run_concurrently
from wardtalk.sources.feeds import POSTS, flatten
from wardtalk.sources.formats import (
    ENTITY_HEADER,
    HEADERLESS_PIPE_CSV,
    PIPE_CSV,
    POST_HEADER,
    Format,
    alias_to_header,
)
from wardtalk.sources.partitions import (
    TASK_NO,
    Partition,
    estimate_exploded_bytes,
    replace_partitions,
    repartition_by_text_size,
    repartition_for_parsing,
)
from wardtalk.sources.quarantine import filter_accepted, write_quarantine
from wardtalk.sources.storage import (
    exists,
    persist_on_disk,
    materialize,
    new_shared_path,
    read_text_file,
    write_text_file,
)
from wardtalk.sources.tables import Days, filter_by_days, read_table

logger = logging.getLogger(__name__)

RECORD_KEY = ("response_id", "record_no")
_DAY_RECORD_KEY = ("batch_date", *RECORD_KEY)
# Surrogate key that joins a chunk to its source text, even if response IDs are duplicated.
_TEXT_NO = "text_no"
_COUNT_COLUMNS = {f"{name}_chunks": model for name, model in MODELS.items()}


class DailyChain:
    """Daily pipeline stages. Each reads only the persisted output of upstream stages."""

    def __init__(self, spark: SparkSession, data_dir: str, output_dir: str):
        self.spark = spark
        self.data_dir = data_dir
        self.folder = f"{output_dir}/chain"
        self._parsed: dict[tuple[date, ...], DataFrame] = {}
        self._parsing = Lock()
        # The most recently tagged days and their per-post chunk counts.
        self._counted: tuple[Sequence[date], DataFrame] | None = None

    def run(self, days: Days = None) -> None:
        """Run each stage for the requested days that are unprocessed or out of date."""
        responses_by_day = read_table(
            self.spark, self.data_dir, POSTS.table, days
        ).groupBy("batch_date")
        response_fingerprints = responses_by_day.agg(
            _fingerprint("response_id", "fetched_at")
        )
        fingerprints = {str(day): "no input" for day in days or ()}
        fingerprints |= {
            str(day): digest for day, digest in response_fingerprints.collect()
        }

        def run_annotation_stage(
            stage: Callable[[Sequence[date]], None], lexicon_table: str
        ) -> None:
            lexicon = read_table(self.spark, self.data_dir, lexicon_table)
            lexicon_digest = lexicon.agg(_fingerprint(*lexicon.columns)).first()[0]
            self._catch_up(
                stage,
                {
                    day: f"{digest} {lexicon_digest}"
                    for day, digest in fingerprints.items()
                },
            )

        self._catch_up(self.collect, fingerprints)
        try:
            run_concurrently(
                self.spark,
                partial(run_annotation_stage, self.extract, "entity_lexicon"),
                partial(run_annotation_stage, self.score, "polarity_lexicon"),
            )
        finally:
            self._release_texts()

    def collect(self, days: Sequence[date]) -> None:
        responses = read_table(self.spark, self.data_dir, POSTS.table, days)
        rows = materialize(
            flatten(repartition_for_parsing(responses, "response_id", days), POSTS)
        )
        self._release_texts()
        posts = filter_accepted(rows).select(
            *alias_to_header(POST_HEADER), *RECORD_KEY, "batch_date"
        )
        quarantine_dir = f"{self.folder}/quarantine"
        run_concurrently(
            self.spark,
            lambda: self._store(posts, "posts", PIPE_CSV, days),
            lambda: write_quarantine(
                rows, quarantine_dir, "response_id", _to_partitions(days)
            ),
        )

    def extract(self, days: Sequence[date]) -> None:
        """Extract entity chunks once, persisting them without their text for writing and counting."""
        folders = {model: model for model in MODELS.values()}
        lexicon = read_table(self.spark, self.data_dir, "entity_lexicon")
        lexicon = lexicon.filter(col("model_name").isin(*folders))
        texts = self._texts(days)
        key = (*_DAY_RECORD_KEY, TASK_NO)
        posts = texts.select(TASK_NO, _TEXT_NO, "handle", col("text").alias("contents"))
        header = ENTITY_HEADER | {name: name for name in RECORD_KEY}
        matches = find_chunks(texts, lexicon, key)
        chunks = persist_on_disk(
            matches.select(*key, _TEXT_NO, "model_name", "chunk", "ner_label")
        )
        try:
            entities = chunks.join(posts, [TASK_NO, _TEXT_NO])
            write_entities(
                entities,
                f"{self.folder}/entities",
                _to_partitions(days),
                folders,
                header,
            )
            self._counted = days, materialize(
                _sum_counts(_chunk_indicators(chunks, "model_name"), key)
            )
        finally:
            chunks.unpersist()

    def score(self, days: Sequence[date]) -> None:
        lexicon = read_table(self.spark, self.data_dir, "polarity_lexicon")
        scored = score_documents(self._texts(days).drop(_TEXT_NO), lexicon)
        rows = scored.select("document", "sentiment", *RECORD_KEY, "batch_date")
        self._store(rows, "sentiment", HEADERLESS_PIPE_CSV, days)

    def summary(self, days: Days = None) -> DataFrame:
        """Return each post's chunk counts and sentiment from the stored outputs."""
        sentiments = self._stored(
            "sentiment", HEADERLESS_PIPE_CSV, ["document", "sentiment"], days
        )
        posts = sentiments.join(self._chunk_counts(days), list(RECORD_KEY), "left")
        return posts.fillna(0, list(_COUNT_COLUMNS)).select(
            *RECORD_KEY, "batch_date", *_COUNT_COLUMNS, "sentiment"
        )

    def _chunk_counts(self, days: Days) -> DataFrame:
        """Count chunks per post and model, reusing the counts cached by the latest extraction.

        Entity files are much larger than the input, so only those from earlier runs are read.
        """
        entities = self._stored(
            "entities", PIPE_CSV, [*ENTITY_HEADER.values(), "export"], days
        )
        counts = _chunk_indicators(entities, "export").select(
            *_DAY_RECORD_KEY, *_COUNT_COLUMNS
        )
        if self._counted:
            cached_days, cached_counts = self._counted
            earlier_counts = counts.filter(~col("batch_date").isin(list(cached_days)))
            counts = earlier_counts.unionByName(
                filter_by_days(cached_counts, days).drop(TASK_NO)
            )
        return _sum_counts(counts, RECORD_KEY)

    def _catch_up(
        self, stage: Callable[[Sequence[date]], None], fingerprints: Mapping[str, str]
    ) -> None:
        """Run a stage for the days whose input fingerprint doesn't match its checkpoint."""
        checkpoint_path = f"{self.folder}/_finished/{stage.__name__}.json"
        finished = self._finished_days(checkpoint_path)
        pending = {
            day: digest
            for day, digest in fingerprints.items()
            if finished.get(day) != digest
        }
        logger.info(
            "Stage %s has %d of %d days to do",
            stage.__name__,
            len(pending),
            len(fingerprints),
        )
        if pending:
            # Invalidate pending days first: partial output matches neither the old nor new input.
            write_text_file(
                self.spark,
                checkpoint_path,
                json.dumps(finished | dict.fromkeys(pending)),
            )
            stage(sorted(map(date.fromisoformat, pending)))
            write_text_file(self.spark, checkpoint_path, json.dumps(finished | pending))

    def _finished_days(self, checkpoint_path: str) -> dict[str, str | None]:
        """Read a stage's checkpoint. Treat it as empty if missing or truncated by an interruption."""
        try:
            return (
                json.loads(read_text_file(self.spark, checkpoint_path))
                if exists(self.spark, checkpoint_path)
                else {}
            )
        except json.JSONDecodeError:
            return {}

    def _texts(self, days: Sequence[date]) -> DataFrame:
        """Return the days' posts, parsed, repartitioned and cached once for both annotation stages."""
        with self._parsing:
            if tuple(days) not in self._parsed:
                texts = self._read_texts(days).withColumn(
                    _TEXT_NO, monotonically_increasing_id()
                )
                repartitioned = repartition_by_text_size(
                    materialize(texts),
                    estimate_exploded_bytes("text"),
                    *_DAY_RECORD_KEY,
                )
                self._parsed[tuple(days)] = persist_on_disk(repartitioned)
        return self._parsed[tuple(days)]

    def _release_texts(self) -> None:
        for texts in self._parsed.values():
            texts.unpersist()
        self._parsed.clear()

    def _read_texts(self, days: Sequence[date]) -> DataFrame:
        posts = self._stored("posts", PIPE_CSV, POST_HEADER.values(), days).select(
            *_DAY_RECORD_KEY,
            col(POST_HEADER["handle"]).alias("handle"),
            strip_quotes(POST_HEADER["contents"]).alias("text"),
        )
        return posts.filter(col("text") != "")

    def _store(
        self, rows: DataFrame, name: str, file_format: Format, days: Sequence[date]
    ) -> None:
        path = f"{self.folder}/{name}"
        replace_partitions(
            rows,
            path,
            ["batch_date"],
            _to_partitions(days),
            file_format,
            rebalance=False,
        )

    def _stored(
        self, name: str, file_format: Format, string_columns: Iterable[str], days: Days
    ) -> DataFrame:
        schema = "".join(f"{column} string, " for column in string_columns)
        schema += "response_id bigint, record_no int, batch_date date"
        return filter_by_days(
            file_format.read(self.spark, f"{self.folder}/{name}", schema), days
        )


def _fingerprint(*columns: str) -> Column:
    """Return an aggregate checksum that changes when distinct rows are added, removed or updated."""
    return concat_ws(":", count("*"), bit_xor(xxhash64(*columns)))


def _chunk_indicators(chunks: DataFrame, model_column: str) -> DataFrame:
    """One-hot encode each chunk's model into the per-model count columns."""
    chunk_model = col(model_column)
    return chunks.withColumns(
        {
            name: (chunk_model == model).cast("int")
            for name, model in _COUNT_COLUMNS.items()
        }
    )


def _sum_counts(counts: DataFrame, key: Sequence[str]) -> DataFrame:
    return counts.groupBy(*key).agg(
        *[F.sum(name).cast("int").alias(name) for name in _COUNT_COLUMNS]
    )


def _to_partitions(days: Sequence[date]) -> list[Partition]:
    return [(day.isoformat(),) for day in days]


def collect_and_annotate(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, days: Days = None
) -> DataFrame:
    """Run or resume the daily pipeline, and return each post's chunk counts and sentiment."""
    pipeline = DailyChain(
        spark, data_dir, output_dir or new_shared_path(spark, "chain")
    )
    pipeline.run(days)
    return pipeline.summary(days)
