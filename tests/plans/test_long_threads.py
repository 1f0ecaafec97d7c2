"""Tests that batches of long threads are balanced across tasks to avoid skew. All posts are synthetic."""

from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, input_file_name, octet_length, when

from tests.support.comparison import assert_matches_sql, collect_sorted_rows
from tests.support.tables import (
    MONDAY,
    TUESDAY,
    day_hash,
    make_landed_file,
    post,
    make_post_file,
    make_response,
    tweets,
)
from wardtalk.learning import pretrained, taggers
from wardtalk.plans.archive import backfill
from wardtalk.plans.archive.sql import BACKFILL_LEDGER
from wardtalk.plans.handoff import chain, delivery, entities, sql
from wardtalk.sources.partitions import TEXT_PER_TASK_SETTING, repartition_by_text_size

TEXT = "Acute asthma and a rash. Zorvex 10 mg daily is good"
PARTS, THREADS, THREADS_PER_TASK = 8, 40, 6
THREAD = ". ".join([TEXT] * PARTS)
TEXTS = {MONDAY: [TEXT] * 400, TUESDAY: [THREAD] * THREADS}


@pytest.fixture(autouse=True)
def small_tasks(configure) -> None:
    """Limit text per task. A thread counts as about 3x its length because its chunks repeat it."""
    configure(TEXT_PER_TASK_SETTING, THREADS_PER_TASK * 3 * len(THREAD))


def as_csv(texts: list[str]) -> str:
    return "IDs|Contents\n" + "".join(f"@ann|{text}\n" for text in texts)


def assert_balanced_across_tasks(folder: Path) -> None:
    """Check the thread count per task. Each task writes one file, with PARTS chunks per thread."""
    threads_per_file = [
        part_file.read_text().count(THREAD) / PARTS
        for part_file in folder.glob("part-*")
    ]
    assert sum(threads_per_file) == THREADS
    assert max(threads_per_file) <= 2 * THREADS_PER_TASK


@pytest.mark.parametrize(
    "day", [MONDAY, TUESDAY], ids=["among_short_posts", "on_a_quiet_day"]
)
def test_daily_extraction_balances_threads_across_tasks(
    spark, make_tables, tmp_path, day
):
    files = [
        make_post_file(1, as_csv(TEXTS[MONDAY])),
        make_post_file(2, as_csv(TEXTS[TUESDAY]), day),
    ]
    data_dir = make_tables(post_files=files)

    entities_df = entities.extract_entities_daily(spark, data_dir, str(tmp_path))

    assert_matches_sql(entities_df, data_dir, sql.DAILY_ENTITIES)
    assert_balanced_across_tasks(
        tmp_path / f"entities/export=ner_diseases/batch_date={day}"
    )


def test_pipeline_balances_threads_across_tasks(spark, make_tables, tmp_path):
    responses = [
        make_response(day.day, tweets(*texts), day) for day, texts in TEXTS.items()
    ]
    chain.collect_and_annotate(
        spark, make_tables(post_responses=responses), str(tmp_path)
    )
    assert_balanced_across_tasks(
        tmp_path / f"chain/entities/export=ner_diseases/batch_date={TUESDAY}"
    )


def test_pretrained_taggers_keep_threads_balanced_across_tasks(
    spark, make_tables, monkeypatch, tmp_path
):
    label = when(col("word") == "rash", "B-PROBLEM").otherwise(taggers.OUTSIDE)
    tagger = SimpleNamespace(
        predict=lambda tokens, _: tokens.withColumn("label", label)
    )
    monkeypatch.setattr(taggers.Classifier, "load", lambda *_: tagger)
    files = [
        make_post_file(day.day, as_csv(texts), day) for day, texts in TEXTS.items()
    ]
    data_dir = make_tables(post_files=files, word_vectors=[])

    pretrained.pretrained_entities(
        spark, data_dir, "unused", str(tmp_path), models=["one"]
    )

    assert_balanced_across_tasks(tmp_path / f"entities/export=one/batch_date={TUESDAY}")


@pytest.mark.parametrize(
    "rows",
    [
        [],
        [(1, MONDAY, None)],
        [(1, None, THREAD), (2, MONDAY, TEXT), (3, TUESDAY, None)],
    ],
    ids=["no_rows", "no_text", "no_day"],
)
def test_repartition_preserves_rows_with_null_date_or_text(spark, rows):
    texts_df = spark.createDataFrame(
        rows, "post_id bigint, batch_date date, text string"
    )
    repartitioned_df = repartition_by_text_size(
        texts_df, octet_length("text"), "batch_date", "post_id"
    )
    assert collect_sorted_rows(repartitioned_df, *texts_df.columns) == rows


def test_delivery_balances_threads_across_tasks(spark, make_tables, tmp_path):
    files = [
        make_landed_file(f"{day_hash(day)}.csv", as_csv(texts), day)
        for day, texts in TEXTS.items()
    ]
    delivery.deliver_entity_folders(
        spark, make_tables(landed_files=files), str(tmp_path)
    )
    assert_balanced_across_tasks(tmp_path / "delivery/folder=20240214ner_diseases")


@pytest.mark.parametrize(
    "day", [MONDAY, TUESDAY], ids=["among_short_posts", "on_a_quiet_day"]
)
def test_backfill_balances_threads_across_tasks(spark, make_tables, output_dir, day):
    short_posts = [post(i, text) for i, text in enumerate(TEXTS[MONDAY])]
    threads = [post(len(short_posts) + i, THREAD, day) for i in range(THREADS)]
    data_dir = make_tables(posts=[*short_posts, *threads, threads[0], post(-1, None)])

    ledger_df = backfill.backfill_entities(spark, data_dir, output_dir)

    assert_matches_sql(ledger_df, data_dir, BACKFILL_LEDGER)
    chunks_df = (
        backfill.ChunkStore(spark, output_dir)
        .chunks()
        .filter(col("post_id") >= len(short_posts))
    )
    written_df = chunks_df.select("post_id", input_file_name().alias("file")).distinct()
    assert (
        written_df.groupBy("file").count().agg(F.max("count")).first()[0]
        <= 2 * THREADS_PER_TASK
    )
