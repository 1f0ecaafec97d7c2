"""Tests that task count scales with text volume while task size stays bounded.

Partitioning must not change the output rows. All posts are synthetic.
"""

from collections.abc import Callable, Iterator
from datetime import timedelta
from types import SimpleNamespace
from uuid import uuid4

import pytest
from pyspark.sql.functions import col, spark_partition_id, when

from tests.support.comparison import (
    assert_matches_sql,
    read_csv_rows,
    collect_sorted_rows,
)
from tests.support.tables import (
    LEXICON,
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
from wardtalk.learning.text_labels import learned_stakeholders
from wardtalk.operators.posts import post_texts
from wardtalk.plans.archive import annotation, backfill, retag
from wardtalk.plans.archive import sql as archive_sql
from wardtalk.plans.handoff import chain, delivery, entities
from wardtalk.plans.handoff import sql as handoff_sql
from wardtalk.plans.reports import entities as reports
from wardtalk.plans.reports import sql as report_sql
from wardtalk.sources.partitions import TEXT_PER_TASK_SETTING
from wardtalk.sources.tables import read_table

TEXT = "Acute asthma and a rash. Zorvex 10 mg daily is good"
NUM_TASKS = 20
POSTS = [post(i, TEXT, (MONDAY, TUESDAY)[i % 2]) for i in range(2 * NUM_TASKS)]
CSV = "IDs|Contents\n" + f"@ann|{TEXT}\n" * len(POSTS)


@pytest.fixture
def most_tasks(spark, configure) -> Iterator[Callable[[], int]]:
    """Target two texts per task and yield a function returning the test's maximum tasks per stage."""
    configure(TEXT_PER_TASK_SETTING, 2 * len(TEXT))
    job_group_id = uuid4().hex
    tracker = spark.sparkContext.statusTracker()

    def get_max_task_count() -> int:
        jobs = filter(
            None, map(tracker.getJobInfo, tracker.getJobIdsForGroup(job_group_id))
        )
        stages = [
            tracker.getStageInfo(stage_id) for job in jobs for stage_id in job.stageIds
        ]
        return max(stage.numTasks for stage in stages if stage)

    spark.sparkContext.setLocalProperty("spark.jobGroup.id", job_group_id)
    yield get_max_task_count
    spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)


@pytest.mark.parametrize("tasks", [10, 20])
def test_task_count_scales_with_text_volume(spark, make_tables, configure, tasks):
    configure(TEXT_PER_TASK_SETTING, 50 * len(TEXT))
    data_dir = make_tables(posts=[post(i, TEXT) for i in range(50 * tasks)])

    texts_df = post_texts(read_table(spark, data_dir, "posts"))

    partition_sizes = [
        size for _, size in texts_df.groupBy(spark_partition_id()).count().collect()
    ]
    assert (len(partition_sizes), sum(partition_sizes)) == (tasks, 50 * tasks)
    assert max(partition_sizes) < 2 * 50


@pytest.mark.parametrize(
    "job, statement",
    [
        (reports.entity_daily_counts, report_sql.ENTITY_DAILY_COUNTS),
        (reports.top_entities, report_sql.TOP_ENTITIES),
        (annotation.phrase_entities, archive_sql.PHRASE_ENTITIES),
        (annotation.entity_chunks, archive_sql.ENTITY_CHUNKS),
        (reports.model_overlap, report_sql.MODEL_OVERLAP),
        (annotation.annotate_posts, archive_sql.POST_ANNOTATIONS),
        (backfill.backfill_entities, archive_sql.BACKFILL_LEDGER),
    ],
    ids=lambda value: getattr(value, "__name__", "sql"),
)
def test_archive_tagging_bounds_task_size(
    spark, make_tables, most_tasks, job, statement
):
    data_dir = make_tables(posts=[*POSTS, POSTS[0]])
    assert_matches_sql(job(spark, data_dir), data_dir, statement)
    assert most_tasks() >= NUM_TASKS


def test_csv_tagging_bounds_task_size(spark, make_tables, most_tasks, tmp_path):
    csv_path = tmp_path / "posts.csv"
    output_path = tmp_path / "output"
    csv_path.write_text(CSV)

    entities_df = entities.extract_entities_from_csv(
        spark, make_tables(), str(csv_path), MONDAY, str(output_path)
    )

    folder = f"{output_path}/entities/export=ner_diseases/batch_date={MONDAY}"
    written_rows = read_csv_rows(folder, "IDs|Contents|chunk|ner_label")
    assert written_rows == [("@ann", TEXT, "Acute asthma", "Disease")] * len(POSTS)
    assert len(collect_sorted_rows(entities_df)) == 6 * len(POSTS)
    assert most_tasks() > NUM_TASKS


def test_spike_detection_bounds_task_size(spark, make_tables, most_tasks):
    spike_posts = [post(-i, "melabin", MONDAY + timedelta(days=7)) for i in range(1, 6)]
    data_dir = make_tables(posts=[*POSTS, *spike_posts])
    assert_matches_sql(
        reports.entity_spikes(spark, data_dir), data_dir, report_sql.ENTITY_SPIKES
    )
    assert most_tasks() >= NUM_TASKS


def test_task_sizing_accounts_for_long_text_repeated_per_chunk(
    spark, make_tables, most_tasks
):
    thread = ". ".join([TEXT] * 8)
    data_dir = make_tables(post_files=[make_post_file(1, f"{CSV}@ann|{thread}")])
    entities_df = entities.extract_entities_daily(spark, data_dir)
    assert_matches_sql(entities_df, data_dir, handoff_sql.DAILY_ENTITIES)
    assert most_tasks() > NUM_TASKS + 8


def test_pipeline_tagging_bounds_task_size(spark, make_tables, most_tasks):
    data_dir = make_tables(
        post_responses=[make_response(1, tweets(*[TEXT] * len(POSTS)))]
    )
    summary_df = chain.collect_and_annotate(spark, data_dir)
    assert_matches_sql(summary_df, data_dir, handoff_sql.CHAIN_SUMMARY)
    assert most_tasks() > NUM_TASKS


def test_retagging_after_lexicon_release_bounds_task_size(
    spark, make_tables, most_tasks
):
    lexicon = [
        entry | {"added_in": 2 if entry["term"] == "acute" else 1} for entry in LEXICON
    ]
    data_dir = make_tables(posts=POSTS, entity_lexicon=lexicon)
    changes_df = retag.retag_after_lexicon_release(spark, data_dir)
    assert_matches_sql(changes_df, data_dir, archive_sql.RETAGGED_CHUNKS)
    assert most_tasks() >= NUM_TASKS


def test_reach_aggregation_bounds_task_size(spark, make_tables, most_tasks):
    reach_df = reports.approx_entity_reach(spark, make_tables(posts=POSTS))
    assert collect_sorted_rows(reach_df, "days_seen", "authors") == [(2, 1)] * 6
    assert most_tasks() >= NUM_TASKS


def test_delivery_tagging_bounds_task_size(spark, make_tables, most_tasks):
    path = f"handoff/account_id=1/batch_date={MONDAY}/{day_hash(MONDAY)}.csv"
    manifest_df = delivery.deliver_entity_folders(
        spark, make_tables(landed_files=[make_landed_file(path, CSV)])
    )
    assert collect_sorted_rows(manifest_df, "chunks") == [
        (num_chunks * len(POSTS),) for num_chunks in (1, 2, 3)
    ]
    assert most_tasks() > NUM_TASKS


def test_stakeholder_prediction_bounds_task_size(spark, make_tables, most_tasks):
    labeled_posts = [row | {"stakeholder_categories": "Patient"} for row in POSTS]
    data_dir = make_tables(
        posts=[*labeled_posts, post(-1, TEXT, MONDAY + timedelta(days=9))]
    )
    predictions_df = learned_stakeholders(spark, data_dir)
    assert collect_sorted_rows(predictions_df, "category") == [("Patient",)] * (
        len(POSTS) + 1
    )
    assert most_tasks() >= NUM_TASKS


def test_pretrained_taggers_merge_tags_once_and_cluster_output_by_date(
    spark, make_tables, monkeypatch, many_tasks, tmp_path, capsys
):
    label = when(col("word") == "rash", "B-PROBLEM").otherwise(taggers.OUTSIDE)
    tagger = SimpleNamespace(
        predict=lambda tokens, _: tokens.withColumn("label", label)
    )
    monkeypatch.setattr(taggers.Classifier, "load", lambda *_: tagger)
    files = [make_post_file(1, CSV), make_post_file(2, CSV, TUESDAY)]
    data_dir = make_tables(post_files=files, word_vectors=[])

    entities_df = pretrained.pretrained_entities(
        spark, data_dir, "unused", str(tmp_path), models=["one"]
    )

    assert collect_sorted_rows(entities_df, "contents", "chunk") == [
        (TEXT, "rash")
    ] * 2 * len(POSTS)
    entities_df.explain()
    assert "token_no" not in capsys.readouterr().out
    shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    assert len(list(tmp_path.glob("entities/*/*/part-*"))) <= shuffle_partitions + 1
