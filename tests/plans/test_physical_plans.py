"""Physical plan tests for performance at scale: few scans and shuffles, and size-checked broadcasts."""

import re

import pytest
from pyspark.sql import DataFrameWriter

from tests.support.comparison import assert_matches_sql, collect_sorted_rows
from tests.support.tables import (
    MONDAY,
    TUESDAY,
    at,
    post,
    make_post_file,
    make_response,
    tweets,
)
from wardtalk.operators.joins import BROADCAST_LIMIT_SETTING
from wardtalk.plans.archive import annotation, selection, sql
from wardtalk.plans.collection import collectors
from wardtalk.plans.handoff import chain, entities
from wardtalk.plans.reports import drugs
from wardtalk.sources import feeds
from wardtalk.sources.quarantine import filter_accepted
from wardtalk.sources.tables import read_table
from wardtalk.streaming.responses import stream_collect_posts


@pytest.fixture
def plan_of(configure, capsys):
    configure("spark.sql.maxMetadataStringLength", 1000)

    def explain(df):
        df.explain()
        return capsys.readouterr().out

    return explain


@pytest.mark.parametrize(
    "job",
    [
        annotation.tokenize_posts,
        annotation.token_vectors,
        annotation.tag_tokens,
        annotation.entity_chunks,
        annotation.phrase_entities,
        annotation.post_vectors,
        annotation.post_sentiment,
        drugs.drug_regimens,
    ],
)
def test_posts_are_scanned_and_shuffled_once_without_python_udfs(
    spark, sample_dir, plan_of, job
):
    plan = plan_of(job(spark, sample_dir))
    assert re.findall(r"struct<(post_id.*)>", plan) == [
        "post_id:bigint,contents:string"
    ]
    assert len(re.findall(r"Exchange \w+partitioning\(post_id", plan)) == 1
    assert not re.search("SortMergeJoin|NestedLoop|Cartesian|Python|Arrow", plan)


def test_lexicon_over_size_limit_is_not_broadcast(
    spark, sample_dir, configure, plan_of
):
    configure(BROADCAST_LIMIT_SETTING, 100)
    configure("spark.sql.autoBroadcastJoinThreshold", 100)
    chunks_df = annotation.entity_chunks(spark, sample_dir)
    assert "Broadcast" not in plan_of(chunks_df)
    assert_matches_sql(chunks_df, sample_dir, sql.ENTITY_CHUNKS)


def test_daily_selection_filters_are_pushed_down(spark, sample_dir, plan_of):
    plan = plan_of(selection.select_yesterday_posts(spark, sample_dir, run_day=TUESDAY))
    pushed_filters = re.search(r"PushedFilters: (.*), ReadSchema", plan)[1]
    assert "GreaterThanOrEqual(posted_at,2024-02-12T00:00)" in pushed_filters
    assert "LessThan(posted_at,2024-02-13T00:00)" in pushed_filters
    assert "EqualTo(lang,en)" in pushed_filters
    assert "In(collection_name" in pushed_filters


def test_batch_date_filter_is_pushed_down(spark, sample_dir, plan_of):
    plan = plan_of(annotation.post_sentiment(spark, sample_dir, [MONDAY]))
    assert "EqualTo(batch_date,2024-02-12)" in plan


@pytest.mark.parametrize("feed", feeds.FEEDS, ids=lambda feed: feed.name)
def test_response_body_is_parsed_once_without_shuffle(spark, sample_dir, plan_of, feed):
    plan = plan_of(
        filter_accepted(feeds.flatten(read_table(spark, sample_dir, feed.table), feed))
    )
    assert plan.count("parseJson") == 1
    assert "Exchange" not in plan


@pytest.fixture
def written_plans(monkeypatch) -> list[str]:
    """Capture the physical plan of every write, including writes to temporary tables."""
    plans = []

    def wrap_with_plan_capture(write):
        def wrapper(writer, *args, **kwargs):
            plans.append(writer._df._jdf.queryExecution().executedPlan().toString())
            return write(writer, *args, **kwargs)

        return wrapper

    for method in ("save", "parquet"):
        monkeypatch.setattr(
            DataFrameWriter,
            method,
            wrap_with_plan_capture(getattr(DataFrameWriter, method)),
        )
    return plans


def test_daily_collection_scans_response_bodies_once_without_shuffle(
    spark, sample_dir, configure, written_plans
):
    configure(
        "spark.sql.files.maxPartitionBytes",
        100_000 // spark.sparkContext.defaultParallelism,
    )
    collectors.collect_posts(spark, sample_dir, days=[MONDAY])
    (scan_plan,) = [plan for plan in written_plans if "body#" in plan]
    assert scan_plan.count("FileScan") == 1 and "Exchange" not in scan_plan


def test_chunks_are_written_once(spark, make_tables, written_plans):
    data_dir = make_tables(post_files=[make_post_file(1, "IDs|Contents\n@ann|rash")])
    entities.extract_entities_daily(spark, data_dir)
    assert sum("ner_label#" in plan for plan in written_plans) == 1


def test_pipeline_parses_handoff_csv_once(spark, make_tables, written_plans):
    chain.collect_and_annotate(
        spark, make_tables(post_responses=[make_response(1, tweets("rash"))])
    )
    assert sum(plan.count("FileScan csv") for plan in written_plans) == 1


def test_pipeline_computes_text_sizes_once_for_both_stages(
    spark, make_tables, written_plans
):
    chain.collect_and_annotate(
        spark, make_tables(post_responses=[make_response(1, tweets("rash"))])
    )
    assert sum("AS slice_start#" in plan for plan in written_plans) == 1


def test_pipeline_scans_only_entity_partitions_from_previous_runs(
    spark, make_tables, output_dir, plan_of
):
    responses = [
        make_response(1, tweets("rash")),
        make_response(2, tweets("zorvex 10 mg", "hi"), TUESDAY),
    ]
    chain.collect_and_annotate(
        spark, make_tables(post_responses=responses[:1]), output_dir
    )

    summary_df = chain.collect_and_annotate(
        spark, make_tables(post_responses=responses), output_dir
    )

    (scan,) = [
        line for line in plan_of(summary_df).splitlines() if "chain/entities" in line
    ]
    assert re.search(
        rf"PartitionFilters: \[[^]]*NOT \(batch_date#\d+ = {TUESDAY}\)", scan
    )
    assert collect_sorted_rows(summary_df) == [
        (1, 0, MONDAY, 0, 0, 1, "neutral"),
        (2, 0, TUESDAY, 0, 2, 0, "neutral"),
        (2, 1, TUESDAY, 0, 0, 0, "neutral"),
    ]


def test_pipeline_joins_chunks_to_texts_without_shuffle(
    spark, sample_dir, configure, written_plans
):
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    chain.collect_and_annotate(spark, sample_dir)
    (plan,) = [plan for plan in written_plans if "AS export#" in plan]
    assert "SortMergeJoin [task_no#" in plan
    assert "Exchange hashpartitioning" not in plan


def test_posts_are_sorted_by_batch_date_before_computing_spans(
    spark, make_tables, written_plans
):
    annotation.annotate_posts(spark, make_tables(posts=[post(1, "rash")]))
    (plan,) = written_plans
    assert plan.index("AS token#") < plan.index("Sort [batch_date#")


def test_stream_deduplicates_in_one_shuffle_with_map_side_deduplication(
    spark, make_tables, written_plans
):
    responses = [
        make_response(hour, tweets("a", "a"), fetched_at=at(TUESDAY, hour))
        for hour in range(3)
    ]
    assert (
        stream_collect_posts(spark, make_tables(post_responses=responses)).count() == 1
    )

    assert not any("Join" in plan for plan in written_plans)
    subplans_by_write = [
        plan.split("Exchange hashpartitioning(digest#")[1:] for plan in written_plans
    ]
    pre_shuffle_plans = [
        subplan for subplans in subplans_by_write for subplan in subplans
    ]
    assert len(pre_shuffle_plans) == len(responses)
    assert all(
        re.search("WindowGroupLimit.*Partial", subplan) for subplan in pre_shuffle_plans
    )
