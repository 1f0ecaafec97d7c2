"""Tests for result reuse in the chain. All responses are synthetic; some are malformed on purpose."""

import pytest

from tests.support.comparison import read_csv_rows, collect_sorted_rows
from tests.support.tables import (
    ENTITY_FILE_HEADER,
    MONDAY,
    TUESDAY,
    make_response,
    tweet,
    tweets,
)
from wardtalk.plans.handoff import chain


def test_preserves_rows_with_edge_case_responses_and_duplicate_ids(
    spark, make_tables, output_dir
):
    responses = [
        make_response(1, tweets(None, "", '""', " ", "good rash")),
        make_response(2, None),
        make_response(3, "<html>"),
        make_response(4, {"tweets": [tweet("rash", screen_name=None)]}),
        *[make_response(5, tweets("awful rash"))] * 2,
        make_response(6, tweets("rash")),
        make_response(6, tweets("good, no asthma")),
        make_response(6, tweets("zorvex"), TUESDAY),
    ]

    summary = chain.collect_and_annotate(
        spark, make_tables(post_responses=responses), output_dir
    )

    assert collect_sorted_rows(summary) == [
        (1, 3, MONDAY, 0, 0, 0, "neutral"),
        (1, 4, MONDAY, 0, 0, 1, "positive"),
        (4, 0, MONDAY, 0, 0, 1, "neutral"),
        *[(5, 0, MONDAY, 0, 0, 2, "negative")] * 2,
        *[(6, 0, MONDAY, 1, 1, 2, "positive")] * 2,
        (6, 0, TUESDAY, 1, 1, 2, "neutral"),
    ]
    partition_dir = (
        f"{output_dir}/chain/entities/export=ner_clinical/batch_date={MONDAY}"
    )
    assert read_csv_rows(
        partition_dir, f"{ENTITY_FILE_HEADER}|response_id|record_no"
    ) == [
        ("", "rash", "rash", "PROBLEM", "4", "0"),
        *[("@ann", "awful rash", "rash", "PROBLEM", "5", "0")] * 2,
        ("@ann", "good rash", "rash", "PROBLEM", "1", "4"),
        ("@ann", "good, no asthma", "asthma", "PROBLEM", "6", "0"),
        ("@ann", "rash", "rash", "PROBLEM", "6", "0"),
    ]


def test_interrupted_run_unpersists_cached_rdds(spark, make_tables, monkeypatch):
    def get_persisted_rdd_ids() -> set[int]:
        return set(spark.sparkContext._jsc.getPersistentRDDs())

    def fail_write(*_):
        assert get_persisted_rdd_ids() - initial_rdd_ids
        raise InterruptedError

    initial_rdd_ids = get_persisted_rdd_ids()
    monkeypatch.setattr(chain, "write_entities", fail_write)
    with pytest.raises(InterruptedError):
        chain.collect_and_annotate(
            spark, make_tables(post_responses=[make_response(1, tweets("rash"))])
        )
    assert get_persisted_rdd_ids() <= initial_rdd_ids
