"""Streaming tests. All posts and responses are synthetic, and some are intentionally malformed."""

from itertools import count

import pytest
from pyspark.errors import StreamingQueryException

from tests.support.comparison import assert_matches_sql, collect_sorted_rows
from tests.support.tables import (
    MONDAY,
    TUESDAY,
    at,
    make_person,
    post,
    make_response,
    tweet,
    tweets,
    write_table,
)
from wardtalk.streaming import posts, responses, sql

REFERENCE_QUERIES = {
    responses.stream_collect_posts: sql.DISTINCT_COLLECTED_POSTS,
    responses.stream_influencer_board: sql.INFLUENCER_LEADERBOARD,
    posts.stream_post_sentiment: sql.LABELLED_POSTS,
    posts.stream_entity_counts: sql.HOURLY_ENTITY_COUNTS,
    posts.stream_negative_alerts: sql.NEGATIVE_ALERTS,
    posts.stream_author_bursts: sql.AUTHOR_BURSTS,
}


@pytest.mark.parametrize("job", REFERENCE_QUERIES)
def test_replayed_streams_match_reference_sql(spark, odd_sample_dir, job):
    assert_matches_sql(
        job(spark, odd_sample_dir), odd_sample_dir, REFERENCE_QUERIES[job]
    )


@pytest.fixture
def deliver(spark, make_tables, tmp_path_factory, output_dir):
    """Write rows to the input directory, restart a job from its checkpoint, and return its result."""
    data_dir = make_tables()
    input_dir = tmp_path_factory.mktemp("inbox")
    file_ids = count()

    def run_job(job_class, rows):
        if rows:
            write_table(f"{input_dir}/{next(file_ids)}.parquet", job_class.table, rows)
        job = job_class(spark, data_dir, output_dir)
        job.start(str(input_dir)).awaitTermination()
        return job.result()

    return run_job


POSTS = [post(post_id, "awful zorvex") for post_id in range(5)]
POST_RESPONSES = [make_response(1, tweets("a")), make_response(2, tweets("a", "b"))]
INFLUENCER_RESPONSES = [
    make_response(rank, {"influencers": [make_person(f"No. {rank}", rank)]})
    for rank in (1, 2)
]


@pytest.mark.parametrize(
    ("job_class", "rows", "expected"),
    [
        (
            posts.PostSentiment,
            POSTS,
            [(n, MONDAY, "awful zorvex", "negative") for n in range(5)],
        ),
        (posts.EntityCounts, POSTS, [(at(MONDAY, 8), "ner_posology", "DRUG", 5, 5)]),
        (posts.AuthorBursts, POSTS, [("@ann", at(MONDAY, 8), at(MONDAY, 8), 5)]),
        (
            posts.NegativeAlerts,
            POSTS,
            [(at(MONDAY, n), "zorvex", 5, 5) for n in (-12, -6, 0, 6)],
        ),
        (
            responses.PostCollector,
            POST_RESPONSES,
            [(1, MONDAY, "@ann", "2024-02-12T08:30:00Z", text) for text in "ab"],
        ),
        (
            responses.InfluencerBoard,
            INFLUENCER_RESPONSES,
            [(1, 1, "No. 2", 2.0, MONDAY), (1, 2, "No. 1", 1.0, MONDAY)],
        ),
    ],
)
def test_rows_count_exactly_once_after_crash_and_redelivery(
    deliver, job_class, rows, expected
):
    class CrashBeforeCommitJob(job_class):
        def apply(self, batch_df, batch_id):
            super().apply(batch_df, batch_id)
            raise RuntimeError("made-up crash")

    with pytest.raises(StreamingQueryException, match="made-up crash"):
        deliver(CrashBeforeCommitJob, rows[:1])

    assert collect_sorted_rows(deliver(job_class, rows)) == expected


def test_late_post_merges_two_bursts_across_midnight(deliver):
    initial_posts = [
        post(1, posted_at=at(MONDAY, 23.5)),
        post(2, posted_at=at(TUESDAY, 0.5)),
    ]
    assert deliver(posts.AuthorBursts, initial_posts).count() == 2

    merged_df = deliver(
        posts.AuthorBursts, [post(3, posted_at=at(TUESDAY), handle="@ANN")]
    )
    assert collect_sorted_rows(merged_df) == [
        ("@ann", at(MONDAY, 23.5), at(TUESDAY, 0.5), 3)
    ]


def test_later_batch_retracts_alerts(deliver):
    texts = ["awful zorvex"] * 3 + ["zorvex"] * 3
    alerts_df = deliver(
        posts.NegativeAlerts, [post(n, text) for n, text in enumerate(texts)]
    )
    assert collect_sorted_rows(alerts_df) == [
        (at(MONDAY, hour), "zorvex", 6, 3) for hour in (-12, -6, 0, 6)
    ]

    alerts_df = deliver(
        posts.NegativeAlerts, [post(9, "good zorvex", posted_at=at(MONDAY, 1))]
    )
    assert collect_sorted_rows(alerts_df) == [(at(MONDAY, 6), "zorvex", 6, 3)]


def test_rerun_appends_only_new_posts(spark, deliver, output_dir):
    deliver(
        responses.PostCollector,
        [make_response(1, tweets("a", "b")), make_response(2, "<html>")],
    )
    collected_df = deliver(
        responses.PostCollector, [make_response(3, tweets("b", "c", "c"))]
    )

    assert collect_sorted_rows(collected_df, "contents") == [("a",), ("b",), ("c",)]
    quarantine_df = spark.read.parquet(f"{output_dir}/collected_posts/quarantine")
    assert collect_sorted_rows(quarantine_df, "response_id", "reason") == [
        (2, "not_json")
    ]


def test_redelivered_posts_are_deduplicated_once_and_add_no_keys(
    spark, deliver, output_dir
):
    plans = []

    class PlanRecordingCollector(responses.PostCollector):
        def apply(self, batch_df, batch_id):
            plans.append(batch_df._jdf.queryExecution().executedPlan().toString())
            super().apply(batch_df, batch_id)

    for response_id, texts in enumerate(["ab", "abc", "abc"]):
        collected_df = deliver(
            PlanRecordingCollector, [make_response(response_id, tweets(*texts))]
        )

    assert collect_sorted_rows(collected_df, "contents") == [("a",), ("b",), ("c",)]
    assert spark.read.parquet(f"{output_dir}/collected_posts/seen_keys").count() == 3
    assert len(plans) == 3 and not any(
        "Join" in plan or "Exchange" in plan for plan in plans
    )


def test_edge_case_responses_are_deduplicated_within_and_across_batches(
    spark, deliver, configure, output_dir
):
    configure("spark.sql.variant.allowDuplicateKeys", False)
    records = [{}, tweet(None), tweet(""), tweet("x", stakeholder_categories=[{}])]
    post_responses = [
        make_response(1, {"tweets": records}),
        make_response(2, None),
        make_response(3, tweets()),
        make_response(
            4, '{"page": 1, "page": 2, "tweets": [{"tweet": {"text": "a"}}]}'
        ),
    ]
    deliver(responses.PostCollector, post_responses * 2)

    assert collect_sorted_rows(
        deliver(responses.PostCollector, post_responses), "handle", "posted", "contents"
    ) == [
        ("", "", ""),
        ("", "", "a"),
        ("@ann", "2024-02-12T08:30:00Z", ""),
    ]
    quarantine_df = spark.read.parquet(f"{output_dir}/collected_posts/quarantine")
    reasons = collect_sorted_rows(quarantine_df, "response_id", "reason")
    assert reasons == [(1, "category_without_name"), (2, "empty")]


def test_skips_posts_with_null_batch_date_or_contents(deliver):
    rows = [post(1, "good"), post(2, "good", batch_date=None), post(3, None, TUESDAY)]
    assert collect_sorted_rows(deliver(posts.PostSentiment, rows)) == [
        (1, MONDAY, "good", "positive")
    ]


def test_newer_lower_rank_removes_influencer_from_leaderboard(deliver):
    influencers = [make_person(f"Person {rank:02}", rank) for rank in range(1, 12)]
    deliver(responses.InfluencerBoard, [make_response(1, {"influencers": influencers})])

    rank_update = make_response(
        2, {"influencers": [make_person("Person 11", 0)]}, TUESDAY
    )
    leaderboard_df = deliver(responses.InfluencerBoard, [rank_update])

    expected = [(place, f"Person {11 - place:02}") for place in range(1, 11)]
    assert collect_sorted_rows(leaderboard_df, "place", "influencer_name") == expected
