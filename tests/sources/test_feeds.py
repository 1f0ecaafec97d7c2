"""Feed parsing tests. All responses are synthetic, and several are intentionally malformed."""

import json

from tests.support.comparison import collect_sorted_rows
from tests.support.tables import make_df, make_link, make_person, make_response, tweet
from wardtalk.sources import feeds
from wardtalk.sources.quarantine import filter_accepted, filter_rejected
from wardtalk.sources.tables import SCHEMAS


def flatten(spark, feed, *bodies):
    responses = [
        make_response(response_id, body) for response_id, body in enumerate(bodies)
    ]
    return feeds.flatten(make_df(spark, SCHEMAS[feed.table], responses), feed)


def test_missing_post_fields_default_to_empty_strings(spark):
    categories = [{"name": "Doctor"}, {"name": "Patient"}]
    records = [
        tweet(' "Hi"\n', stakeholder_categories=categories),
        tweet(None, screen_name="", stakeholder_categories=[]),
        {"tweet": {"text": "no user"}},
        {},
    ]
    posts_df = filter_accepted(flatten(spark, feeds.POSTS, {"tweets": records}))
    columns = [
        "record_no",
        "author_name",
        "handle",
        "stakeholder_categories",
        "contents",
    ]
    assert collect_sorted_rows(posts_df, *columns) == [
        (0, "Ann", "@ann", "Doctor , Patient", ' "Hi"\n'),
        (1, "Ann", "@", None, ""),
        (2, "", "", None, "no user"),
        (3, "", "", None, ""),
    ]


def test_rejected_record_preserves_position_and_raw_fields(spark):
    invalid_person = make_person(
        "Bob", stakeholder_categories=[{"name": "Doctor"}, {"id": 7}]
    )
    df = flatten(
        spark,
        feeds.PEOPLE,
        {"influencers": [{"extra": 1}, invalid_person, make_person("Ann")]},
    )

    assert collect_sorted_rows(filter_accepted(df), "record_no", "influencer_name") == [
        (2, "Ann")
    ]
    assert [
        (record_no, reason, json.loads(raw))
        for record_no, reason, raw in collect_sorted_rows(filter_rejected(df))
    ] == [
        (0, "missing_user", {"extra": 1}),
        (1, "category_without_name", invalid_person),
    ]


def test_link_metadata_is_required_but_may_be_empty(spark):
    records = [
        {"url": "a", "meta": None},
        {"url": "b", "meta": {}},
        make_link("c", description=" x"),
    ]
    df = flatten(spark, feeds.LINKS, {"urls": records})
    assert collect_sorted_rows(filter_accepted(df), "url", "description") == [
        ("b", ""),
        ("c", " x"),
    ]
    assert collect_sorted_rows(filter_rejected(df), "record_no", "reason") == [
        (0, "missing_meta")
    ]


def test_malformed_body_rejects_entire_response(spark):
    truncated_json = '{"urls": [{"url": "a", "meta": {}}, {"ur'
    df = flatten(
        spark, feeds.LINKS, None, " ", truncated_json, '{"urls": null}', {"urls": []}
    )
    assert filter_accepted(df).isEmpty()
    assert collect_sorted_rows(filter_rejected(df, "response_id")) == [
        (0, None, "empty", None),
        (1, None, "empty", " "),
        (2, None, "not_json", truncated_json),
        (3, None, "no_array", '{"urls": null}'),
    ]


def test_duplicate_json_key_uses_last_value(spark):
    df = flatten(spark, feeds.LINKS, '{"urls": [{"url": "a", "url": "b", "meta": {}}]}')
    assert collect_sorted_rows(filter_accepted(df), "url") == [("b",)]
