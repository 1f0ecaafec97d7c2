"""Report tests on small synthetic inputs, with hand-computed results for boundary cases."""

from datetime import timedelta

import pytest

from tests.support.comparison import assert_same_rows, collect_sorted_rows
from tests.support.tables import (
    MONDAY,
    THURSDAY,
    TUESDAY,
    at,
    day_hash,
    make_lexicon_entry,
    make_link,
    make_person,
    post,
    make_response,
)
from wardtalk.plans.archive import annotation, selection
from wardtalk.plans.collection import strict
from wardtalk.plans.reports import (
    authors,
    drugs,
    entities,
    influencers,
    lexicons,
    links,
    reposts,
    sentiment,
)


def day(offset):
    return MONDAY + timedelta(days=offset)


def span(first_char, last_char, result, entity):
    metadata = entity and {"entity": entity}
    return {
        "first_char": first_char,
        "last_char": last_char,
        "result": result,
        "metadata": metadata,
    }


def make_annotated_post(annotation_id, contents, spans):
    defaults = {"model_name": "ner_posology", "fold": "train", "handle": "@ann"}
    return {
        "annotation_id": annotation_id,
        "contents": contents,
        "ner_chunk": spans,
    } | defaults


def ranks(response_id, batch_date, **rank_by_name):
    return make_response(
        response_id,
        {"influencers": [make_person(*pair) for pair in rank_by_name.items()]},
        batch_date,
    )


@pytest.fixture
def check(spark, make_tables):
    def assert_job_output(job, expected, **tables):
        assert_same_rows(
            collect_sorted_rows(job(spark, make_tables(**tables))), expected
        )

    return assert_job_output


def test_strict_links_accept_json_null_but_reject_missing_keys(check):
    complete = make_response(1, {"urls": [make_link("u", None, title="")]})
    incomplete = make_response(
        2, {"urls": [make_link("v"), {"url": "w", "resolved_url": "", "meta": {}}]}
    )
    file_name = f"{day_hash(MONDAY, '_urls')}.csv"
    expected = [(1, 0, "2024-02-12T00:00:00", "u", None, "", "About", file_name)]
    check(strict.collect_links_strict, expected, link_responses=[complete, incomplete])


def test_yesterday_window_spans_midnight_to_last_microsecond(check):
    in_window = [at(MONDAY), at(TUESDAY, microseconds=-1)]
    timestamps = [*in_window, at(TUESDAY), at(MONDAY, microseconds=-1), None]
    posts = [post(n, day=TUESDAY, posted_at=ts) for n, ts in enumerate(timestamps)]
    posts += [post(8, lang="EN"), post(9, collection_name="skin")]
    window = ("2024-02-12T00:00:00", "2024-02-12T23:59:59")
    expected = [
        (n, "heart", "@ann", "hello", ts, *window) for n, ts in enumerate(in_window)
    ]
    check(selection.select_yesterday_posts, expected, posts=posts)


def test_cleaning_strips_ascii_quotes_and_drops_empty_and_duplicate_posts(check):
    posts = [post(1, '"a" “b”', sentiment=" Mixed")] * 2
    posts += [post(2, '""'), post(3, " "), post(4, None)]
    expected = [
        (1, MONDAY, "@ann", "a “b”", 2, " Mixed"),
        (3, MONDAY, "@ann", " ", 0, None),
    ]
    check(selection.clean_post_text, expected, posts=posts)


def test_flatten_annotations_keeps_unlabelled_and_null_spans(check):
    rows = [
        make_annotated_post(
            1, "a b", [span(0, 0, "a", "DRUG"), span(2, 2, "b", None), None]
        )
    ]
    chunks = [("a", "DRUG"), ("b", None), (None, None)]
    expected = [
        (1, n, "ner_posology", "@ann", "a b", *chunk) for n, chunk in enumerate(chunks)
    ]
    check(
        annotation.flatten_annotations,
        expected,
        annotated_posts=[*rows, make_annotated_post(2, "c", None)],
    )


def test_late_arrivals_are_measured_in_calendar_days(check):
    arrival_times = [at(MONDAY, 23.9), at(TUESDAY), at(THURSDAY, 1), at(MONDAY, -5)]
    posts = [post(n, received_at=ts) for n, ts in enumerate(arrival_times)]
    expected = [(MONDAY, 4, 2, 0.5, 3, at(THURSDAY, 1))]
    check(
        selection.late_arrival_report, expected, posts=[*posts, post(9, posted_at=None)]
    )


def test_rollup_sums_posts_and_counts_distinct_authors(check):
    posts = [post(1, "RT @b: x"), post(2, "rt @b: x", handle="")]
    posts.append(post(3, None, handle="@ANN", collection_name=None))
    expected = [
        ("collection", "heart", "all", 2, 1, 1),
        ("collection", "unknown", "all", 1, 0, 1),
        ("collection_day", "heart", "2024-02-12", 2, 1, 1),
        ("collection_day", "unknown", "2024-02-12", 1, 0, 1),
        ("day", "all", "2024-02-12", 3, 1, 1),
        ("total", "all", "all", 3, 1, 1),
    ]
    check(selection.post_volume_rollup, expected, posts=posts)


def test_daily_counts_of_chunks_posts_and_authors(check):
    posts = [post(1, "10 MG. 10 mg")] * 2
    posts += [post(2, "10 mg", handle="@Ann"), post(3, "10 mg", handle="")]
    expected = [(MONDAY, "ner_posology", "10 mg", "STRENGTH", 4, 3, 1)]
    check(entities.entity_daily_counts, expected, posts=posts)


def test_top_entities_breaks_ties_by_name_and_limits_to_ten(check):
    lexicon = [make_lexicon_entry("m", letter, "X") for letter in "abcdefghijk"]
    posts = [post(1, ", ".join("abcdefghijka")), post(2, "k")]
    tied_rows = [
        ("heart", "m", "X", n, letter, 1)
        for n, letter in enumerate("abcdefghi", start=2)
    ]
    expected = [("heart", "m", "X", 1, "k", 2), *tied_rows]
    check(entities.top_entities, expected, posts=posts, entity_lexicon=lexicon)


def test_spike_requires_at_least_three_times_baseline(check):
    texts = (
        [("zorvex, melabin", 0)] * 14 + [("melabin", 6)] + [("zorvex, melabin", 7)] * 6
    )
    texts += [("daily, 10", 7)] * 4 + [("daily", 7)]
    posts = [post(n, text, day(offset)) for n, (text, offset) in enumerate(texts)]
    expected = [(day(7), "ner_posology", "daily", 5, 0.0)]
    expected.append((day(7), "ner_posology", "zorvex", 6, 2.0))
    check(entities.entity_spikes, expected, posts=posts)


def test_model_overlap_counts_identical_nested_and_crossing_spans(check):
    lexicon = [make_lexicon_entry("a", term, "A") for term in "xy"] + [
        make_lexicon_entry("b", term, "B") for term in "yz"
    ]
    posts = [post(1, "y y. y x y. x y z. x z")]
    expected = [("a", "A", "b", "B", 1, 2, 1)]
    check(entities.model_overlap, expected, posts=posts, entity_lexicon=lexicon)


def test_previous_week_share_defaults_to_zero(check):
    posts = [post(1, "zorvex, melabin, zorvex"), post(2, "zorvex", day(6))]
    posts += [post(3, "zorvex", day(7)), post(4, "zorvex", day(21))]
    expected = [
        (MONDAY, "heart", "melabin", 1, 1 / 3, 0.0),
        (MONDAY, "heart", "zorvex", 2, 2 / 3, 0.0),
        (day(7), "heart", "zorvex", 1, 1.0, 2 / 3),
        (day(21), "heart", "zorvex", 1, 1.0, 0.0),
    ]
    check(drugs.drug_share_of_voice, expected, posts=posts)


def test_drug_sentiment_is_scored_per_sentence_and_drug(check):
    posts = [post(1, "Zorvex, good zorvex. Awful melabin or zorvex! Zorvex. Awful.")]
    expected = [("melabin", 1, 0, 1, 0, -3.0), ("zorvex", 3, 1, 1, 1, -1 / 3)]
    check(drugs.drug_sentiment, expected, posts=posts)


def test_signal_ratio_is_null_when_problem_occurs_with_no_other_drug(check):
    texts = ["zorvex: rash, asthma"] * 3 + [
        "zorvex",
        "melabin: rash",
        "melabin",
        "rash, asthma",
    ]
    expected = [("zorvex", "asthma", 3, 4, 0, None), ("zorvex", "rash", 3, 4, 1, 1.5)]
    check(drugs.drug_problem_signals, expected, posts=map(post, range(7), texts))


def test_weekly_trend_uses_calendar_days_and_weights_by_post_count(check):
    posts = [post(1, "good"), post(2, "good"), post(3, "so so")]
    posts += [
        post(4, "awful", day(6)),
        post(5, "good awful", day(7)),
        post(6, '"', day(7)),
    ]
    expected = [
        ("heart", MONDAY, 2, 0, 1, 2 / 3, 2 / 3),
        ("heart", day(6), 0, 1, 0, -1.0, 0.25),
        ("heart", day(7), 0, 1, 0, -1.0, -1.0),
    ]
    check(sentiment.sentiment_trend, expected, posts=posts)


def test_post_counts_once_per_stakeholder_category(check):
    posts = [
        post(1, "good", stakeholder_categories="Doctor , Org, other , Doctor"),
        post(2, "awful", stakeholder_categories="Doctor", handle="@bob"),
        post(3, "hm", stakeholder_categories=" , ", handle=""),
    ]
    expected = [
        ("Doctor", "heart", 1, 1, 0, 2, -0.5),
        ("Org, other", "heart", 1, 0, 0, 1, 2.0),
        ("unknown", "heart", 0, 0, 1, 0, 0.0),
    ]
    check(sentiment.stakeholder_sentiment, expected, posts=posts)


def test_confusion_matrix_always_has_nine_cells(check):
    posts = [
        post(1, "good", sentiment=" Positive"),
        post(2, "hm", sentiment="positive"),
    ]
    labels = ("negative", "neutral", "positive")
    expected = [
        (original, predicted, 0, None)
        for original in labels[:2]
        for predicted in labels
    ]
    expected += [
        ("positive", "negative", 0, 0.0),
        *[("positive", predicted, 1, 0.5) for predicted in labels[1:]],
    ]
    check(
        sentiment.sentiment_agreement,
        expected,
        posts=[*posts, post(3, sentiment="mixed")],
    )


def test_profile_uses_latest_non_empty_values_and_breaks_disease_ties_by_name(check):
    posts = [
        post(1, "asthma, asthma", stakeholder_categories="Doctor"),
        post(2, "acute", author_name="Ann B.", handle="@ANN"),
        post(3, None, TUESDAY, author_name="", stakeholder_categories=""),
        post(4, handle="@bob", author_name=None),
    ]
    expected = [
        ("@ann", 3, 2, "Ann B.", "Doctor", "acute", 1),
        ("@bob", 1, 1, None, None, None, 0),
    ]
    check(authors.author_profiles, expected, posts=posts)


def test_tied_influencers_share_rank_and_rank_changes_skip_missing_days(check):
    responses = [
        ranks(1, MONDAY, Ann=9, Bob="9.0", Cy=1),
        ranks(2, THURSDAY, Ann=2, Bob="n/a", Cy=3),
    ]
    expected = [
        (MONDAY, "Ann", 9.0, 1, None, None),
        (MONDAY, "Bob", 9.0, 1, None, None),
        (MONDAY, "Cy", 1.0, 3, None, None),
        (THURSDAY, "Ann", 2.0, 2, MONDAY, -1),
        (THURSDAY, "Cy", 3.0, 1, MONDAY, 2),
    ]
    check(influencers.influencer_rank_moves, expected, people_responses=responses)


def test_influencer_rank_is_joined_as_of_post_date(check):
    responses = [
        ranks(1, TUESDAY, Ann=1),
        ranks(2, TUESDAY, Ann=2),
        ranks(3, THURSDAY, Ann=3),
    ]
    expected = [
        (0, MONDAY, "Ann", None, None),
        *[(n, day(n), "Ann", 2.0, TUESDAY) for n in (1, 2)],
    ]
    posts = [post(n, day=day(n)) for n in range(3)]
    check(
        influencers.influencer_posts, expected, posts=posts, people_responses=responses
    )


def test_link_entities_use_latest_record_with_metadata(check):
    latest = make_link("u", title="Zorvex, 10", description="mg zorvex. Zorvex")
    records = [make_link("u", title="rash"), latest]
    expected = [
        ("u", "ner_posology", "10", "STRENGTH", 1, 0),
        ("u", "ner_posology", "mg", "STRENGTH", 0, 1),
        ("u", "ner_posology", "zorvex", "DRUG", 1, 2),
    ]
    responses = [make_response(1, {"urls": [*records, {"url": "u"}]})]
    check(links.link_entities, expected, link_responses=responses)


def test_hosts_are_normalized_and_ties_share_rank(check):
    urls = [
        "HTTP://WWW.A.example:80/1",
        "https://a.example?2",
        "http://c.example",
        "ftp://d",
    ]
    duplicate_links = [make_link("http://b.example/", "")] * 2
    responses = [
        make_response(
            1, {"urls": [*[make_link("short", url) for url in urls], *duplicate_links]}
        ),
        make_response(2, {"urls": duplicate_links}, day(6)),
    ]
    expected = [(MONDAY, "a.example", 2, 2, 1), (MONDAY, "b.example", 1, 2, 1)]
    expected.append((MONDAY, "c.example", 1, 1, 3))
    check(links.link_host_ranking, expected, link_responses=responses)


def test_shared_links_strip_trailing_punctuation_and_use_latest_non_empty_title(check):
    url_1 = "http://s.example/1"
    url_2 = "http://s.example/2"
    posts = [
        post(1, f"good ({url_1}). {url_1}"),
        post(2, f"awful {url_1} {url_2}!", handle=""),
    ]
    responses = [
        make_response(
            1, {"urls": [make_link(url_1, title="Kept"), make_link(url_1, title="")]}
        )
    ]
    expected = [(url_1, 2, 1, 1, 1, "Kept"), (url_2, 1, 0, 1, 0, None)]
    check(links.shared_link_sentiment, expected, posts=posts, link_responses=responses)


def test_lexicon_accuracy_requires_matching_offsets_and_entity(check):
    spans = [*[span(2, 7, "zorvex", "DRUG")] * 2, span(9, 10, "10", "STRENGTH")]
    spans.append(span(0, 0, "🙂", "FORM"))
    rows = [
        make_annotated_post(1, "🙂 zorvex 10 mg", spans),
        make_annotated_post(2, "zorvex", []),
    ]
    rows.append(make_annotated_post(3, "mg", None))
    expected = [
        ("ner_posology", "DRUG", 2, 1, 1, 0.5, 1.0, 2 / 3),
        ("ner_posology", "FORM", 0, 1, 0, None, 0.0, 0.0),
        ("ner_posology", "STRENGTH", 1, 1, 0, 0.0, 0.0, 0.0),
    ]
    check(lexicons.lexicon_accuracy, expected, annotated_posts=rows)


def test_vocabulary_gaps_suggest_drug_within_edit_distance_one(check):
    text = "Zorvex zorvéx melabn zrovex known"
    posts = [post(1, f"{text} once once zorvex", TUESDAY), post(2, text, THURSDAY)]
    expected = [
        ("melabn", 2, 2, TUESDAY, "melabin"),
        ("zorvex", 3, 2, TUESDAY, "zorvex"),
        ("zorvéx", 2, 2, TUESDAY, "zorvex"),
        ("zrovex", 2, 2, TUESDAY, None),
    ]
    check(
        lexicons.vocabulary_gaps, expected, posts=posts, word_vectors=[("known", [1.0])]
    )


def test_lexicon_candidates_apply_similarity_threshold_and_break_ties_by_term(check):
    vectors = {"a": [1, 0], "b": [2, 0], "near": [12, 5], "far": [4, 3], "zero": [0, 0]}
    check(
        lexicons.lexicon_candidates,
        [("m", "near", "a", "A", 12 / 13, 1)],
        posts=[post(1, "a near Near far zero")],
        word_vectors=[*vectors.items(), ("unused", [1, 0])],
        entity_lexicon=[
            make_lexicon_entry("m", "a", "A"),
            make_lexicon_entry("m", "b", "B"),
        ],
    )


def test_cascades_match_messages_exactly_and_interpolate_median_delay(check):
    def make_repost(post_id, delay_seconds, handle):
        posted_at = at(MONDAY, 8, seconds=delay_seconds)
        return post(post_id, "RT @ANN: a\nb", handle=handle, posted_at=posted_at)

    posts = [
        post(1, "a\nb", received_at=at(THURSDAY)),
        post(2, "a\nb", received_at=at(TUESDAY)),
    ]
    posts += [
        make_repost(3, -9, "@ann"),
        make_repost(4, 1, "@Bob"),
        make_repost(5, 1.5, "@bob"),
    ]
    posts += [make_repost(6, 70, "")] * 2
    posts += [
        post(7, "RT @ann: a\nb", posted_at=None),
        post(8, "RT @bob: RT @ann: a\nb"),
    ]
    expected = [
        ("@ann", "a\nb", 2, 5, 2, 1.25),
        ("@bob", "RT @ann: a\nb", None, 1, 1, None),
    ]
    check(
        reposts.repost_cascades, expected, posts=[*posts, post(9, "RT @ann:no space")]
    )
