import re
from collections import Counter

import pytest

from tests.support import brute_force
from tests.support.comparison import (
    as_tuples,
    assert_matches_sql,
    assert_same_rows,
    collect_sorted_rows,
    run_sql,
)
from tests.support.tables import MONDAY, at, post
from wardtalk.plans.reports import (
    authors,
    drugs,
    entities,
    influencers,
    lexicons,
    links,
    reposts,
    sentiment,
    sql,
)

REFERENCE_QUERIES = {
    entities.entity_daily_counts: sql.ENTITY_DAILY_COUNTS,
    entities.top_entities: sql.TOP_ENTITIES,
    entities.entity_spikes: sql.ENTITY_SPIKES,
    entities.model_overlap: sql.MODEL_OVERLAP,
    drugs.drug_share_of_voice: sql.DRUG_SHARES,
    drugs.drug_sentiment: sql.DRUG_SENTIMENT,
    drugs.drug_problem_signals: sql.DRUG_PROBLEM_SIGNALS,
    drugs.drug_regimens: sql.DRUG_REGIMENS,
    drugs.drug_switches: sql.DRUG_SWITCHES,
    sentiment.sentiment_trend: sql.SENTIMENT_TREND,
    sentiment.stakeholder_sentiment: sql.STAKEHOLDER_SENTIMENT,
    sentiment.sentiment_agreement: sql.SENTIMENT_AGREEMENT,
    authors.author_profiles: sql.AUTHOR_PROFILES,
    influencers.influencer_rank_moves: sql.RANK_MOVES,
    influencers.influencer_posts: sql.RANKED_POSTS,
    links.link_entities: sql.LINK_ENTITIES,
    links.link_host_ranking: sql.HOST_RANKING,
    links.shared_link_sentiment: sql.LINK_SENTIMENT,
    links.resolve_link_chains: sql.LINK_CHAINS,
    lexicons.lexicon_accuracy: sql.LEXICON_ACCURACY,
    lexicons.vocabulary_gaps: sql.VOCABULARY_GAPS,
    lexicons.lexicon_candidates: sql.LEXICON_CANDIDATES,
    reposts.repost_cascades: sql.REPOST_CASCADES,
}


@pytest.mark.parametrize("job", REFERENCE_QUERIES)
def test_reports_match_reference_sql(spark, odd_sample_dir, job):
    assert_matches_sql(
        job(spark, odd_sample_dir), odd_sample_dir, REFERENCE_QUERIES[job]
    )


@pytest.fixture(scope="module")
def signed_posts(odd_sample_dir):
    query = (
        "SELECT DISTINCT post_id, lower(handle), contents FROM posts WHERE handle <> ''"
    )
    return as_tuples(run_sql(odd_sample_dir, query))


@pytest.fixture(scope="module")
def mentions(signed_posts):
    """Count posts per (author, mentioned handle) pair, excluding self-mentions."""
    return Counter(
        (author, mentioned)
        for _, author, text in signed_posts
        for mentioned in {
            handle.lower() for handle in re.findall(r"@\w+", text or "", re.ASCII)
        }
        if mentioned != author
    )


def test_mention_influence_matches_page_rank(spark, odd_sample_dir, mentions):
    in_degrees = Counter(mentioned for _, mentioned in mentions)
    scores = brute_force.page_rank(mentions, iterations=20)
    expected = [(handle, score, in_degrees[handle]) for handle, score in scores.items()]
    assert_same_rows(
        collect_sorted_rows(authors.mention_influence(spark, odd_sample_dir)), expected
    )


def test_mention_networks_match_connected_components(
    spark, odd_sample_dir, signed_posts, mentions
):
    self_loops = [(author, author) for _, author, _ in signed_posts]
    components = brute_force.connected_components([*mentions, *self_loops])
    expected = [
        (handle, min(members), len(members)) for handle, members in components.items()
    ]
    assert_same_rows(
        collect_sorted_rows(authors.mention_networks(spark, odd_sample_dir)), expected
    )


def test_dose_is_assigned_to_nearest_drug_in_same_sentence(spark, make_tables):
    data_dir = make_tables(
        posts=[post(1, "Zorvex daily melabin or 10 mg, 10. Daily! Zorvex")]
    )
    regimens_df = drugs.drug_regimens(spark, data_dir)
    assert collect_sorted_rows(
        regimens_df, "drug_no", "drug", "strength", "frequency"
    ) == [
        (0, "zorvex", None, "daily"),
        (1, "melabin", "10 mg", None),
        (2, "zorvex", None, None),
    ]


def test_drug_switches_ignore_posts_with_multiple_drugs(spark, make_tables):
    posts = [
        post(1, "zorvex", posted_at=at(MONDAY, 1), handle="@Ann"),
        post(2, "zorvex or melabin", posted_at=at(MONDAY, 2)),
        post(3, "melabin, melabin", posted_at=at(MONDAY, 90)),
        post(1 << 40, "zorvex", posted_at=at(MONDAY, 90)),
        post(5, "melabin", posted_at=None),
    ]
    assert collect_sorted_rows(
        drugs.drug_switches(spark, make_tables(posts=posts))
    ) == [
        ("melabin", "zorvex", 1, 1),
        ("zorvex", "melabin", 1, 1),
    ]
