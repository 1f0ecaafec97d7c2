"""Tests that compare approximate reports and semantic search with exact results."""

import random
from bisect import bisect_left, bisect_right
from collections import Counter
from itertools import product

import numpy as np
import pytest

from tests.support.comparison import as_tuples, collect_sorted_rows, run_sql
from tests.support.tables import MONDAY, TUESDAY, post
from wardtalk.plans.archive.sql import POST_VECTORS
from wardtalk.plans.reports import entities, hashtags, influencers, lexicons, sql


def test_entity_reach_is_close_to_the_exact_count(spark, odd_sample_dir):
    estimated = collect_sorted_rows(entities.approx_entity_reach(spark, odd_sample_dir))
    exact = sorted(as_tuples(run_sql(odd_sample_dir, sql.EXACT_ENTITY_REACH)))

    assert [row[:3] for row in estimated] == [row[:3] for row in exact]
    assert [row[3] for row in estimated] == pytest.approx(
        [row[3] for row in exact], 0.05, 2
    )


def test_reach_sketches_stay_small_and_count_distinct_authors(
    spark, make_tables, output_dir
):
    days = [MONDAY] * 20_000 + [TUESDAY] * 20_000
    posts = [
        post(n, "rash", day, handle=f"@a{n % 30_000}") for n, day in enumerate(days)
    ]

    reach_df = entities.approx_entity_reach(spark, make_tables(posts=posts), output_dir)

    assert collect_sorted_rows(reach_df) == [
        ("ner_clinical", "rash", 2, pytest.approx(30_000, rel=0.05))
    ]
    summaries = collect_sorted_rows(
        entities.reach_summaries_table(spark, output_dir).read(), "authors"
    )
    assert [len(sketch) < 4200 for (sketch,) in summaries] == [True, True]


def assert_dominant_hashtags_are_found(spark, data_dir):
    exact = {
        row[:2]: row[2] for row in as_tuples(run_sql(data_dir, sql.HASHTAG_COUNTS))
    }
    collection_totals = Counter()
    for (collection, _), post_count in exact.items():
        collection_totals[collection] += post_count

    estimated = collect_sorted_rows(hashtags.approx_top_hashtags(spark, data_dir))

    dominant = {
        key
        for key, post_count in exact.items()
        if post_count >= 0.01 * collection_totals[key[0]]
    }
    assert dominant and dominant <= {row[:2] for row in estimated}
    for collection, hashtag, estimate, total_uses in estimated:
        post_count = exact[collection, hashtag]
        assert total_uses == collection_totals[collection]
        assert post_count >= 0.005 * total_uses >= abs(estimate - post_count)


def test_finds_dominant_hashtags_in_sample_data(spark, odd_sample_dir):
    assert_dominant_hashtags_are_found(spark, odd_sample_dir)


def test_finds_dominant_hashtags_when_cardinality_exceeds_sketch_capacity(
    spark, make_tables
):
    tags = (
        [f"#rare{n}" for n in range(29_000)]
        + ["#Just", "#just"] * 150
        + ["#under"] * 140
    )
    random.Random(4).shuffle(tags)
    assert_dominant_hashtags_are_found(
        spark, make_tables(posts=map(post, range(len(tags)), tags))
    )


def test_score_quantiles_are_within_rank_error_tolerance(spark, odd_sample_dir):
    exact = dict(as_tuples(run_sql(odd_sample_dir, sql.RANKS_BY_CATEGORY)))
    estimated = collect_sorted_rows(
        influencers.approx_score_quantiles(spark, odd_sample_dir)
    )

    assert {row[0]: row[1] for row in estimated} == {
        name: len(ranks) for name, ranks in exact.items()
    }
    for category, count, *estimates in estimated:
        ranks, tolerance = sorted(exact[category]), 0.005 * count + 1
        for quantile, estimate in zip((0.5, 0.9, 0.99), estimates, strict=True):
            first = bisect_left(ranks, estimate) + 1
            last = bisect_right(ranks, estimate)
            assert first <= last
            assert first - tolerance <= quantile * count <= last + tolerance


def test_semantic_search_returns_exact_ten_nearest_neighbors(spark, odd_sample_dir):
    def load_unit_vectors(query):
        rows = as_tuples(run_sql(odd_sample_dir, query))
        vectors = {row[0]: np.array(row[-1]) for row in rows if any(row[-1] or [])}
        return {key: vector / np.linalg.norm(vector) for key, vector in vectors.items()}

    posts = load_unit_vectors(POST_VECTORS)
    terms = load_unit_vectors(
        "SELECT term, embedding FROM entity_lexicon JOIN word_vectors ON term = word "
        "WHERE model_name = 'ner_diseases'"
    )
    results = collect_sorted_rows(lexicons.semantic_post_search(spark, odd_sample_dir))

    assert [row[:2] for row in results] == list(product(sorted(terms), range(1, 11)))
    assert len({(term, post_id) for term, _, post_id, _ in results}) == len(results)
    cosines = (
        np.array([terms[term] for term in sorted(terms)])
        @ np.array(list(posts.values())).T
    )
    similarities = [row[3] for row in results]
    assert similarities == pytest.approx(-np.sort(-cosines)[:, :10].ravel(), abs=1e-9)
    assert similarities == pytest.approx(
        [terms[row[0]] @ posts[row[2]] for row in results], abs=1e-9
    )
