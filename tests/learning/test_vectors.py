from datetime import timedelta

import numpy as np
import pytest

from tests.support.comparison import as_tuples, collect_sorted_rows, run_sql
from tests.support.tables import MONDAY, post
from wardtalk.learning.themes import (
    assign_stored_themes,
    assign_themes,
    learned_post_themes,
)
from wardtalk.learning.word_vectors import DIMENSIONS, learned_word_vectors
from wardtalk.plans.archive.annotation import post_vectors
from wardtalk.plans.archive.sql import POST_VECTORS
from wardtalk.plans.reports.lexicons import semantic_post_search
from wardtalk.plans.reports.sql import WORD_COUNTS
from wardtalk.sources.tables import read_table


def test_nearest_neighbours_of_drug_vectors_are_mostly_drugs(
    spark, odd_sample_dir, output_dir
):
    rows = collect_sorted_rows(learned_word_vectors(spark, odd_sample_dir, output_dir))

    word_counts = as_tuples(run_sql(odd_sample_dir, WORD_COUNTS))
    assert [row[:2] for row in rows] == sorted(
        row for row in word_counts if row[1] >= 5
    )
    is_drug, vectors = (np.array([row[column] for row in rows]) for column in (2, 3))
    assert (
        vectors.shape[1] == DIMENSIONS
        and np.isfinite(vectors).all()
        and vectors.any(1).all()
    )
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    nearest_indices = (vectors @ vectors.T - 3 * np.eye(len(rows))).argmax(axis=1)
    assert is_drug[nearest_indices][is_drug].mean() >= 0.6
    assert read_table(spark, output_dir, "word_vectors").count() == len(rows)


def test_learns_vector_for_single_word_vocabulary(spark, make_tables):
    data_dir = make_tables(posts=[post(1, "zorvex " * 5 + "rare")])
    [(*word_stats, vector)] = collect_sorted_rows(learned_word_vectors(spark, data_dir))
    assert word_stats == ["zorvex", 5, True]
    assert len(vector) == DIMENSIONS and any(vector)


def test_theme_clusters_are_compact_and_saved_centroids_are_reusable(
    spark, odd_sample_dir, output_dir
):
    assignments = collect_sorted_rows(
        learned_post_themes(spark, odd_sample_dir, output_dir)
    )
    post_ids, themes, distances = zip(*assignments, strict=True)

    vectors_by_id = {
        row[0]: row[-1]
        for row in as_tuples(run_sql(odd_sample_dir, POST_VECTORS))
        if row[-1]
    }
    assert list(post_ids) == sorted(vectors_by_id)
    vectors, themes = np.array(
        [vectors_by_id[post_id] for post_id in post_ids]
    ), np.array(themes)
    centroids = np.array([vectors[themes == theme].mean(axis=0) for theme in range(12)])
    squared_distances = ((vectors[:, None] - centroids) ** 2).sum(axis=2)
    assert distances == pytest.approx(
        squared_distances[np.arange(len(themes)), themes], abs=1e-9
    )
    assert (squared_distances.argmin(axis=1) == themes).mean() >= 0.95
    assert sum(distances) <= 0.6 * ((vectors - vectors.mean(axis=0)) ** 2).sum()

    assigned_df = assign_stored_themes(
        spark, odd_sample_dir, f"{output_dir}/theme_centres"
    )
    assert [row[1] for row in collect_sorted_rows(assigned_df)] == list(
        squared_distances.argmin(axis=1)
    )


def test_fewer_distinct_posts_than_themes(spark, make_tables):
    posts = [post(1, "up"), post(2, "UP up"), post(3, "unknown")]
    data_dir = make_tables(posts=posts, word_vectors=[("up", [1.0] * DIMENSIONS)])
    assert collect_sorted_rows(learned_post_themes(spark, data_dir)) == [
        (1, 0, 0.0),
        (2, 0, 0.0),
    ]


@pytest.mark.parametrize("width", [8, 200])
def test_uses_all_vector_dimensions(spark, make_tables, width):
    def make_vector(last_value):
        return [1.0, *[0.0] * (width - 2), last_value]

    data_dir = make_tables(
        posts=[post(1, "rash"), post(2, "asthma cough")],
        word_vectors=[
            ("asthma", make_vector(1.0)),
            ("cough", make_vector(3.0)),
            ("rash", make_vector(-1.0)),
        ],
    )

    mean_vectors = collect_sorted_rows(
        post_vectors(spark, data_dir), "post_id", "embedding"
    )
    assert mean_vectors == [(1, make_vector(-1.0)), (2, make_vector(2.0))]
    assert collect_sorted_rows(
        semantic_post_search(spark, data_dir), "place", "post_id"
    ) == [(1, 2), (2, 1)]
    assert collect_sorted_rows(learned_post_themes(spark, data_dir), "theme") == [
        (0,),
        (1,),
    ]


def test_rejects_mismatched_vector_dimensions(spark, make_tables):
    with pytest.raises(ValueError, match="1 to 2 values"):
        post_vectors(spark, make_tables(word_vectors=[("a", [1.0]), ("b", [1.0, 2.0])]))


def test_assigns_recent_posts_to_nearest_theme_without_updating_centroids(
    spark, make_tables, output_dir
):
    word_values = {"a": 0.0, "b": 2.0, "c": 100.0, "d": 4.0, "e": 90.0}
    vectors = [(word, [value, 1.0]) for word, value in word_values.items()]
    recent_posts = [
        post(4, "d", MONDAY + timedelta(days=1)),
        post(5, "e", MONDAY + timedelta(days=7)),
    ]
    data_dir = make_tables(
        posts=[*map(post, (1, 2, 3), "abc"), *recent_posts], word_vectors=vectors
    )

    assignments = collect_sorted_rows(
        assign_themes(spark, data_dir, output_dir, themes=2)
    )

    saved_centroids = collect_sorted_rows(
        spark.read.parquet(f"{output_dir}/theme_centres"), "theme", "centre"
    )
    theme_by_centroid = {centroid[0]: theme for theme, centroid in saved_centroids}
    assert assignments == [
        (1, False, theme_by_centroid[1], 1.0),
        (2, False, theme_by_centroid[1], 1.0),
        (3, False, theme_by_centroid[100], 0.0),
        (4, True, theme_by_centroid[1], 9.0),
        (5, True, theme_by_centroid[100], 100.0),
    ]
    recent_only_df = assign_themes(
        spark, make_tables(posts=recent_posts, word_vectors=vectors)
    )
    assert collect_sorted_rows(recent_only_df) == [
        (4, True, None, None),
        (5, True, None, None),
    ]
