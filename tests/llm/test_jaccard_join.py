import random
import re
from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    assert_preserves_conflicting_columns,
    documents,
    random_prose,
    random_words,
    records,
    with_conflicting_columns,
)
from tests.support import brute_force
from tests.support.comparison import assert_matches_sql, sort_rows, collect_sorted_rows
from wardtalk.llm import sql
from wardtalk.llm.jaccard_join import (
    JaccardJoin,
    drop_near_duplicates,
    find_similar_pairs,
    assign_similarity_classes,
)
from wardtalk.llm.minhash import Banding, band_hashes, choose_banding, shingle_sets
from wardtalk.llm.reports import near_copy_classes

SMALL_BLOCK_JOIN = JaccardJoin(block_shingles=2_000)


def shingles(text: str | None) -> set[tuple]:
    words = re.findall(r"(?a)\S+", text or "")
    return {tuple(words[start : start + 5]) for start in range(max(len(words) - 4, 1))}


def reference_similar_pairs(texts: list[str | None]) -> list[tuple]:
    pairs = combinations(enumerate(map(shingles, texts)), 2)
    scored_pairs = [
        (a, b, len(left & right) / len(left | right)) for (a, left), (b, right) in pairs
    ]
    return [pair for pair in scored_pairs if pair[2] >= 0.8]


def make_near_duplicates(seed: int, count: int, as_chain: bool = False) -> list[str]:
    rng = random.Random(seed)
    words = random_words(seed, 120)
    texts = []
    for _ in range(count):
        mutated_words = words if as_chain else words.copy()
        for index in rng.sample(range(120), rng.randint(1, 2)):
            mutated_words[index] = str(rng.random())
        texts.append(" ".join(mutated_words))
    return texts


def test_chooses_most_selective_banding_that_meets_target_recall():
    assert choose_banding(0.8, 0.9999, 128) == Banding(bands=24, rows=5)
    assert Banding(23, 5).recall(0.8) < 0.9999 and Banding(21, 6).recall(0.8) < 0.9999
    with pytest.raises(ValueError, match="88 hashes"):
        choose_banding(0.1, 0.9999, 16)


def test_band_collision_rate_matches_theoretical_probability():
    texts_at_threshold = [
        random_prose(seed, num_words) for seed in range(3000) for num_words in (44, 54)
    ]
    bands = band_hashes(shingle_sets(pa.array(texts_at_threshold), 5), Banding(24, 5))

    collisions = bands[0::2] == bands[1::2]

    assert collisions.mean() == pytest.approx(0.8**5, abs=0.01)
    assert collisions[:, :6].any(axis=1).mean() == pytest.approx(
        Banding(6, 5).recall(0.8), abs=0.02
    )
    assert np.count_nonzero(~collisions.any(axis=1)) <= 2


def test_classes_and_link_counts_for_skewed_chained_edge_case_and_duplicate_rows(
    spark, many_tasks
):
    cluster = make_near_duplicates(1, 60)
    texts = [
        *EDGE_CASE_TEXTS,
        *cluster,
        *[cluster[0]] * 50,
        *make_near_duplicates(2, 25, as_chain=True),
    ]
    rows = [
        *enumerate(texts),
        (9, texts[9]),
        (9, random_prose(7)),
        (None, cluster[2]),
        (None, random_prose(8)),
    ]
    docs = with_conflicting_columns(documents(spark, rows), "class_id")

    actual = records(assign_similarity_classes(docs, SMALL_BLOCK_JOIN))

    edges = [pair[:2] for pair in reference_similar_pairs([text for _, text in rows])]
    class_ids = {index: doc_id for index, (doc_id, _) in enumerate(rows)}
    for members in brute_force.connected_components(edges).values():
        min_doc_id = min(
            rows[index][0] for index in members if rows[index][0] is not None
        )
        class_ids.update(dict.fromkeys(members, min_doc_id))
    degrees = Counter(index for edge in edges for index in edge)
    assert_preserves_conflicting_columns(actual)
    assert sort_rows(
        (row["doc_id"], row["class_id"], row["n_links"]) for row in actual
    ) == sort_rows(
        (doc_id, class_ids[index], degrees[index])
        for index, (doc_id, _) in enumerate(rows)
    )


def test_includes_pairs_at_threshold_and_excludes_pairs_below(spark):
    texts = [
        random_prose(1, 44),
        random_prose(1, 54),
        random_prose(2, 43),
        random_prose(2, 54),
        *make_near_duplicates(3, 30),
    ]
    docs = documents(spark, [*enumerate(texts), (99, texts[0])])

    pairs = collect_sorted_rows(find_similar_pairs(docs, SMALL_BLOCK_JOIN))

    assert pairs == reference_similar_pairs(texts)
    assert pairs[0] == (0, 1, 0.8) and pairs[1][0] >= 4


def test_deduplication_keeps_one_row_per_class_including_long_texts(spark):
    prefix = random_prose(1, 100_000)
    suffix = random_prose(2, 100_000)
    rows = [
        (5, f"{prefix} {suffix}"),
        (4, f"{prefix} new {suffix}"),
        (6, f"{prefix} {random_prose(3, 100_000)}"),
    ]
    rows += [
        (7, "twice"),
        (7, "twice"),
        (None, "twice"),
        (None, "no id"),
        (8, None),
        (9, ""),
    ]
    docs = with_conflicting_columns(documents(spark, rows))

    deduplicated_df = drop_near_duplicates(docs)

    assert deduplicated_df.columns == docs.columns
    assert collect_sorted_rows(deduplicated_df, "doc_id") == [
        (None,),
        (4,),
        (6,),
        (7,),
        (8,),
    ]


def test_empty_input(spark):
    assert collect_sorted_rows(assign_similarity_classes(documents(spark, []))) == []


def test_report_link_counts_match_reference_sql(spark, sample_dir):
    report_df = near_copy_classes(spark, sample_dir).drop("class_id")
    assert_matches_sql(report_df, sample_dir, sql.NEAR_COPY_LINK_COUNTS)
