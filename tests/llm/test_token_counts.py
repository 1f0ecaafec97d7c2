import random
from pathlib import Path

import pytest
from pyspark.sql.functions import col, when

from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    assert_preserves_conflicting_columns,
    documents,
    random_prose,
    records,
    random_lookahead_text,
    whole_text_encoding,
    with_conflicting_columns,
)
from tests.support.comparison import sort_rows, collect_sorted_rows
from tests.support.tables import make_df
from wardtalk.llm.count_tree import CountTree
from wardtalk.llm.pretokens import encoder_for
from wardtalk.llm.token_counts import apply_edits, attach_edits, build_count_trees
from wardtalk.llm.vocabularies import BYTE_BPE_FILE, get_tokenizer_path
from wardtalk.sources.storage import materialize

EDIT_LOG_SCHEMA = (
    "doc_id bigint, edit_no int, start bigint, length bigint, replacement string"
)


@pytest.fixture(scope="module")
def encoder():
    return encoder_for(Path(get_tokenizer_path(BYTE_BPE_FILE)).read_bytes())


def count(text: str | None) -> int:
    return len(whole_text_encoding().encode_ordinary(text or ""))


@pytest.mark.parametrize("seed", range(10))
def test_incremental_count_matches_full_tokenization_after_each_edit(encoder, seed):
    rng = random.Random(seed)
    text = random_lookahead_text(rng, 40 * seed)
    tree = CountTree.build(encoder, text)
    for _ in range(400):
        start = rng.randint(0, len(text))
        end = min(start + rng.choice([0, 0, 1, 1, 2, 5, 600]), len(text))
        replacement = random_lookahead_text(rng, rng.choice([0, 0, 1, 1, 1, 3, 300]))
        text = text[:start] + replacement + text[end:]

        tree.replace(start, end, replacement)

        assert (tree.text, tree.chars[1], tree.n_tokens) == (
            text,
            len(text),
            count(text),
        )


def test_tree_rejects_mismatched_text(encoder):
    tree = CountTree.build(encoder, "one text")
    with pytest.raises(ValueError, match="another text"):
        CountTree(encoder, "some other text", tree.chars, tree.tokens)


def test_counts_tokens_for_edge_cases_and_duplicate_rows(spark):
    rows = [*enumerate(EDGE_CASE_TEXTS), (3, "one"), (None, "no id")]
    token_counts = collect_sorted_rows(
        build_count_trees(documents(spark, rows)), "doc_id", "n_tokens"
    )
    assert token_counts == sort_rows((doc_id, count(text)) for doc_id, text in rows)


def test_applies_edge_case_tied_and_duplicate_edits_to_materialized_trees(spark):
    long_text = random_prose(1, 200_000)
    texts = [long_text, "we'r here", None, None, "clip", "no tree", "untouched"]
    trees = build_count_trees(
        with_conflicting_columns(documents(spark, enumerate(texts)), "edits")
    )
    tree_or_null = when(col("doc_id") != 5, col("count_tree"))
    materialized = materialize(trees.withColumn("count_tree", tree_or_null))
    edits = [
        (0, 1, 700_000, 3, " new "),
        (1, 2, 0, 1, "W"),
        *[(1, 1, 4, None, "e")] * 2,
    ]
    edits += [
        (2, 1, 5, 0, "b"),
        (2, 1, 5, 0, "a"),
        (3, 1, None, 1, "x"),
        (None, 1, 0, 1, "x"),
    ]
    edits += [(4, 1, -2, 3, None), (4, 2, 2, 99, "ne"), (5, 1, 0, 2, "a")]

    edited = records(
        apply_edits(attach_edits(materialized, make_df(spark, EDIT_LOG_SCHEMA, edits)))
    )

    assert_preserves_conflicting_columns(edited)
    edited.sort(key=lambda row: row["doc_id"])
    expected = [
        f"{long_text[:700_000]} new {long_text[700_003:]}",
        "We're here",
        "ab",
        None,
    ]
    expected += ["line", "a tree", "untouched"]
    assert [(row["text"], row["n_tokens"]) for row in edited] == [
        (t, count(t)) for t in expected
    ]
    assert (
        0 < edited[0]["n_reencoded_chars"] < 400
        and edited[-1]["n_reencoded_chars"] == 0
    )


def test_empty_input_returns_no_rows(spark):
    trees = build_count_trees(documents(spark, []))
    assert (
        collect_sorted_rows(
            apply_edits(attach_edits(trees, make_df(spark, EDIT_LOG_SCHEMA, [])))
        )
        == []
    )
