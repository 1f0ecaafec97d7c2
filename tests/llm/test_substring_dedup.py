import random
import re

from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    assert_preserves_conflicting_columns,
    documents,
    random_prose,
    records,
    with_conflicting_columns,
)
from tests.support.comparison import assert_matches_sql, sort_rows, collect_sorted_rows
from wardtalk.llm import sql
from wardtalk.llm.reports import repeated_passages
from wardtalk.llm.substring_dedup import remove_repeated_passages


def find_duplicate_positions(rows: list[tuple], ngram_size: int) -> list[set[int]]:
    """Return each row's word positions covered by an n-gram also found under a smaller doc_id."""
    tokenized = [(doc_id, re.findall(r"(?a)\S+", text or "")) for doc_id, text in rows]
    ngrams = [
        (row_idx, doc_id, start, tuple(words[start : start + ngram_size]))
        for row_idx, (doc_id, words) in enumerate(tokenized)
        for start in range(len(words) - ngram_size + 1)
        if doc_id is not None
    ]
    first_doc_ids = {}
    positions = [set() for _ in rows]
    for row_idx, doc_id, start, ngram in sorted(ngrams, key=lambda entry: entry[1]):
        if first_doc_ids.setdefault(ngram, doc_id) < doc_id:
            positions[row_idx].update(range(start, start + ngram_size))
    return positions


def remove_words(text: str | None, positions: set[int]) -> str | None:
    word_indices = iter(range(len(text or "")))
    return text and re.sub(
        r"(?a)\S+\s*", lambda m: m[0] * (next(word_indices) not in positions), text
    )


def test_all_passes_match_brute_force_on_edge_cases_ties_and_repetitive_texts(
    spark, many_tasks
):
    rng = random.Random(1)
    texts = [" " + "".join(rng.choices(["a ", "b\n", "c  "], k=40)) for _ in range(40)]
    rows = [
        *enumerate([*EDGE_CASE_TEXTS, *texts, texts[0], "z " * 30, "z " * 12], start=-5)
    ]
    rows += [
        (100, random_prose(1, 9)),
        (100, random_prose(1, 9)),
        (100, random_prose(1, 12)),
        (100, texts[3]),
    ]
    rows += [
        (None, texts[1]),
        (None, random_prose(2, 9)),
        (101, random_prose(2, 9)),
        (102, random_prose(1, 11)),
    ]

    result = remove_repeated_passages(
        documents(spark, rows), min_words=7, first_words=2, passes=3
    )

    positions_by_size = {
        size: find_duplicate_positions(rows, size) for size in (7, 14, 28)
    }
    expected = [
        (
            doc_id,
            remove_words(text, positions_by_size[7][row_idx]),
            len(positions_by_size[7][row_idx]),
            max(
                (
                    size
                    for size, positions in positions_by_size.items()
                    if positions[row_idx]
                ),
                default=0,
            ),
        )
        for row_idx, (doc_id, text) in enumerate(rows)
    ]
    assert collect_sorted_rows(
        result, "doc_id", "text", "n_removed", "longest_repeat"
    ) == sort_rows(expected)


def test_removes_50_word_duplicate_from_long_text_and_keeps_49_word_duplicate(spark):
    filler = random_prose(3, 300_000)
    rows = [
        (1, random_prose(1, 50)),
        (2, f"{filler} {random_prose(1, 50)} end"),
        (3, f"{random_prose(1, 49)} end"),
    ]
    docs = with_conflicting_columns(
        documents(spark, rows), "removed_words", "n_removed"
    )

    result = records(remove_repeated_passages(docs).orderBy("doc_id"))

    assert_preserves_conflicting_columns(result)
    assert [row["text"] for row in result] == [rows[0][1], f"{filler} end", rows[2][1]]
    removed_span = {"start": 300_000, "end": 300_050}
    assert [row["removed_words"] for row in result] == [[], [removed_span], []]


def test_empty_input_returns_no_rows(spark):
    assert collect_sorted_rows(remove_repeated_passages(documents(spark, []))) == []


def test_report_matches_sql(spark, sample_dir):
    report = repeated_passages(spark, sample_dir).drop("longest_repeat")
    assert_matches_sql(report, sample_dir, sql.WORDS_WITHOUT_EARLIER_PASSAGES)
