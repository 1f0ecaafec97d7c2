import random

from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    assert_preserves_conflicting_columns,
    documents,
    records,
    read_sample_texts,
    with_conflicting_columns,
)
from tests.support.comparison import sort_rows, collect_sorted_rows
from wardtalk.llm.line_dedup import remove_repeated_lines
from wardtalk.llm.reports import deduplicated_lines


def reference_line_dedup(rows: list[tuple]) -> list[tuple]:
    occurrences = []
    for row_idx, (doc_id, text) in enumerate(rows):
        trimmed = [line.strip(" \t\x0b\f\r") for line in (text or "").split("\n")]
        non_blank = [i for i, line in enumerate(trimmed) if line and doc_id is not None]
        for line_numbers in zip(non_blank, non_blank[1:], non_blank[2:], strict=False):
            occurrences.append(
                (doc_id, line_numbers, row_idx, tuple(trimmed[i] for i in line_numbers))
            )
    first_seen = {}
    removed_lines = [set() for _ in rows]
    for doc_id, (start, _, last), row_idx, window in sorted(occurrences):
        if first_seen.setdefault(window, (doc_id, start)) < (doc_id, start):
            removed_lines[row_idx].update(range(start, last + 1))

    def remove_lines(text: str, line_numbers: set[int]) -> str:
        return "\n".join(
            line for i, line in enumerate(text.split("\n")) if i not in line_numbers
        )

    return sort_rows(
        (doc_id, len(line_numbers), text and remove_lines(text, line_numbers))
        for (doc_id, text), line_numbers in zip(rows, removed_lines, strict=True)
    )


def test_removes_later_duplicate_windows_and_merges_overlaps(spark):
    rows = [
        (1, "a\nb\nc\nd"),
        (2, "new\n a\r\n\nb\nc\nd\nown\nb\nc\nd"),
        (3, "a\nb\nother\nc\nd"),
    ]
    docs = with_conflicting_columns(documents(spark, rows), "removed_lines", "ranges")

    result = records(remove_repeated_lines(docs).orderBy("doc_id"))

    assert_preserves_conflicting_columns(result)
    assert [row["text"] for row in result] == [rows[0][1], "new\nown", rows[2][1]]
    assert result[1]["removed_lines"] == [
        {"start": 1, "end": 6},
        {"start": 7, "end": 10},
    ]


def test_matches_brute_force_on_edge_cases_ties_skew_and_long_texts(spark, many_tasks):
    rng = random.Random(1)
    random_texts = [
        "\n".join(rng.choices(["a", "b", "c ", "d", "", " "], k=15)) for _ in range(40)
    ]
    footers = [f"page {n}\nhome\nabout\ncontact" for n in range(500)]
    long_text = "\n".join(f"line {n}\nhome\nabout\ncontact" for n in range(40_000))
    rows = [
        *enumerate([*EDGE_CASE_TEXTS, *random_texts, *footers, long_text], start=-9)
    ]
    rows += [(900, "x\ny\nz"), (900, "x\ny\nz"), (900, footers[0])]
    rows += [(None, "p\nq\nr"), (901, "p\nq\nr")]

    result = remove_repeated_lines(documents(spark, rows))

    assert collect_sorted_rows(
        result, "doc_id", "n_removed_lines", "text"
    ) == reference_line_dedup(rows)


def test_empty_input_returns_no_rows(spark):
    assert collect_sorted_rows(remove_repeated_lines(documents(spark, []))) == []


def test_report_matches_brute_force(spark, sample_dir):
    expected = reference_line_dedup(list(read_sample_texts(sample_dir).items()))
    assert collect_sorted_rows(deduplicated_lines(spark, sample_dir)) == expected
