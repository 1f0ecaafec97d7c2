import random
import struct
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    assert_preserves_conflicting_columns,
    documents,
    random_prose,
    records,
    read_sample_texts,
    with_conflicting_columns,
)
from tests.support.comparison import sort_rows, collect_sorted_rows
from tests.support.tables import make_df
from wardtalk.llm.packing import assemble_sequences, pack_pieces, tokenize_into_pieces
from wardtalk.llm.packing_plan import plan_sequences, solve_lp_relaxation
from wardtalk.llm.reports import packed_pieces
from wardtalk.llm.vocabularies import WORD_BPE_FILE, get_tokenizer_path

# Best-fit decreasing needs 11,000 sequences for this histogram; the optimum is 9,000.
GREEDY_ADVERSARIAL_HISTOGRAM = {2060: 6000, 1050: 6000, 1036: 6000, 998: 12000}


def reference_pieces(
    rows, capacity: int, file_name: str = WORD_BPE_FILE
) -> list[tuple]:
    tokenizer = Tokenizer.from_file(get_tokenizer_path(file_name))
    pieces = []
    for doc_id, text in rows:
        token_ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
        for piece_idx, start in enumerate(range(0, len(token_ids), capacity)):
            piece = token_ids[start : start + capacity]
            pieces.append(
                (
                    doc_id,
                    piece_idx,
                    start,
                    len(piece),
                    struct.pack(f"<{len(piece)}I", *piece),
                )
            )
    return sort_rows(pieces)


def count_gapless_sequences(packed: list[dict], capacity: int) -> int:
    sequence_lengths = defaultdict(int)
    for row in sorted(packed, key=lambda row: row["offset"]):
        assert row["offset"] == sequence_lengths[row["sequence_id"]]
        sequence_lengths[row["sequence_id"]] += row["length"]
    assert max(sequence_lengths.values()) <= capacity
    assert sorted(sequence_lengths) == list(range(len(sequence_lengths)))
    return len(sequence_lengths)


def test_lp_relaxation_covers_demand_and_is_near_optimal():
    demand = np.zeros(4097, int)
    demand[list(GREEDY_ADVERSARIAL_HISTOGRAM)] = list(
        GREEDY_ADVERSARIAL_HISTOGRAM.values()
    )

    solution = solve_lp_relaxation(demand)

    for length, count in GREEDY_ADVERSARIAL_HISTOGRAM.items():
        covered = sum(
            amount * dict(pattern).get(length, 0)
            for pattern, amount in solution.items()
        )
        assert covered == pytest.approx(count)
    assert sum(solution.values()) == pytest.approx(9000, rel=0.002)


@pytest.mark.parametrize(
    "histogram, fewest",
    [
        (GREEDY_ADVERSARIAL_HISTOGRAM, 9000),
        ({1: 10**12}, 10**12 // 4096),
        ({2049: 7, 4096: 3}, 10),
        ({length: 10**9 for length in range(8, 4096, 8)}, 255_500_000_000),
        ({}, 0),
    ],
)
def test_plan_matches_histogram_with_near_optimal_sequence_count(histogram, fewest):
    plan = plan_sequences(histogram, 4096)

    planned_counts = Counter()
    for pattern, count in plan.items():
        assert 0 < sum(length * n_pieces for length, n_pieces in pattern) <= 4096
        planned_counts.update(
            {length: count * n_pieces for length, n_pieces in pattern}
        )
    assert planned_counts == histogram
    assert fewest <= sum(plan.values()) <= 1.002 * fewest


@pytest.mark.parametrize("file_name", [WORD_BPE_FILE, "byte_bpe_50k.json"])
def test_pieces_match_reference_on_edge_cases_duplicates_and_long_texts(
    spark, file_name
):
    texts = [*EDGE_CASE_TEXTS, "a \u0301b ΟΔΟΣ ΟΔΟΣ. don 't", random_prose(1, 60_000)]
    rows = [*enumerate(texts), (3, "one"), (None, "no id")]
    docs = with_conflicting_columns(documents(spark, rows), "length", "ids")

    pieces = tokenize_into_pieces(docs, get_tokenizer_path(file_name), capacity=16)

    assert collect_sorted_rows(pieces) == reference_pieces(rows, 16, file_name)


def test_packing_handles_skew_null_lengths_and_conflicting_columns(spark, many_tasks):
    rng = random.Random(1)
    lengths = [7] * 1000 + [rng.randint(1, 100) for _ in range(1000)]
    pieces = make_df(
        spark, "length int", [(length,) for length in [*lengths, None]]
    ).repartition(3)

    packed = records(
        pack_pieces(with_conflicting_columns(pieces, "piece", "offset"), capacity=100)
    )

    assert_preserves_conflicting_columns(packed)
    assigned = [row for row in packed if row["sequence_id"] is not None]
    assert (len(packed), sorted(row["length"] for row in assigned)) == (
        2001,
        sorted(lengths),
    )
    assert count_gapless_sequences(assigned, 100) <= 1.01 * sum(lengths) / 100


@pytest.mark.parametrize("length", [0, 101])
def test_rejects_out_of_range_piece_lengths(spark, length):
    with pytest.raises(ValueError, match="capacity"):
        pack_pieces(make_df(spark, "length int", [(length,)]), capacity=100)


def test_assemble_sequences_concatenates_pieces(spark):
    pieces = [(1, 2, b"AAAAaaaa"), (2, 1, b"BBBB"), (3, 3, b"CCCCccccCCCC")]
    packed = pack_pieces(
        make_df(spark, "doc_id int, length int, ids binary", pieces), capacity=3
    )

    sequences = collect_sorted_rows(
        assemble_sequences(packed), "ids", "doc_ids", "offsets"
    )

    assert sequences == [(b"AAAAaaaaBBBB", [1, 2], [0, 2]), (b"CCCCccccCCCC", [3], [0])]


def test_empty_input_returns_no_rows(spark):
    pieces = tokenize_into_pieces(documents(spark, []))
    assert collect_sorted_rows(assemble_sequences(pack_pieces(pieces))) == []


def test_report_packs_all_pieces_within_one_sequence_of_lower_bound(spark, sample_dir):
    packed = records(packed_pieces(spark, sample_dir))

    pieces = reference_pieces(read_sample_texts(sample_dir).items(), 4096)
    expected = [(*metadata, zlib.crc32(token_ids)) for *metadata, token_ids in pieces]
    assert sorted(tuple(row.values())[:5] for row in packed) == expected
    assert (
        count_gapless_sequences(packed, 4096)
        < sum(row["length"] for row in packed) / 4096 + 2
    )
