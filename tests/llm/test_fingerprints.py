import random
import re
import struct
from collections import Counter

import pytest
from xxhash import xxh64_intdigest

from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    assert_preserves_conflicting_columns,
    documents,
    physical_plan,
    random_prose,
    random_words,
    records,
    with_conflicting_columns,
)
from tests.support.comparison import sort_rows, collect_sorted_rows
from tests.support.tables import evaluate, make_df
from wardtalk.llm import fingerprints as fingerprints_module
from wardtalk.llm.corpus import read_documents
from wardtalk.llm.fingerprints import (
    as_hex,
    find_similar_fingerprints,
    with_fingerprint,
)
from wardtalk.llm.tasks import store_step

SPARK_HASH_SEED = 42


def to_signed_int64(bits: int) -> int:
    return struct.unpack("q", struct.pack("Q", bits))[0]


def distance(left: int, right: int) -> int:
    return ((left ^ right) % 2**64).bit_count()


def reference_simhash(text: str, max_weight: int) -> int:
    words = re.findall(r"(?a)\S+", text)
    hashes = [xxh64_intdigest(word.encode(), SPARK_HASH_SEED) for word in words]
    weights = {
        term: min(n, max_weight)
        for term, n in Counter(hashes or [SPARK_HASH_SEED]).items()
    }
    bit_sums = [
        sum(w if term >> bit & 1 else -w for term, w in weights.items())
        for bit in range(64)
    ]
    return to_signed_int64(
        sum(1 << bit for bit, bit_sum in enumerate(bit_sums) if bit_sum > 0)
    )


@pytest.mark.parametrize("max_weight", [3, 1000])
def test_weighted_simhash_matches_reference_for_edge_cases_ties_and_duplicates(
    spark, max_weight
):
    texts = [*EDGE_CASE_TEXTS, "a tie", "loud " * 600 + random_prose(1, 9)]
    texts += [random_prose(num_words, num_words) for num_words in (127, 128, 999)]
    rows = [*enumerate(texts), (3, "one"), (None, "no id")]

    result_df = with_fingerprint(
        documents(spark, rows), term_words=1, max_weight=max_weight
    )

    expected = [
        (doc_id, reference_simhash(text or "", max_weight)) for doc_id, text in rows
    ]
    assert collect_sorted_rows(result_df, "doc_id", "fingerprint") == sort_rows(
        expected
    )


def test_hamming_distance_grows_with_changes_to_long_text(spark):
    words = random_words(1, 100_000)
    versions = [
        words,
        words,
        [*words[:-1], "end"],
        words[:50_000] + random_words(2, 50_000),
    ]
    texts = [
        *map(" ".join, [*versions, words[::-1]]),
        "too few words",
        "too few others",
    ]
    docs = with_conflicting_columns(documents(spark, enumerate(texts)), "fingerprint")

    rows = records(with_fingerprint(docs).drop("text"))

    assert_preserves_conflicting_columns(rows)
    fingerprints = [
        row["fingerprint"] for row in sorted(rows, key=lambda row: row["doc_id"])
    ]
    duplicate_dist, one_word_dist, half_dist, reversed_dist = (
        distance(fingerprints[0], fp) for fp in fingerprints[1:5]
    )
    assert duplicate_dist == 0 and one_word_dist <= 1 and 10 < half_dist < reversed_dist
    assert distance(*fingerprints[5:]) > 16


@pytest.mark.parametrize("radius, blocks", [(3, 6), (5, 6)])
def test_hamming_radius_search_matches_brute_force(spark, radius, blocks):
    rng = random.Random(radius)
    fingerprints = [
        to_signed_int64(
            base_hash
            ^ sum(1 << bit for bit in rng.sample(range(64), rng.randint(0, 5)))
        )
        for base_hash in (0, 2**64 - 1, rng.getrandbits(64))
        for _ in range(150)
    ]
    df = with_conflicting_columns(
        make_df(spark, "fingerprint bigint", zip([*fingerprints, None]))
    )

    actual = dict(
        collect_sorted_rows(find_similar_fingerprints(df, radius, blocks, pack_size=16))
    )

    distinct = sorted(set(fingerprints))
    neighbours = {
        fp: [other for other in distinct if 0 < distance(fp, other) <= radius]
        for fp in distinct
    }
    assert actual == {fp: matches for fp, matches in neighbours.items() if matches}


def test_empty_input(spark):
    assert (
        collect_sorted_rows(
            find_similar_fingerprints(with_fingerprint(documents(spark, [])))
        )
        == []
    )


def test_as_hex_returns_zero_padded_unsigned_value(spark):
    assert evaluate(spark, as_hex, [10, -1], "bigint") == ["000000000000000a", "f" * 16]


def test_fingerprint_plan_has_no_shuffle_or_python_udf(spark, sample_dir):
    plan = physical_plan(with_fingerprint(read_documents(spark, sample_dir)))
    assert not re.search("Exchange|Python", plan)


def test_block_tables_are_not_broadcast(spark, tmp_path, monkeypatch, capsys):
    def explain_and_store(df):
        df.explain()
        return store_step(df)

    monkeypatch.setattr(fingerprints_module, "store_step", explain_and_store)
    path = str(tmp_path / "fingerprints")
    make_df(spark, "fingerprint long", [(0,), (1,), (-1,)]).write.parquet(path)

    neighbours_df = find_similar_fingerprints(spark.read.parquet(path))

    assert collect_sorted_rows(neighbours_df) == [(0, [1]), (1, [0])]
    neighbours_df.explain()
    plans = capsys.readouterr().out
    assert "SortMergeJoin" in plans and "Broadcast" not in plans
