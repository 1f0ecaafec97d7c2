import random
from hashlib import sha256

import pytest

from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    documents,
    random_prose,
    read_sample_texts,
    random_lookahead_text,
    whole_text_encoding,
    with_conflicting_columns,
)
from tests.support.comparison import sort_rows, collect_sorted_rows
from tests.support.tables import make_df
from wardtalk.llm.byte_bpe import (
    Chunk,
    decode_documents,
    encode_documents,
    merge_chunk_pretokens,
)
from wardtalk.llm.pretokens import PRETOKEN_PATTERN
from wardtalk.llm.reports import byte_bpe_round_trip


def reference_encode(rows: list[tuple]) -> list[tuple]:
    encode = whole_text_encoding().encode_ordinary
    return sort_rows(
        (doc_id, encode(text or ""), (text or "").encode()) for doc_id, text in rows
    )


@pytest.mark.parametrize("size, overlap", [(1, 0), (2, 1), (3, 5), (7, 2), (16, 8)])
def test_merged_chunk_pretokens_match_whole_text_pretokens(size, overlap):
    rng = random.Random(size)
    for _ in range(300):
        text = random_lookahead_text(rng, rng.randint(1, 40))
        starts = range(0, len(text), size)
        chunks = [
            Chunk(start, PRETOKEN_PATTERN.findall(text[start : start + size + overlap]))
            for start in starts
        ]
        assert [
            pretoken for piece in merge_chunk_pretokens(chunks) for pretoken in piece
        ] == PRETOKEN_PATTERN.findall(text)


def test_chunked_encoding_matches_reference_for_edge_case_and_duplicate_rows(spark):
    rng = random.Random(1)
    texts = [
        *EDGE_CASE_TEXTS,
        "x" * 70 + " " * 70 + "y",
        *[random_lookahead_text(rng, 50) for _ in range(20)],
    ]
    rows = [
        *enumerate(texts),
        (6, texts[6]),
        (6, texts[5]),
        (None, texts[6]),
        (None, "one"),
    ]
    docs = with_conflicting_columns(documents(spark, rows), "token_ids")

    encoded_df = encode_documents(docs, chunk_chars=16, overlap_chars=6)

    assert collect_sorted_rows(decode_documents(encoded_df)) == reference_encode(rows)


def test_very_long_texts_and_pretokens(spark):
    rows = [(1, random_prose(1, 200_000)), (2, "é" * 100_000)]
    encoded_df = encode_documents(documents(spark, rows))
    assert collect_sorted_rows(decode_documents(encoded_df)) == reference_encode(rows)


def test_decode_returns_raw_bytes_and_null_for_unknown_ids(spark):
    partial_utf8_token = whole_text_encoding().encode_single_token(b"\xc3")
    token_ids = [[partial_utf8_token], [], None, [None], [-1], [10**6]]
    encoded_df = make_df(spark, "row int, token_ids array<int>", enumerate(token_ids))

    decoded = collect_sorted_rows(decode_documents(encoded_df), "row", "decoded")

    assert decoded == list(enumerate([b"\xc3", b"", None, None, None, None]))


def test_empty_input(spark):
    assert (
        collect_sorted_rows(decode_documents(encode_documents(documents(spark, []))))
        == []
    )


def test_round_trip_report_matches_reference_encoding(spark, sample_dir):
    def digest(content: bytes) -> str:
        return sha256(content).hexdigest()

    expected = [
        (
            doc_id,
            len(token_ids),
            digest(",".join(map(str, token_ids)).encode()),
            digest(raw_bytes),
        )
        for doc_id, token_ids, raw_bytes in reference_encode(
            list(read_sample_texts(sample_dir).items())
        )
    ]
    assert collect_sorted_rows(byte_bpe_round_trip(spark, sample_dir)) == expected
