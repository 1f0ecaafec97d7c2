"""Byte-level BPE encoding over overlapping chunks, and decoding.

Each text is split into overlapping chunks that are pre-tokenised independently. A chunk may start
in the middle of a pre-token, so its first boundaries can be wrong, but once it shares a boundary
with the previous chunk, the rest are correct. Chunks are merged at a shared boundary and their
pre-tokens encoded, which produces exactly the same ids as a single pass over the whole text.
"""

from collections.abc import Iterator, Sequence
from functools import lru_cache, partial
from itertools import accumulate, pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, length

from wardtalk.functions.text import null_to_empty
from wardtalk.llm.corpus import text_digest
from wardtalk.llm.pretokens import LOOKAHEAD, PRETOKEN_PATTERN, encoder_for, parse_ranks
from wardtalk.llm.tasks import to_list_array, map_batches, map_column, map_groups
from wardtalk.llm.vocabularies import BYTE_BPE_FILE, broadcast_file, get_tokenizer_path

CHUNK_CHARS = 32_768
OVERLAP_CHARS = 128

_ENCODED_SCHEMA = "doc_id bigint, token_ids array<int>"
_CHUNKS_SCHEMA = "doc_id bigint, digest binary, start bigint, chunk string"


class Chunk(NamedTuple):
    """The pre-tokens of the chunk at offset ``start``, computed without the preceding text."""

    start: int
    pretokens: list[str]


def encode_documents(
    docs: DataFrame,
    ranks_path: str | None = None,
    chunk_chars: int = CHUNK_CHARS,
    overlap_chars: int = OVERLAP_CHARS,
) -> DataFrame:
    """Return ``doc_id`` and ``token_ids`` for each row, using the ranks in a ``.tiktoken`` file.

    The chunks of a long text are distributed across the cluster, then regrouped and merged. Texts
    that fit in a single chunk are encoded without a shuffle. There are no special tokens.

    Null and empty texts produce an empty array. Each input row produces one output row, even if its
    id is null or duplicated, and empty input produces empty output. Other columns are dropped.
    """
    if chunk_chars < 1 or overlap_chars < 0:
        raise ValueError(
            "chunk_chars must be positive, and overlap_chars not negative."
        )
    spark = docs.sparkSession
    ranks = broadcast_file(spark, ranks_path or get_tokenizer_path(BYTE_BPE_FILE))
    texts = docs.select(col("doc_id").cast("long"), null_to_empty("text").alias("text"))
    is_single_chunk = length("text") <= chunk_chars

    token_ids = map_column(
        spark, col("text"), partial(_encode_chunks, ranks), "array<int>"
    )
    encoded_short = texts.filter(is_single_chunk).select(
        "doc_id", token_ids.alias("token_ids")
    )

    long_texts = texts.filter(~is_single_chunk).withColumn(
        "digest", text_digest("text")
    )
    chunks = (
        map_batches(
            long_texts,
            partial(_split_into_chunks, chunk_chars, overlap_chars),
            _CHUNKS_SCHEMA,
        )
        .groupBy("doc_id", "digest", "start", "chunk")
        .agg(count("*").alias("copies"))
        .withColumn(
            "lengths", map_column(spark, col("chunk"), _pretoken_lengths, "array<int>")
        )
    )
    encoded_long = map_groups(
        chunks, ["doc_id", "digest"], partial(_encode_text, ranks), _ENCODED_SCHEMA
    )
    return encoded_short.unionByName(encoded_long)


def decode_documents(encoded: DataFrame, ranks_path: str | None = None) -> DataFrame:
    """Add a ``decoded`` column with the concatenated raw bytes of ``token_ids``.

    The bytes may not be valid UTF-8, as a sequence of ids can end mid-character. An empty array
    decodes to empty bytes. A null array, a null id or an out-of-vocabulary id produces null. Rows
    are decoded independently. Other columns are preserved; an existing ``decoded`` is overwritten.
    """
    spark = encoded.sparkSession
    decode = partial(
        _decode, broadcast_file(spark, ranks_path or get_tokenizer_path(BYTE_BPE_FILE))
    )
    return encoded.withColumn(
        "decoded", map_column(spark, col("token_ids"), decode, "binary")
    )


def merge_chunk_pretokens(chunks: Sequence[Chunk]) -> Iterator[list[str]]:
    """Merge a text's ordered chunks and yield the pre-tokens of the whole text in batches.

    If a pre-token extends past the overlap, the text is rescanned until it realigns with a boundary
    in a later chunk, so the result doesn't depend on the chunk or overlap size.
    """
    segments = [
        "".join(chunk.pretokens)[: next_chunk.start - chunk.start]
        for chunk, next_chunk in pairwise(chunks)
    ]
    text = "".join([*segments, *chunks[-1].pretokens])
    cursor = 0
    for chunk in chunks:
        boundaries = list(accumulate(map(len, chunk.pretokens), initial=chunk.start))
        safe_end = boundaries[-1] - (LOOKAHEAD if boundaries[-1] < len(text) else 0)
        index_by_offset = {
            offset: i for i, offset in enumerate(boundaries) if offset <= safe_end
        }
        last_boundary = max(index_by_offset, default=0)
        while cursor < last_boundary and cursor not in index_by_offset:
            match = PRETOKEN_PATTERN.match(text, cursor)
            yield [match.group()]
            cursor = match.end()
        if cursor < last_boundary:
            yield chunk.pretokens[
                index_by_offset[cursor] : index_by_offset[last_boundary]
            ]
            cursor = last_boundary


def _split_into_chunks(
    chunk_chars: int, overlap_chars: int, texts: pa.RecordBatch
) -> Iterator[pa.RecordBatch]:
    for row_index, text in enumerate(texts["text"].to_pylist()):
        starts = range(0, len(text), chunk_chars)
        chunks = [text[start : start + chunk_chars + overlap_chars] for start in starts]
        keys = texts.select(["doc_id", "digest"]).take([row_index] * len(starts))
        yield keys.append_column("start", pa.array(starts)).append_column(
            "chunk", pa.array(chunks)
        )


def _pretoken_lengths(chunks: pa.Array) -> pa.Array:
    lengths = [
        list(map(len, PRETOKEN_PATTERN.findall(chunk))) for chunk in chunks.to_pylist()
    ]
    return pa.array(lengths, pa.list_(pa.int32()))


def _encode_chunks(ranks: Broadcast, chunks: pa.Array) -> pa.Array:
    encoder = encoder_for(ranks.value)
    return _to_id_list_array(
        [
            encoder.encode(PRETOKEN_PATTERN.findall(chunk))
            for chunk in chunks.to_pylist()
        ]
    )


def _encode_text(ranks: Broadcast, rows: pa.Table) -> pa.Table:
    chunks = []
    for row in rows.sort_by("start").to_pylist():
        spans = pairwise(accumulate(row["lengths"], initial=0))
        chunks.append(
            Chunk(row["start"], [row["chunk"][start:end] for start, end in spans])
        )
    ids = np.concatenate(
        [
            encoder_for(ranks.value).encode(pretokens)
            for pretokens in merge_chunk_pretokens(chunks)
        ]
    )
    encoded = pa.table(
        {"doc_id": rows["doc_id"][:1], "token_ids": _to_id_list_array([ids])}
    )
    return encoded.take([0] * rows["copies"][0].as_py())


def _to_id_list_array(id_arrays: list[np.ndarray]) -> pa.Array:
    return to_list_array(
        np.concatenate(id_arrays), np.array([len(ids) for ids in id_arrays])
    )


def _decode(ranks: Broadcast, token_ids: pa.Array) -> pa.Array:
    tokens = _tokens_by_id(ranks.value)
    ids = token_ids.flatten()
    is_in_range = pc.and_(pc.greater_equal(ids, 0), pc.less(ids, len(tokens)))
    sizes = token_ids.value_lengths().fill_null(0).to_numpy()
    decoded = pc.binary_join(
        to_list_array(tokens.take(pc.if_else(is_in_range, ids, None)), sizes), b""
    )
    return pc.if_else(token_ids.is_valid(), decoded, None)


@lru_cache(maxsize=1)
def _tokens_by_id(rank_file: bytes) -> pa.Array:
    tokens = {rank: token for token, rank in parse_ranks(rank_file).items()}
    return pa.array([tokens.get(rank) for rank in range(max(tokens) + 1)], pa.binary())
