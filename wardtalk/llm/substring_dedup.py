"""Exact substring deduplication against earlier documents, using prefix doubling.

A window of words can only repeat if both its halves do, so only the shortest windows are compared
across the whole corpus. Duplicates are paired into windows of twice the length, fingerprinted by
combining the hashes of their halves, until no windows remain (Karp, Miller and Rosenberg, "Rapid
identification of repeated patterns in strings, trees and arrays"). Levels after the first read no
text, and their cost scales with the amount of duplication in the corpus.

Hashes are 64-bit. Among n distinct windows whose halves both repeat, collisions cause about
n² / 2⁶⁵ false positives: one in 40 million when n is a trillion.
"""

from collections.abc import Callable, Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    coalesce,
    col,
    concat,
    lit,
    min_by,
    octet_length,
    regexp_extract,
    when,
)

from wardtalk.functions.text import extract_matches
from wardtalk.llm.corpus import text_variant_hash, join_document_results, remove_ranges
from wardtalk.llm.hashing import combine, hash_windows, hash_words, is_run_start
from wardtalk.llm.tasks import (
    to_list_array,
    map_batches,
    map_groups,
    get_shuffle_partitions,
    store_step,
)
from wardtalk.operators.joins import union_all
from wardtalk.sources.storage import ScratchTable

MIN_WORDS = 50
PASSES = 2

# Groups shrink below the maximum size to keep all tasks busy, down to the minimum size.
_LEAST_GROUP_WINDOWS = 100_000
_MOST_GROUP_WINDOWS = 1_000_000
# Windows are shuffled as packed rows, one per destination group. Each row holds binary arrays of
# these dtypes, which Spark copies in bulk.
_WINDOW_DTYPES = {
    "name": "<i8",
    "doc_id": "<i8",
    "variant": "<i4",
    "start": "<i4",
    "copied": "?",
}
_PACKED_WINDOWS_SCHEMA = "group bigint, settled boolean, " + ", ".join(
    f"{name} binary" for name in _WINDOW_DTYPES
)
_LEVEL_SCHEMA = (
    "doc_id bigint, variant int, windows bigint, name binary, start binary, "
    "spans array<struct<start: int, end: int>>"
)


class Windows(NamedTuple):
    """Equal-length word windows, stored as parallel arrays.

    ``name`` is the window hash. ``copied`` flags windows known to occur in an earlier document.
    """

    name: np.ndarray
    doc_id: np.ndarray
    variant: np.ndarray
    start: np.ndarray
    copied: np.ndarray

    def take(self, selection: np.ndarray) -> "Windows":
        return Windows(*[column[selection] for column in self])


def remove_repeated_passages(
    docs: DataFrame,
    min_words: int = MIN_WORDS,
    first_words: int | None = None,
    passes: int = PASSES,
) -> DataFrame:
    """Remove from ``text`` every run of ``min_words`` words also found in a lower ``doc_id``.

    Words are matched exactly, against the original input rather than the deduplicated text. Each
    word is removed with its trailing whitespace. Adds ``n_removed``; ``removed_words``, the merged
    input word ranges as ``struct<start, end>``, zero-based and end-exclusive; and
    ``longest_repeat``, the largest length ``min_words * 2**k`` shared with an earlier document, or 0.

    The first level uses windows of ``first_words``, by default half of ``min_words``. It shuffles
    all of them over ``passes`` passes: more passes use less disk but scan the texts more often.

    Null text stays null, short texts are unchanged, and long ones are processed without truncation.
    Rows sharing a ``doc_id`` are not deduplicated against each other, so duplicate rows get the
    same result. Rows with a null id are unchanged and do not affect others. Empty input gives empty
    output. Other columns are preserved unless an added column has the same name.
    """
    passages = find_repeated_passages(docs, min_words, first_words, passes)
    matches = col("removed_words")
    spans = coalesce(matches["spans"], array())
    kept_words = remove_ranges(extract_matches("text", r"\S+\s*"), spans)
    deduped_text = concat(
        regexp_extract("text", r"^\s*", 0), array_join(kept_words, "")
    )
    n_removed = aggregate(
        spans, lit(0), lambda total, span: total + span["end"] - span["start"]
    )
    return join_document_results(docs, passages, "removed_words").withColumns(
        {
            "text": when(matches.isNull(), col("text")).otherwise(deduped_text),
            "removed_words": spans,
            "n_removed": n_removed.cast("long"),
            "longest_repeat": coalesce(matches["longest"], lit(0)).cast("long"),
        }
    )


def find_repeated_passages(
    docs: DataFrame,
    min_words: int = MIN_WORDS,
    first_words: int | None = None,
    passes: int = PASSES,
) -> DataFrame:
    """Return ``doc_id``, ``variant``, ``spans`` and ``longest`` for documents with copied text."""
    length = (min_words + 1) // 2 if first_words is None else first_words
    if not 1 <= length <= min_words or passes < 1:
        raise ValueError(
            "first_words must lie between 1 and min_words, and passes be positive."
        )
    levels = {length: _build_first_level(docs, length, passes)}
    while length < min_words or levels[length].total:
        # Overlap the halves once if needed, so that one level has a length of exactly min_words.
        next_length = min(2 * length, min_words) if length < min_words else 2 * length
        levels[next_length] = _build_next_level(levels[length], length, next_length)
        if length < min_words:
            levels.pop(length).remove()
        length = next_length

    spans_df = union_all(
        level.rows.select("doc_id", "variant", "spans", lit(n_words).alias("words"))
        for n_words, level in levels.items()
    ).filter(F.size("spans") > 0)
    passages = store_step(
        spans_df.groupBy("doc_id", "variant").agg(
            min_by("spans", "words").alias("spans"), F.max("words").alias("longest")
        )
    )
    for level in levels.values():
        level.remove()
    return passages.rows


def _build_first_level(docs: DataFrame, length: int, passes: int) -> ScratchTable:
    texts = docs.select(
        col("doc_id").cast("long"), text_variant_hash().alias("variant"), "text"
    )
    # Sort so that a retried task produces the same slices.
    texts = texts.dropna().sortWithinPartitions("doc_id", "variant")
    bytes_per_word = 5
    estimated_windows = (
        texts.agg(F.sum(octet_length("text"))).first()[0] or 0
    ) // bytes_per_word
    shard_hashers = [
        partial(_hash_text_windows, length, shard, passes) for shard in range(passes)
    ]
    repeats = [
        store_step(_find_repeats(texts, hasher, estimated_windows))
        for hasher in shard_hashers
    ]
    level = _store_level(union_all(part.rows for part in repeats), length)
    for part in repeats:
        part.remove()
    return level


def _build_next_level(
    level: ScratchTable, length: int, next_length: int
) -> ScratchTable:
    extract_windows = partial(_extend_windows, next_length - length)
    return _store_level(
        _find_repeats(level.rows, extract_windows, level.total), next_length
    )


def _store_level(repeats: DataFrame, length: int) -> ScratchTable:
    """Store one row of duplicate windows per document. The table's total is the window count."""
    by_document = map_groups(
        repeats, ["group"], partial(_aggregate_by_document, length), _LEVEL_SCHEMA
    )
    return store_step(by_document, weight=col("windows"))


def _find_repeats(
    df: DataFrame,
    extract_windows: Callable[[pa.RecordBatch], Windows],
    estimated_windows: int,
) -> DataFrame:
    """Return the windows whose hash occurs more than once, packed and grouped by document.

    Each slice resolves its own duplicates locally and emits only one window per hash for comparison
    with other slices, so a passage that occurs in every document does not cause skew.
    """
    min_groups, max_groups = (
        estimated_windows // size + 1
        for size in (_MOST_GROUP_WINDOWS, _LEAST_GROUP_WINDOWS)
    )
    n_groups = max(
        min_groups, min(2 * get_shuffle_partitions(df.sparkSession), max_groups)
    )

    def pack_by_document(repeats: Windows) -> pa.RecordBatch:
        return _pack_windows(
            repeats, _hash_document_keys(repeats), n_groups, settled=True
        )

    def compare_in_slice(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        earliest, repeats = _find_duplicate_windows(extract_windows(batch))
        yield _pack_windows(
            earliest, earliest.name.view(np.uint64), n_groups, settled=False
        )
        yield pack_by_document(repeats)

    def compare_across_slices(parcels: pa.Table) -> pa.Table:
        if parcels["settled"][0].as_py():
            return parcels
        _, repeats = _find_duplicate_windows(_unpack_windows(parcels))
        return pa.Table.from_batches([pack_by_document(repeats)])

    packed_df = map_batches(df, compare_in_slice, _PACKED_WINDOWS_SCHEMA)
    return map_groups(
        packed_df, ["group", "settled"], compare_across_slices, _PACKED_WINDOWS_SCHEMA
    )


def _hash_text_windows(
    length: int, share: int, shares: int, texts: pa.RecordBatch
) -> Windows:
    """Return the text windows whose hash falls in shard ``share`` out of ``shares``."""
    word_hashes, counts = hash_words(texts["text"])
    window_hashes = hash_windows(word_hashes, length)
    positions = np.flatnonzero(_bucket_ids(window_hashes, shares) == share)
    ends = np.cumsum(counts)
    row_ids = np.repeat(
        np.arange(len(texts)), np.diff(np.searchsorted(positions, ends), prepend=0)
    )
    in_bounds = positions <= (ends - length)[row_ids]
    row_ids = row_ids[in_bounds]
    positions = positions[in_bounds]
    return _build_windows(
        texts, row_ids, positions - (ends - counts)[row_ids], window_hashes[positions]
    )


def _extend_windows(step: int, level: pa.RecordBatch) -> Windows:
    """Build a longer window from each pair of duplicate windows that start ``step`` words apart."""
    row_ids = np.repeat(np.arange(len(level)), level["windows"].to_numpy())
    starts = _from_binary_column(level, "start")
    hashes = _from_binary_column(level, "name").view(np.uint64)
    positions = row_ids << 32 | starts
    right = np.searchsorted(positions, positions + step).clip(max=len(positions) - 1)
    left = np.flatnonzero(positions[right] == positions + step)
    combined_hashes = combine(hashes[left], hashes[right[left]])
    return _build_windows(level, row_ids[left], starts[left], combined_hashes)


def _build_windows(
    documents: pa.RecordBatch,
    row_ids: np.ndarray,
    starts: np.ndarray,
    hashes: np.ndarray,
) -> Windows:
    doc_ids, variants = (
        documents[key].to_numpy()[row_ids] for key in ("doc_id", "variant")
    )
    copied = np.zeros(len(row_ids), bool)
    return Windows(
        hashes.view(np.int64), doc_ids, variants, starts.astype(np.int32), copied
    )


def _find_duplicate_windows(windows: Windows) -> tuple[Windows, Windows]:
    """Return one window per hash from its earliest document, and all windows whose hash repeats."""
    hash_order = np.argsort(windows.name)
    is_start = is_run_start(windows.name[hash_order])
    duplicates = hash_order[~(is_start & np.roll(is_start, -1))]
    is_start = is_run_start(windows.name[duplicates])
    doc_ids = windows.doc_id[duplicates]
    min_doc_ids = np.minimum.reduceat(doc_ids, np.flatnonzero(is_start))[
        np.cumsum(is_start) - 1
    ]
    is_repeat, is_copied = np.zeros((2, len(hash_order)), bool)
    is_repeat[duplicates], is_copied[duplicates] = True, doc_ids > min_doc_ids
    originals = duplicates[doc_ids == min_doc_ids]
    is_earliest = ~is_repeat
    is_earliest[originals[is_run_start(windows.name[originals])]] = True
    return windows.take(is_earliest), windows._replace(copied=is_copied).take(is_repeat)


def _aggregate_by_document(length: int, parcels: pa.Table) -> pa.Table:
    windows = _unpack_windows(parcels)
    # Only one window per document and hash was compared across slices; propagate its copied flag.
    doc_window_keys = combine(
        _hash_document_keys(windows), windows.name.view(np.uint64)
    )
    copied = pc.is_in(doc_window_keys, pa.array(doc_window_keys[windows.copied]))
    windows = windows._replace(copied=copied.to_numpy(zero_copy_only=False))
    windows = windows.take(np.lexsort((windows.start, windows.variant, windows.doc_id)))
    windows = windows.take(is_run_start(windows.doc_id, windows.variant, windows.start))

    is_doc_start = is_run_start(windows.doc_id, windows.variant)
    row_ids = np.cumsum(is_doc_start) - 1
    sizes = np.bincount(row_ids)
    spans, span_row_ids = _merge_spans(
        row_ids[windows.copied], windows.start[windows.copied], length
    )
    return pa.table(
        {
            "doc_id": windows.doc_id[is_doc_start],
            "variant": windows.variant[is_doc_start],
            "windows": sizes,
            "name": _to_binary_array(windows.name, sizes),
            "start": _to_binary_array(windows.start, sizes),
            "spans": to_list_array(
                spans, np.bincount(span_row_ids, minlength=len(sizes))
            ),
        }
    )


def _merge_spans(
    row_ids: np.ndarray, starts: np.ndarray, length: int
) -> tuple[pa.Array, np.ndarray]:
    """Merge sorted windows into contiguous spans, and return the spans and their row indices."""
    is_span_start = is_run_start(row_ids)
    is_span_start[1:] |= np.diff(starts) > length
    bounds = [starts[is_span_start], starts[np.roll(is_span_start, -1)] + length]
    return pa.StructArray.from_arrays(bounds, ["start", "end"]), row_ids[is_span_start]


def _hash_document_keys(windows: Windows) -> np.ndarray:
    return combine(windows.doc_id.view(np.uint64), windows.variant.astype(np.uint64))


def _pack_windows(
    windows: Windows, hashes: np.ndarray, n_groups: int, settled: bool
) -> pa.RecordBatch:
    # Skip the low hash bits, which were already used to assign windows to passes.
    targets = _bucket_ids(hashes >> np.uint64(24), n_groups).astype(
        np.min_scalar_type(n_groups)
    )
    order = np.argsort(targets, kind="stable")
    group_starts = np.flatnonzero(is_run_start(targets[order]))
    sizes = np.diff(group_starts, append=len(order))
    arrays = {
        name: _to_binary_array(column[order], sizes)
        for name, column in windows._asdict().items()
    }
    group_ids = targets[order[group_starts]].astype(np.int64)
    return pa.record_batch(
        {"group": group_ids, "settled": np.full(len(group_ids), settled), **arrays}
    )


def _bucket_ids(hashes: np.ndarray, n_buckets: int) -> np.ndarray:
    # NumPy vectorizes division by a constant, but not the % operator.
    return hashes - hashes // np.uint64(n_buckets) * np.uint64(n_buckets)


def _unpack_windows(parcels: pa.Table) -> Windows:
    return Windows(*[_from_binary_column(parcels, name) for name in Windows._fields])


def _to_binary_array(values: np.ndarray, sizes: np.ndarray) -> pa.Array:
    """Split ``values`` into consecutive binary chunks with the given element counts."""
    offsets = (np.concatenate([[0], np.cumsum(sizes)]) * values.itemsize).astype(
        np.int32
    )
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(values)]
    return pa.Array.from_buffers(pa.binary(), len(sizes), buffers)


def _from_binary_column(table: pa.Table | pa.RecordBatch, column: str) -> np.ndarray:
    return np.frombuffer(
        b"".join(table[column].to_numpy(zero_copy_only=False)), _WINDOW_DTYPES[column]
    )
