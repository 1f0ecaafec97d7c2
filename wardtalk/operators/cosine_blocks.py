"""Blockwise top-k cosine similarity, run by ``similarity`` inside each task."""

import numpy as np
import pyarrow as pa

# Maximum number of similarity scores that a task holds in memory at once.
_MAX_MATRIX_CELLS = 4_000_000
# Round scores so that identical vectors tie exactly, regardless of their position in a block.
_DECIMALS = 12


def find_top_matches(
    entries: pa.Table, rows: pa.Table, k: int, for_each_entry: bool
) -> pa.Table:
    """Return the top ``k`` matches per entry, or per row. Ties are broken by lowest id."""
    entries = entries.sort_by("id")
    rows = rows.sort_by("id")
    if not entries.num_rows or not rows.num_rows:
        entry_index = row_index = np.empty(0, dtype=int)
        similarity = np.empty(0)
    elif for_each_entry:
        entry_index, row_index, similarity = _top_k_candidates(
            _normalize_vectors(entries), _normalize_vectors(rows), k
        )
    else:
        row_index, entry_index, similarity = _top_k_candidates(
            _normalize_vectors(rows), _normalize_vectors(entries), k
        )
    return pa.table(
        {
            "entry_id": entries["id"].take(entry_index),
            "row_id": rows["id"].take(row_index),
            "similarity": similarity,
        }
    )


def top_matches_per_entry(matches: pa.Table, k: int) -> pa.Table:
    """Reduce the matches from multiple blocks to the top ``k`` per entry."""
    sort_keys = [
        ("entry_id", "ascending"),
        ("similarity", "descending"),
        ("row_id", "ascending"),
    ]
    ranked = matches.sort_by(sort_keys)
    return ranked.filter(_top_k_mask(ranked["entry_id"].to_numpy(), k))


def _top_k_mask(group_ids: np.ndarray, k: int) -> np.ndarray:
    """Return a mask of the first ``k`` elements of each group. ``group_ids`` must be sorted."""
    mask = np.ones(len(group_ids), bool)
    mask[k:] = group_ids[k:] != group_ids[:-k]
    return mask


def _normalize_vectors(table: pa.Table) -> np.ndarray:
    values = table["embedding"].combine_chunks().flatten().to_numpy().astype(np.float64)
    vectors = values.reshape(table.num_rows, -1)
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def _top_k_candidates(
    queries: np.ndarray, candidates: np.ndarray, k: int
) -> list[np.ndarray]:
    """Return the query index, candidate index and similarity of each query's top ``k`` matches."""
    batch_results = []
    batch_size = max(1, _MAX_MATRIX_CELLS // len(candidates))
    for start in range(0, len(queries), batch_size):
        cosines = np.round(
            queries[start : start + batch_size] @ candidates.T, _DECIMALS
        )
        kth = -min(k, len(candidates))
        query_index, candidate_index = np.nonzero(
            cosines >= np.partition(cosines, kth)[:, [kth]]
        )
        order = np.lexsort(
            (candidate_index, -cosines[query_index, candidate_index], query_index)
        )
        top_k = order[_top_k_mask(query_index[order], k)]
        batch_results.append(
            (
                start + query_index[top_k],
                candidate_index[top_k],
                cosines[query_index[top_k], candidate_index[top_k]],
            )
        )
    return [np.concatenate(arrays) for arrays in zip(*batch_results, strict=True)]
