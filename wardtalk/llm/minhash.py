"""Shingle sets, their MinHash bands and their exact similarities, as arrays inside a task."""

import math
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from wardtalk.llm.hashing import combine, hash_windows, hash_words, is_run_start

# The most cells of a matrix of sets by shingles that a task holds at once.
_MAX_MATRIX_CELLS = 4_000_000
_SEED = 20_240_212


class Banding(NamedTuple):
    """Two sets are candidates if they agree in all ``rows`` MinHash values of any of the bands."""

    bands: int
    rows: int

    def recall(self, similarity: float) -> float:
        return 1 - (1 - similarity**self.rows) ** self.bands


class ShingleSets(NamedTuple):
    """Non-empty sets of shingle hashes, one after another, and the size of each."""

    shingles: np.ndarray
    sizes: np.ndarray


def choose_banding(threshold: float, recall: float, max_hashes: int) -> Banding:
    """The most selective banding that finds a pair at the threshold with the given probability."""
    if not (0 < threshold <= 1 and 0 < recall < 1):
        raise ValueError("The threshold must lie in (0, 1], and the recall in (0, 1).")
    for rows in range(max_hashes, 0, -1):
        for bands in range(1, max_hashes // rows + 1):
            if Banding(bands, rows).recall(threshold) >= recall:
                return Banding(bands, rows)
    needed = math.ceil(math.log1p(-recall) / math.log1p(-threshold))
    raise ValueError(f"That recall at that threshold takes at least {needed} hashes.")


def shingle_sets(texts: pa.Array, shingle_words: int) -> ShingleSets:
    """Each text's distinct runs of words. A text with fewer words is padded to one shingle."""
    hashes, counts = hash_words(texts)
    padding = np.maximum(shingle_words - counts, 0)
    padded = np.insert(hashes, np.repeat(np.cumsum(counts), padding), 0)
    windows = hash_windows(padded, shingle_words)
    ends = np.cumsum(counts + padding)
    bounds = zip(ends - counts - padding, ends - shingle_words + 1, strict=True)
    sets = [_distinct(windows[start:end]) for start, end in bounds]
    return ShingleSets(np.concatenate(sets), np.array([len(own) for own in sets]))


def band_hashes(sets: ShingleSets, banding: Banding) -> np.ndarray:
    """A row for each set with one 64-bit hash for each band. Different bands share no hashes."""
    values = sets.shingles.astype(np.uint32)
    firsts = np.cumsum(sets.sizes) - sets.sizes
    multipliers = np.random.RandomState(_SEED).randint(0, 2**32, banding, np.uint32) | 1
    bands = np.tile(np.arange(1, banding.bands + 1, dtype=np.uint64), (len(firsts), 1))
    permuted = np.empty_like(values)
    for (band, _), multiplier in np.ndenumerate(multipliers):
        least = np.minimum.reduceat(
            np.multiply(values, multiplier, out=permuted), firsts
        )
        bands[:, band] = combine(bands[:, band], least)
    return bands.view(np.int64)


def pairwise_jaccard(left: ShingleSets, right: ShingleSets) -> np.ndarray:
    """The exact Jaccard similarity of each left set with each right one.

    Overlaps are a product of incidence matrices over just the shingles that both sides have.
    """
    common = np.intersect1d(*[_distinct(side.shingles) for side in (left, right)], True)
    overlaps = np.zeros((len(left.sizes), len(right.sizes)))
    step = max(1, _MAX_MATRIX_CELLS // max(overlaps.shape))
    for first in range(0, len(common), step):
        columns = common[first : first + step]
        overlaps += (
            _incidence_matrix(left, columns) @ _incidence_matrix(right, columns).T
        )
    return overlaps / (left.sizes[:, None] + right.sizes - overlaps)


def _distinct(values: np.ndarray) -> np.ndarray:
    in_order = np.sort(values)
    return in_order[is_run_start(in_order)]


def _incidence_matrix(sets: ShingleSets, columns: np.ndarray) -> np.ndarray:
    rows = np.repeat(np.arange(len(sets.sizes)), sets.sizes)
    places = np.searchsorted(columns, sets.shingles).clip(max=len(columns) - 1)
    is_listed = columns[places] == sets.shingles
    matrix = np.zeros((len(sets.sizes), len(columns)), np.float32)
    matrix[rows[is_listed], places[is_listed]] = 1
    return matrix
