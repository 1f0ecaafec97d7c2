"""Words and runs of words as arrays of 64-bit hashes, inside a task."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from xxhash import xxh3_64_intdigest

# The multipliers of the SplitMix64 generator.
_GOLDEN, _FIRST_ROUND, _SECOND_ROUND = map(
    np.uint64, (0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9, 0x94D049BB133111EB)
)
_LIMB_BYTES, _SHORT_WORD_BYTES = 8, 32
_LOW_BYTES = np.array([256**count - 1 for count in range(_LIMB_BYTES + 1)], np.uint64)
# So many hashes stay in the processor's cache through all the steps of a window.
_BLOCK_ITEMS = 16_000


def split_words(texts: pa.Array) -> tuple[pa.DictionaryArray, np.ndarray]:
    """The words of all texts in one array, and the number of words of each text."""
    pieces = pc.ascii_split_whitespace(texts.fill_null(""))
    words = pieces.flatten()
    is_word = pc.not_equal(words, "")
    owners = pc.list_parent_indices(pieces).filter(is_word).to_numpy()
    return words.filter(is_word).dictionary_encode(), np.bincount(
        owners, minlength=len(texts)
    )


def hash_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """As ``split_words``, with a hash in place of each word. Words are read where they lie."""
    encoded = texts.fill_null("").cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    data = b" ".join([b"", *encoded, b" " * _LIMB_BYTES])
    codes = np.frombuffer(data, np.uint8)
    is_space = (codes == ord(" ")) | ((codes >= ord("\t")) & (codes <= ord("\r")))
    edges = np.flatnonzero(is_space[1:] != is_space[:-1])
    starts = edges[::2] + 1
    sizes = edges[1::2] - edges[::2]
    text_ends = np.cumsum([len(text) + 1 for text in encoded])
    return _hash_spans(data, starts, sizes), np.diff(
        np.searchsorted(starts, text_ends), prepend=0
    )


def _hash_spans(data: bytes, starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Short spans are hashed all at once, eight bytes at a time, and the few long ones singly."""
    limbs = np.ndarray(len(data) - _LIMB_BYTES + 1, "<u8", data, strides=1)

    def limb(places: np.ndarray, bytes_left: np.ndarray) -> np.ndarray:
        return limbs[places] & _LOW_BYTES.take(bytes_left, mode="clip")

    hashes = combine(sizes.view(np.uint64), limb(starts, sizes))
    longer = np.flatnonzero(sizes > _LIMB_BYTES)
    for done in range(_LIMB_BYTES, _SHORT_WORD_BYTES, _LIMB_BYTES):
        hashes[longer] = combine(
            hashes[longer], limb(starts[longer] + done, sizes[longer] - done)
        )
        longer = longer[sizes[longer] > done + _LIMB_BYTES]
    spans = zip(starts[longer].tolist(), sizes[longer].tolist(), strict=True)
    digests = (xxh3_64_intdigest(data[start : start + size]) for start, size in spans)
    hashes[longer] = np.fromiter(digests, np.uint64, len(longer))
    return hashes


def hash_windows(hashes: np.ndarray, length: int) -> np.ndarray:
    """The hash of the ``length`` items that start at each place, as far as there are that many."""
    windows = np.empty(max(len(hashes) - length + 1, 0), np.uint64)
    for start in range(0, len(windows), _BLOCK_ITEMS):
        block = hashes[start : start + _BLOCK_ITEMS + length - 1]
        reached = 1
        while reached < length:
            step = min(reached, length - reached)
            block = combine(block[:-step], block[step:])
            reached = reached + step
        windows[start : start + _BLOCK_ITEMS] = block
    return windows


def combine(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """One hash for each ordered pair of hashes."""
    mixed = left * _GOLDEN
    mixed += right
    for multiplier in (_FIRST_ROUND, _SECOND_ROUND):
        mixed ^= mixed >> np.uint64(31)
        mixed *= multiplier
    return mixed


def group_positions(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For consecutive groups of the given sizes, each item's group and its place in that group."""
    groups = np.repeat(np.arange(len(counts)), counts)
    return groups, np.arange(len(groups)) - (np.cumsum(counts) - counts)[groups]


def is_run_start(*columns: np.ndarray) -> np.ndarray:
    """Whether each row differs from the one before it in any of the columns."""
    opens = np.zeros(len(columns[0]), bool)
    opens[:1] = True
    for column in columns:
        opens[1:] |= column[1:] != column[:-1]
    return opens
