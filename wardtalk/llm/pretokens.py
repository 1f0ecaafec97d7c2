"""Pre-tokenization and pre-token encoding, the two stages of byte-level BPE."""

from array import array
from base64 import b64decode
from collections.abc import Iterable
from functools import lru_cache

import numpy as np
import regex
import tiktoken

# GPT-2 pre-tokenization pattern. Its matches cover any input and it has no lookbehind, so two
# scans that share a boundary produce identical matches from that point on.
PRETOKEN_PATTERN = regex.compile(
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)
# Maximum number of following characters that can affect a boundary.
LOOKAHEAD = 2

_MAX_CACHE_ENTRIES = 200_000
_MAX_CACHED_PRETOKEN_LENGTH = 64


def parse_ranks(rank_file: bytes) -> dict[bytes, int]:
    """Parse ``<base64 token> <rank>`` lines into a mapping from token bytes to token id."""
    pairs = (line.split() for line in rank_file.splitlines() if line.strip())
    return {b64decode(token): int(rank) for token, rank in pairs}


class PretokenEncoder(dict[str, bytes]):
    """Applies BPE merges to each pre-token in rank order and caches recent results."""

    def __init__(self, rank_file: bytes) -> None:
        self._merger = tiktoken.Encoding(
            "unsplit",
            pat_str=r"(?s).+",
            mergeable_ranks=parse_ranks(rank_file),
            special_tokens={},
        )

    def __missing__(self, pretoken: str) -> bytes:
        ids = array("i", self._merger.encode_ordinary(pretoken)).tobytes()
        if len(self) >= _MAX_CACHE_ENTRIES:
            self.clear()
        if len(pretoken) <= _MAX_CACHED_PRETOKEN_LENGTH:
            self[pretoken] = ids
        return ids

    def encode(self, pretokens: Iterable[str]) -> np.ndarray:
        return np.frombuffer(b"".join(map(self.__getitem__, pretokens)), np.int32)


@lru_cache(maxsize=1)
def encoder_for(rank_file: bytes) -> PretokenEncoder:
    """Return a cached encoder for this vocabulary, shared by all tasks in a worker process."""
    return PretokenEncoder(rank_file)
