"""A segment tree over a text's pre-tokens that incrementally updates the token count on edits."""

from collections.abc import Sequence
from itertools import accumulate

from wardtalk.llm.pretokens import LOOKAHEAD, PRETOKEN_PATTERN, PretokenEncoder

LEAF_PRETOKENS = 16
_MAX_LEAF_PRETOKENS = 4 * LEAF_PRETOKENS


class CountTree:
    """Segment tree of character and token counts. Each leaf covers consecutive whole pre-tokens.

    ``chars`` and ``tokens`` store subtree sums in binary heap layout: the root is at 1, the
    children of ``n`` are at ``2n`` and ``2n + 1``, and the leaves are the second half. Leaves may
    be empty.
    """

    def __init__(
        self, encoder: PretokenEncoder, text: str, chars: list[int], tokens: list[int]
    ) -> None:
        if chars[1] != len(text):
            raise ValueError("The count tree was built for another text.")
        self.encoder = encoder
        self.text = text
        self.chars = chars
        self.tokens = tokens

    @classmethod
    def build(cls, encoder: PretokenEncoder, text: str) -> "CountTree":
        leaf_counts = _count_leaves(
            encoder, PRETOKEN_PATTERN.findall(text), LEAF_PRETOKENS
        )
        return cls(encoder, text, *map(_build_sum_tree, leaf_counts))

    @property
    def n_tokens(self) -> int:
        return self.tokens[1]

    def replace(self, start: int, end: int, replacement: str) -> int:
        """Replace ``text[start:end]`` with ``replacement`` and update the counts.

        Returns the number of re-encoded characters. Re-encoding runs from the last leaf boundary
        that the edit can't affect to a later one where the old and new pre-tokens realign.
        """
        first_leaf, region_start = self._leaf_at(start - LOOKAHEAD)
        new_text = self.text[:start] + replacement + self.text[end:]
        length_delta = len(new_text) - len(self.text)
        while True:
            last_leaf, last_leaf_start = self._leaf_at(end)
            end = last_leaf_start + self.chars[last_leaf]
            pretokens = _pretokens_between(new_text, region_start, end + length_delta)
            if pretokens is not None:
                break
            end += end - start
        self.text = new_text
        self._refill(range(first_leaf, last_leaf + 1), pretokens)
        return end + length_delta - region_start

    def _leaf_at(self, offset: int) -> tuple[int, int]:
        """Return the node index and start of the leaf at ``offset``, clamped to the text bounds."""
        offset = min(max(offset, 0), len(self.text) - 1)
        node, start = 1, 0
        while node < len(self.chars) // 2:
            node *= 2
            if offset >= start + self.chars[node]:
                node, start = node + 1, start + self.chars[node]
        return node, start

    def _refill(self, leaves: range, pretokens: Sequence[str]) -> None:
        """Distribute the pre-tokens across ``leaves``, rebuilding the tree if they don't fit."""
        leaf_size = len(pretokens) // len(leaves) + 1
        fits = leaf_size <= _MAX_LEAF_PRETOKENS
        leaf_counts = _count_leaves(
            self.encoder, pretokens, leaf_size if fits else LEAF_PRETOKENS
        )
        for sums, values in zip((self.chars, self.tokens), leaf_counts, strict=True):
            if fits:
                _set_leaves(sums, leaves, values)
            else:
                before, after = sums[len(sums) // 2 : leaves.start], sums[leaves.stop :]
                sums[:] = _build_sum_tree(
                    [count for count in (*before, *values, *after) if count]
                )


def _pretokens_between(text: str, start: int, end: int) -> list[str] | None:
    """Return pre-tokens from boundary ``start`` to ``end``, or None if ``end`` isn't a boundary."""
    pretokens = PRETOKEN_PATTERN.findall(text, start, end + LOOKAHEAD)
    boundaries = list(accumulate(map(len, pretokens), initial=start))
    return pretokens[: boundaries.index(end)] if end in boundaries else None


def _count_leaves(
    encoder: PretokenEncoder, pretokens: Sequence[str], leaf_size: int
) -> tuple[list[int], list[int]]:
    """Return the character and token counts for each group of ``leaf_size`` pre-tokens."""
    groups = [
        pretokens[start : start + leaf_size]
        for start in range(0, len(pretokens), leaf_size)
    ]
    return [sum(map(len, group)) for group in groups], [
        len(encoder.encode(group)) for group in groups
    ]


def _build_sum_tree(leaves: list[int]) -> list[int]:
    capacity = 1 << max(len(leaves) - 1, 0).bit_length()
    sums = [0] * (2 * capacity)
    _set_leaves(sums, range(capacity, capacity + len(leaves)), leaves)
    return sums


def _set_leaves(sums: list[int], nodes: range, values: list[int]) -> None:
    """Set the leaves to ``values``, padded with zeros, and update their ancestors' sums."""
    sums[nodes.start : nodes.stop] = values + [0] * (len(nodes) - len(values))
    while nodes.start > 1:
        nodes = range(nodes.start // 2, (nodes.stop + 1) // 2)
        for node in nodes:
            sums[node] = sums[2 * node] + sums[2 * node + 1]
