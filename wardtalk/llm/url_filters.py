"""URL allow/block filtering with glob rules, all matched in a single pass over each URL.

Each rule compiles to a sequence of states, one bit per state, and all rules are packed into 64-bit
words. Each input byte advances every rule at once with a shift and two masks: the Shift-And
automaton (Navarro and Raffinot, "Flexible pattern matching in strings"). Matching a URL takes
O(URL length * total rule length / 64), regardless of the number of wildcards.
"""

import re
from collections.abc import Sequence
from functools import partial
from string import ascii_lowercase, ascii_uppercase
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import concat, lit, regexp_extract, translate

from wardtalk.functions.text import null_to_empty
from wardtalk.llm.corpus import with_struct_fields
from wardtalk.llm.tasks import map_column

ALLOW, BLOCK = "allow", "block"

_URL_PATTERN = r"://([^/?#]*)([^?#]*)"
_WORD_BITS = 64
# Maximum number of state words that a task processes per batch.
_STATE_WORDS = 500_000

_BYTES = np.arange(256)
_NO_BYTE = _BYTES < 0
_ANY_BYTE = _BYTES >= 0
_NO_SLASH = _BYTES != ord("/")
_IS_CONTINUATION_BYTE = (_BYTES >= 0x80) & (_BYTES < 0xC0)


class Rule(NamedTuple):
    """A verdict for URLs whose canonical form, ``.<host><path>``, fully matches ``glob``.

    ``?`` matches one non-slash character, ``*`` any number of them, and ``**`` anything. The
    leading dot lets ``*.example.org/**`` match the host itself as well as its subdomains.
    """

    verdict: str
    glob: str
    name: str | None = None


def site_rule(verdict: str, site: str) -> Rule:
    """Build a rule named ``<host><path>`` for that path prefix on the host and its subdomains."""
    host, _, path = site.partition("/")
    return Rule(verdict, f"*.{host.lower()}/{path}**", site)


def sort_by_specificity(rules: Sequence[Rule]) -> list[Rule]:
    """Sort rules from most to least specific. Ties keep their input order."""
    return sorted(rules, key=lambda rule: -len(rule.glob.replace("*", "")))


SITE_RULES = (
    site_rule(BLOCK, "net/"),
    site_rule(ALLOW, "example.net/en/"),
    site_rule(BLOCK, "example.com/de/"),
    site_rule(ALLOW, "org/fr/"),
)
# Hosts and paths that are typical of gambling, spam, adult content, advertising and login forms.
JUNK_GLOBS = (
    "*casino*/**",
    "*poker*/**",
    "*-bets.*/**",
    "*-pills.*/**",
    "*.spam-*/**",
    "*porn*/**",
    "*.adult-*/**",
    "*.xxx/**",
    "*.ads.*/**",
    "*.ads-*/**",
    "**/wp-login.php",
    "**/wp-admin/**",
)
DEFAULT_RULES = (
    *sort_by_specificity(SITE_RULES),
    *[Rule(BLOCK, glob) for glob in JUNK_GLOBS],
)


def filter_urls(
    pages: DataFrame, rules: Sequence[Rule] = DEFAULT_RULES, otherwise: str = ALLOW
) -> DataFrame:
    """Add each ``url``'s ``host`` and ``path``, and the ``verdict`` of the first matching rule.

    ``rule`` and ``glob`` hold that rule's name and glob. If no rule matches, they are null and the
    verdict is ``otherwise``. The host follows the first ``://``, with ASCII letters lowercased, and
    the path follows the host up to a query or fragment. Both are empty if the URL is null or has no
    ``://``. Long URLs are not truncated. Rows are processed independently, so duplicates pass
    through, and empty input gives empty output. Existing columns are preserved unless an output
    column has the same name.
    """
    if not {otherwise, *[rule.verdict for rule in rules]} <= {ALLOW, BLOCK}:
        raise ValueError(f"A verdict is either {ALLOW!r} or {BLOCK!r}.")
    host, path = (
        regexp_extract(null_to_empty("url"), _URL_PATTERN, group) for group in (1, 2)
    )
    url_parts = {
        "host": translate(host, ascii_uppercase, ascii_lowercase),
        "path": path,
    }
    rule_match = map_column(
        pages.sparkSession,
        concat(lit("."), "host", "path").cast("binary"),
        partial(_match_rules, tuple(rules), otherwise),
        "struct<rule: string, glob: string, verdict: string>",
    )
    return with_struct_fields(pages.withColumns(url_parts), rule_match)


class GlobAutomaton:
    """Shift-And automaton that matches multiple globs at once.

    ``advance[byte]`` is the bitmask of states entered on that byte, and ``stay[byte]`` is the
    bitmask of states with a self-loop on it.
    """

    def __init__(self, globs: Sequence[str]) -> None:
        states, start_indices = [], []
        for glob in globs:
            start_indices.append(len(states))
            states += _compile_glob(glob)
        self.lasts = np.array([*start_indices[1:], len(states)]) - 1
        states += [(_NO_BYTE, _NO_BYTE)] * (-len(states) % _WORD_BITS)
        self.advance, self.stay = (
            _pack_bits(np.transpose(masks)) for masks in zip(*states, strict=True)
        )
        self.initial, self.final = (
            _pack_bits(np.isin(np.arange(len(states)), indices))
            for indices in (start_indices, self.lasts)
        )

    def first_matches(self, texts: pa.BinaryArray) -> np.ndarray:
        """Return the index of the first matching glob for each text, or -1 if none matches."""
        batch_size = max(1, _STATE_WORDS // len(self.initial))
        batch_results = [
            self._run(texts.slice(start, batch_size))
            for start in range(0, len(texts), batch_size)
        ]
        return np.concatenate(batch_results)

    def _run(self, texts: pa.BinaryArray) -> np.ndarray:
        """Scan all texts in lockstep, sorted longest first so the active ones form a prefix."""
        content = np.frombuffer(b"".join(texts.to_pylist()), np.uint8)
        lengths = pc.binary_length(texts).to_numpy()
        order = np.argsort(-lengths)
        starts = (np.cumsum(lengths) - lengths)[order]
        active_counts = len(texts) - np.cumsum(np.bincount(lengths))
        states = np.tile(self.initial, (len(texts), 1))
        for offset, n_active in enumerate(active_counts[:-1]):
            byte = content[starts[:n_active] + offset]
            prev_states = states[:n_active]
            shifted = prev_states << np.uint64(1)
            shifted[:, 1:] |= prev_states[:, :-1] >> np.uint64(_WORD_BITS - 1)
            states[:n_active] = (
                shifted & self.advance[byte] | prev_states & self.stay[byte]
            )
        return self._first_accepted(states)[np.argsort(order)]

    def _first_accepted(self, states: np.ndarray) -> np.ndarray:
        accepted = states & self.final
        word_index = (accepted != 0).argmax(axis=1)
        bits = accepted[np.arange(len(states)), word_index]
        trailing_zeros = np.bitwise_count(~bits & (bits - np.uint64(1)))
        glob_index = np.searchsorted(
            self.lasts, word_index * _WORD_BITS + trailing_zeros
        )
        return np.where(bits != 0, glob_index, -1)


def _compile_glob(glob: str) -> list[tuple[np.ndarray, np.ndarray]]:
    """Return each state's entry and self-loop byte masks. The start state's entry mask is empty."""
    states = [(_NO_BYTE, _NO_BYTE)]
    for symbol in re.findall(rb"(?s)\*+|.", glob.encode()):
        if symbol.startswith(b"*"):
            states[-1] = states[-1][0], _NO_SLASH if symbol == b"*" else _ANY_BYTE
        elif symbol == b"?":
            states.append((_NO_SLASH & ~_IS_CONTINUATION_BYTE, _IS_CONTINUATION_BYTE))
        else:
            states.append((_BYTES == ord(symbol), _NO_BYTE))
    return states


def _pack_bits(bits: np.ndarray) -> np.ndarray:
    return np.ascontiguousarray(np.packbits(bits, axis=-1, bitorder="little")).view(
        "<u8"
    )


def _match_rules(
    rules: Sequence[Rule], otherwise: str, canonical_urls: pa.Array
) -> pa.Array:
    outcomes = pa.array(
        [
            *[(rule.name, rule.glob, rule.verdict) for rule in rules],
            (None, None, otherwise),
        ],
        pa.struct(dict.fromkeys(["rule", "glob", "verdict"], pa.string())),
    )
    automaton = GlobAutomaton([*[rule.glob for rule in rules], "**"])
    return outcomes.take(automaton.first_matches(canonical_urls))
