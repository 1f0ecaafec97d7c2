"""Document quality rules, with failures stored as a bitmask.

Scanning the text is the expensive step, so it happens once: the metrics table holds each document's
metrics and one bit per failed rule. A policy is a mask over those bits, so evaluating another
policy or running a rule ablation only needs the metrics table.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_distinct,
    coalesce,
    col,
    concat_ws,
    count,
    endswith,
    exists,
    get,
    inline,
    least,
    length,
    lit,
    regexp_count,
    size,
    sort_array,
    split,
    startswith,
    struct,
    transform,
    when,
)

from wardtalk.functions.evaluation import bind_once
from wardtalk.functions.text import null_to_empty, trim_white_space
from wardtalk.llm.corpus import window_hashes, with_struct_fields, words

REPEAT_WINDOW = 8
SYMBOL = r"[#*$%&|<>]"
BULLETS = ("-", "*", "•", "‣", "◦")
ELLIPSES = ("...", "…")
# Common English insults. Pass a custom list for other languages or domains.
BLOCKED_WORDS = (
    "bastard",
    "cretin",
    "dumbass",
    "idiot",
    "imbecile",
    "jerk",
    "loser",
    "moron",
    "scum",
    "stupid",
)


class QualityMetrics(NamedTuple):
    """Per-document text metrics. Lines are split on line feeds, and blank lines are ignored."""

    n_words: Column
    word_chars: Column
    n_symbols: Column
    # Lines that duplicate an earlier line.
    n_dup_lines: Column
    # Words covered by any window of REPEAT_WINDOW words that occurs more than once in the text.
    n_repeat_words: Column
    n_lines: Column
    n_bullet_lines: Column
    n_ellipsis_lines: Column
    n_letters: Column
    n_capitals: Column
    n_blocked_words: Column


# Failure predicates. A rule's index is its bit in persisted bitmasks, so append new rules last.
RULES: dict[str, Callable[[QualityMetrics], Column]] = {
    "too_few_words": lambda m: m.n_words < 20,
    "repeated_words": lambda m: 100 * m.n_repeat_words > 30 * m.n_words,
    "many_symbols": lambda m: 10 * m.n_symbols > m.n_words,
    "repeated_lines": lambda m: 3 * m.n_dup_lines > m.n_lines,
    "odd_word_length": lambda m: ~m.word_chars.between(3 * m.n_words, 12 * m.n_words),
    "few_letters": lambda m: 10 * m.n_letters < 6 * m.word_chars,
    "mostly_capitals": lambda m: 2 * m.n_capitals > m.n_letters,
    "mostly_bullets": lambda m: 10 * m.n_bullet_lines > 9 * m.n_lines,
    "trailing_off": lambda m: 10 * m.n_ellipsis_lines > 3 * m.n_lines,
    "blocked_words": lambda m: m.n_blocked_words > 0,
}
RULE_BITS = {rule: 1 << index for index, rule in enumerate(RULES)}


@dataclass(frozen=True)
class Policy:
    """The rules that a document must pass. Published versions are immutable."""

    version: str
    rules: tuple[str, ...]

    @property
    def mask(self) -> int:
        return sum(RULE_BITS[rule] for rule in set(self.rules))

    def keeps(self, failed_bits: Column) -> Column:
        return failed_bits.bitwiseAND(self.mask) == 0


BASE_POLICY = Policy("base-1", ("too_few_words", "repeated_words"))
PROSE_POLICY = Policy(
    "prose-1",
    (
        *BASE_POLICY.rules,
        "many_symbols",
        "repeated_lines",
        "odd_word_length",
        "few_letters",
        "mostly_capitals",
        "mostly_bullets",
        "trailing_off",
    ),
)
POLITE_PROSE_POLICY = Policy("polite-prose-1", (*PROSE_POLICY.rules, "blocked_words"))
POLICIES = {
    policy.version: policy
    for policy in (BASE_POLICY, PROSE_POLICY, POLITE_PROSE_POLICY)
}


def with_quality_metrics(
    docs: DataFrame, blocked_words: Sequence[str] = BLOCKED_WORDS
) -> DataFrame:
    """Add the ``QualityMetrics`` columns and ``failed_bits`` for each ``text``, without a shuffle.

    Null text is treated as empty: all counts are 0 and it fails ``too_few_words``. Texts are
    processed without truncation, in ``O(n log n)`` time. Rows are independent, so duplicate rows
    and null ids pass through, and empty input gives empty output. Other columns are preserved
    unless an added column has the same name.
    """
    text = null_to_empty("text")
    lines = F.filter(split(text, "\n"), lambda line: trim_white_space(line) != "")
    parts = struct(text.alias("text"), words(text).alias("words"), lines.alias("lines"))
    metrics_df = with_struct_fields(
        docs, bind_once(parts, lambda bound: _compute_metrics(bound, blocked_words))
    )
    metrics = QualityMetrics(*map(col, QualityMetrics._fields))
    bits = [
        when(fails(metrics), RULE_BITS[rule]).otherwise(0)
        for rule, fails in RULES.items()
    ]
    return metrics_df.withColumn(
        "failed_bits", reduce(lambda a, b: a + b, bits).cast("long")
    )


def apply_policy(metrics_df: DataFrame, policy: Policy = PROSE_POLICY) -> DataFrame:
    """Add the ``kept`` flag, the ``policy`` version, and the names of all ``failed_rules``."""
    failed_rules = array_compact(
        array(*[when(_fails_any(bit), rule) for rule, bit in RULE_BITS.items()])
    )
    return metrics_df.withColumns(
        {
            "kept": policy.keeps(col("failed_bits")),
            "policy": lit(policy.version),
            "failed_rules": failed_rules,
        }
    )


def filter_documents(docs: DataFrame, policy: Policy = PROSE_POLICY) -> DataFrame:
    """Return the rows that pass the policy, with only their original columns."""
    metrics_df = with_quality_metrics(docs.select(struct("*").alias("row"), "text"))
    return apply_policy(metrics_df, policy).filter("kept").select("row.*")


def ablate_rules(metrics_df: DataFrame, policy: Policy = PROSE_POLICY) -> DataFrame:
    """Report how many documents fail each rule, and the effect of toggling only that rule.

    ``docs_gained`` and ``words_gained`` are the gain from removing a rule that is in the policy,
    or, as negative numbers, the loss from adding one that is not. The metrics table is first
    aggregated to one row per distinct bitmask. Empty input gives zeros.
    """
    counts_by_mask = metrics_df.groupBy("failed_bits").agg(
        count("*").alias("docs"), F.sum("n_words").alias("words")
    )

    def sum_where(column: str, condition: Column) -> Column:
        return coalesce(F.sum(when(condition, col(column))), lit(0))

    def compute_gain(column: str, bit: int) -> Column:
        return sum_where(column, _fails_any(policy.mask)) - sum_where(
            column, _fails_any(policy.mask ^ bit)
        )

    rule_stats = [
        struct(
            lit(rule).alias("rule"),
            lit(rule in policy.rules).alias("in_policy"),
            sum_where("docs", _fails_any(bit)).alias("docs_failing"),
            compute_gain("docs", bit).alias("docs_gained"),
            compute_gain("words", bit).alias("words_gained"),
        )
        for rule, bit in RULE_BITS.items()
    ]
    return counts_by_mask.agg(array(*rule_stats).alias("rules")).select(inline("rules"))


def _fails_any(mask: int) -> Column:
    return col("failed_bits").bitwiseAND(mask) != 0


def _compute_metrics(parts: Column, blocked_words: Sequence[str]) -> Column:
    text = parts["text"]
    text_words = parts["words"]
    lines = parts["lines"]

    def count_matches(pattern: str) -> Column:
        return regexp_count(text, lit(pattern))

    def count_lines(
        predicate: Callable[[Column, Column], Column], markers: Sequence[str]
    ) -> Column:
        def has_marker(line: Column) -> Column:
            return exists(
                lit(list(markers)),
                lambda marker: predicate(trim_white_space(line), marker),
            )

        return size(F.filter(lines, has_marker))

    word_chars = length(concat_ws("", text_words))
    blocked_pattern = "|".join(rf"\Q{word}\E" for word in blocked_words)
    metrics = QualityMetrics(
        n_words=size(text_words),
        word_chars=word_chars,
        n_symbols=count_matches(SYMBOL),
        n_dup_lines=size(lines) - _count_distinct(lines),
        n_repeat_words=bind_once(
            window_hashes(text_words, REPEAT_WINDOW), _count_words_in_repeats
        ),
        n_lines=size(lines),
        n_bullet_lines=count_lines(startswith, BULLETS),
        n_ellipsis_lines=count_lines(endswith, ELLIPSES),
        n_letters=word_chars - count_matches(r"[^\p{L}\s\p{M}]"),
        n_capitals=count_matches(r"\p{Lu}"),
        n_blocked_words=(
            count_matches(rf"(?iu)\b(?:{blocked_pattern})\b")
            if blocked_words
            else lit(0)
        ),
    )
    return struct(
        *[value.cast("long").alias(name) for name, value in metrics._asdict().items()]
    )


def _count_distinct(items: Column) -> Column:
    return size(array_distinct(items))


def _count_words_in_repeats(windows: Column) -> Column:
    """Count the words covered by windows whose hash occurs more than once."""

    def find_duplicate_starts(sorted_windows: Column) -> Column:
        def is_duplicate(window: Column, index: Column) -> Column:
            return window["hash"].isin(
                *[get(sorted_windows, index + offset)["hash"] for offset in (-1, 1)]
            )

        return sort_array(F.filter(sorted_windows, is_duplicate)["start"])

    def count_covered_words(starts: Column) -> Column:
        def count_newly_covered(start: Column, index: Column) -> Column:
            return least(start - get(starts, index - 1), lit(REPEAT_WINDOW))

        return aggregate(
            transform(starts, count_newly_covered), lit(0), lambda a, b: a + b
        )

    indexed = transform(windows, lambda h, i: struct(h.alias("hash"), i.alias("start")))
    n_repeat_words = bind_once(
        bind_once(sort_array(indexed), find_duplicate_starts), count_covered_words
    )
    return when(_count_distinct(windows) < size(windows), n_repeat_words).otherwise(0)
