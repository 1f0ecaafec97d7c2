import random
import re
from collections import Counter

from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    assert_preserves_conflicting_columns,
    documents,
    physical_plan,
    random_prose,
    random_words,
    records,
    with_conflicting_columns,
)
from tests.support.comparison import assert_matches_sql, sort_rows, collect_sorted_rows
from tests.support.tables import make_df
from wardtalk.llm import sql
from wardtalk.llm.corpus import read_documents
from wardtalk.llm.quality_rules import (
    BASE_POLICY,
    RULE_BITS,
    POLITE_PROSE_POLICY,
    ablate_rules,
    apply_policy,
    with_quality_metrics,
    filter_documents,
)
from wardtalk.llm.reports import quality_verdicts

METRIC_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def reference_metrics(text: str) -> tuple:
    words = re.findall(r"(?a)\S+", text)
    lines = [line for line in text.split("\n") if re.search(r"(?a)\S", line)]
    ngrams = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        i + j
        for i, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for j in range(8)
    }
    n_symbols = sum(map(text.count, "#*$%&|<>"))
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def test_metrics_match_reference_on_edge_case_repetitive_and_long_texts(spark):
    rng = random.Random(1)
    repetitive_texts = [
        "".join(rng.choices(["a ", "#b ", "a\n"], k=size)) for size in range(60)
    ]
    long_text = f"{random_prose(1, 150_000)}\n{random_prose(1, 20_000)}"
    rows = [
        *enumerate([*EDGE_CASE_TEXTS, *repetitive_texts, long_text]),
        (3, "one"),
        (None, "no id"),
    ]

    metrics = with_quality_metrics(documents(spark, rows))

    expected = [(doc_id, *reference_metrics(text or "")) for doc_id, text in rows]
    assert collect_sorted_rows(metrics, "doc_id", *METRIC_COLUMNS) == sort_rows(
        expected
    )


def test_each_rule_sets_its_own_bit(spark):
    words = random_words(2, 40)
    failing = {
        "too_few_words": random_prose(2, 19),
        "repeated_words": " ".join(words + words[:8]),
        "many_symbols": " ".join(words) + "#*$%&",
        "repeated_lines": "\n".join(
            [random_prose(2), "read more", "read more", "read more"]
        ),
        "odd_word_length": " ".join(word * 3 for word in words),
        "few_letters": " ".join(f"{word}1234" for word in words),
        "mostly_capitals": random_prose(2).upper(),
        "mostly_bullets": "\n".join(f" •{word}" for word in words),
        "trailing_off": f"{random_prose(2)}...\n{random_prose(3)}",
        "blocked_words": f"{random_prose(2)} Idiot!",
    }
    passing = [
        random_prose(2, 20),
        " ".join(words) + "#*$%",
        f"{random_prose(2)} idiotype",
    ]
    docs = documents(spark, enumerate([*failing.values(), *passing]))

    result = collect_sorted_rows(
        apply_policy(with_quality_metrics(docs)), "doc_id", "failed_rules", "kept"
    )

    assert [rules for _, rules, _ in result] == [
        *[[rule] for rule in failing],
        [],
        [],
        [],
    ]
    assert [doc_id for doc_id, _, is_kept in result if is_kept] == [9, 10, 11, 12]
    assert collect_sorted_rows(
        filter_documents(docs, POLITE_PROSE_POLICY), "doc_id"
    ) == [(10,), (11,), (12,)]


def test_ablation_requires_only_precomputed_metrics(spark):
    short_bit = RULE_BITS["too_few_words"]
    repeats_bit = RULE_BITS["repeated_words"]
    symbols_bit = RULE_BITS["many_symbols"]
    rows = [
        (0, 100),
        (short_bit, 5),
        (short_bit, 7),
        (short_bit | repeats_bit, 18),
        (symbols_bit, 50),
    ]
    metrics = make_df(spark, "failed_bits bigint, n_words bigint", rows)

    by_rule = {
        rule: stats
        for rule, *stats in collect_sorted_rows(ablate_rules(metrics, BASE_POLICY))
    }

    assert by_rule["too_few_words"] == [True, 3, 2, 12]
    assert by_rule["repeated_words"] == [True, 1, 0, 0]
    assert by_rule["many_symbols"] == [False, 1, -1, -50]
    assert {row[2:] for row in collect_sorted_rows(ablate_rules(metrics.limit(0)))} == {
        (0, 0, 0)
    }


def test_handles_conflicting_columns_and_empty_input(spark):
    docs = with_conflicting_columns(
        documents(spark, [(1, random_prose(1)), (2, None)]), "n_words", "kept"
    )

    result = records(apply_policy(with_quality_metrics(docs)).orderBy("doc_id"))

    assert_preserves_conflicting_columns(result)
    assert [(row["n_words"], row["kept"]) for row in result] == [(60, True), (0, False)]
    assert records(filter_documents(docs)) == records(docs.filter("doc_id = 1"))
    assert filter_documents(documents(spark, [])).isEmpty()


def test_filter_tokenizes_once_without_shuffle_or_python_udf(spark, sample_dir):
    plan = physical_plan(filter_documents(read_documents(spark, sample_dir)))
    assert plan.count(r"\S+") == 1
    assert not re.search("Exchange|Python", plan)


def test_report_matches_sql_and_quality_labels(spark, sample_dir):
    verdicts = quality_verdicts(spark, sample_dir)
    assert_matches_sql(
        verdicts.select("doc_id", *METRIC_COLUMNS),
        sample_dir,
        sql.BASE_QUALITY_MEASURES,
    )

    labels = spark.read.parquet(f"{sample_dir}/labels.parquet")
    label_pairs = collect_sorted_rows(
        verdicts.filter("not base_failed").join(labels, "doc_id"), "kept", "quality"
    )
    assert sum(is_kept == label for is_kept, label in label_pairs) > 0.98 * len(
        label_pairs
    )
