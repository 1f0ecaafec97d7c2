"""Tests for naive Bayes models that are too large to broadcast. All texts are synthetic."""

import re

import pytest

from tests.support.comparison import collect_sorted_rows
from wardtalk.learning.term_bayes import fit_term_bayes, predict_by_terms
from wardtalk.operators.joins import BROADCAST_LIMIT_SETTING
from wardtalk.sources.partitions import TEXT_PER_TASK_SETTING

LABELS = ("Patient", "Doctor")
LABEL_PHRASES = ("my pain today", "the trial today")
EXAMPLES = [(LABELS[i % 2], f"{LABEL_PHRASES[i % 2]} rare{i}") for i in range(2000)]
# Covers predictions driven by common terms, by rare terms, and by their combined scores.
CASES = [
    ("my pain", "Patient"),
    ("the trial unseen", "Doctor"),
    ("today rare1000", "Patient"),
    ("today rare1001", "Doctor"),
    ("pain rare1001", "Patient"),
    ("pain " + " ".join(f"rare{i}" for i in range(1001, 1021, 2)), "Doctor"),
]


@pytest.fixture(scope="module")
def model_dir(spark, tmp_path_factory) -> str:
    path = str(tmp_path_factory.mktemp("model"))
    fit_term_bayes(spark.createDataFrame(EXAMPLES, "label string, text string"), path)
    return path


@pytest.fixture
def texts(spark):
    rows = enumerate([*(text for text, _ in CASES), "unseen", " ", None])
    return spark.createDataFrame(list(rows), "post_id bigint, text string")


@pytest.mark.parametrize("limit", [0, 1000], ids=["no_term_fits", "common_terms_fit"])
def test_predictions_match_broadcast_model(spark, model_dir, texts, configure, limit):
    expected = collect_sorted_rows(predict_by_terms(spark, texts, model_dir))
    assert [label for _, label in expected[: len(CASES)]] == [
        label for _, label in CASES
    ]

    configure(BROADCAST_LIMIT_SETTING, limit)

    assert collect_sorted_rows(predict_by_terms(spark, texts, model_dir)) == expected


def test_score_aggregation_bounds_partition_size_and_avoids_shuffle_by_label(
    spark, model_dir, texts, configure, capsys
):
    configure(BROADCAST_LIMIT_SETTING, 1000)
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    configure(TEXT_PER_TASK_SETTING, 10)

    predict_by_terms(spark, texts, model_dir).explain()

    plan = capsys.readouterr().out
    assert not re.search(r"Exchange hashpartitioning\(.*label_id", plan)
    partition_counts = re.findall(
        r"Exchange hashpartitioning\(post_id#\w+, (\d+)\)", plan
    )
    assert min(map(int, partition_counts)) > int(
        spark.conf.get("spark.sql.shuffle.partitions")
    )
