from itertools import pairwise

import pytest

from tests.support.comparison import (
    as_tuples,
    read_csv_rows,
    collect_sorted_rows,
    run_sql,
)
from tests.support.tables import ENTITY_FILE_HEADER, MONDAY, make_df, make_post_file
from wardtalk.learning.pretrained import pretrained_entities
from wardtalk.learning.taggers import learned_entities, merge_bio_tags, train_taggers

HELD_OUT_SPANS_SQL = """
SELECT DISTINCT annotation_id, span.first_char, span.last_char, model_name, span.metadata['entity']
FROM (SELECT *, unnest(ner_chunk) AS span FROM annotated_posts WHERE fold = 'test')
"""
HELD_OUT_TEXTS_SQL = """
SELECT annotation_id, contents, ner_chunk IS NOT NULL FROM annotated_posts WHERE fold = 'test'
"""


def test_taggers_meet_f1_threshold_on_held_out_spans(spark, odd_sample_dir, output_dir):
    spans = collect_sorted_rows(learned_entities(spark, odd_sample_dir, output_dir))

    texts_by_id = {
        row[0]: row[1:]
        for row in as_tuples(run_sql(odd_sample_dir, HELD_OUT_TEXTS_SQL))
    }
    assert all(
        texts_by_id[row_id][0][first : last + 1] == chunk
        for row_id, first, last, _, chunk, _ in spans
    )
    assert all(
        prev[0] != curr[0] or prev[2] < curr[1] for prev, curr in pairwise(spans)
    )

    gold = {
        span
        for span in as_tuples(run_sql(odd_sample_dir, HELD_OUT_SPANS_SQL))
        if None not in span
    }
    predicted = {(*span[:4], span[5]) for span in spans if texts_by_id[span[0]][1]}
    f1_by_model = dict(
        collect_sorted_rows(
            spark.read.json(f"{output_dir}/taggers/held_out"), "model_name", "f1"
        )
    )
    assert len(f1_by_model) == 3
    for model_name, reported_f1 in f1_by_model.items():
        pred_spans, gold_spans = (
            {s for s in span_set if s[3] == model_name}
            for span_set in (predicted, gold)
        )
        assert reported_f1 == pytest.approx(
            2 * len(pred_spans & gold_spans) / (len(pred_spans) + len(gold_spans))
        )
        assert reported_f1 >= 0.7


def test_inside_tag_without_begin_tag_starts_new_chunk(spark):
    tags = ["I-X", "I-X", "B-X", "I-Y", "O", "I-Y"]
    rows = [(1, "m", n, 2 * n, 2 * n, f" {n}", tag) for n, tag in enumerate(tags)]
    token_schema = "token_no int, first_char int, last_char int, spaced string"
    tagged_df = make_df(
        spark, f"id int, model_name string, {token_schema}, label string", rows
    )

    assert collect_sorted_rows(
        merge_bio_tags(tagged_df, ["id"]),
        "first_char",
        "last_char",
        "chunk",
        "ner_label",
    ) == [
        (0, 2, "0 1", "X"),
        (4, 4, "2", "X"),
        (6, 6, "3", "Y"),
        (10, 10, "5", "Y"),
    ]


def test_daily_job_tags_unseen_drug_with_saved_neural_model(
    spark, make_tables, output_dir
):
    span = {
        "first_char": 5,
        "last_char": 10,
        "result": "zorvex",
        "metadata": {"entity": "DRUG"},
    }
    annotated_post = (1, "ner_posology", "train", None, "take zorvex now", [span])
    data_dir = make_tables(
        annotated_posts=[annotated_post],
        post_files=[make_post_file(1, "IDs|Contents\n@ann|take melabin now\n")],
        word_vectors=[(drug, [1.0] * 8) for drug in ("zorvex", "melabin")],
    )
    model_dir = f"{output_dir}/taggers"

    train_taggers(spark, data_dir, model_dir, neural=True)
    pretrained_entities(spark, data_dir, model_dir, output_dir, models=["ner_posology"])

    partition_dir = f"{output_dir}/entities/export=ner_posology/batch_date={MONDAY}"
    assert read_csv_rows(partition_dir, ENTITY_FILE_HEADER) == [
        ("@ann", "take melabin now", "melabin", "DRUG")
    ]
