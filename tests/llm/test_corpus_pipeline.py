import corpus_pipeline
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    random_prose,
    with_conflicting_columns,
    write_documents,
)
from tests.support.comparison import collect_sorted_rows
from wardtalk.llm.corpus import read_documents

FOOTER = "home\nabout us\ncontact"


def test_pipeline_chains_stages_and_skips_completed_stages_on_rerun(
    spark, tmp_path, output_dir, monkeypatch
):
    texts = {
        1: f"{random_prose(1)}\n{FOOTER}",
        2: f"{random_prose(2)}\n{FOOTER}",
        3: f"{random_prose(1)}\n{FOOTER}",
        4: f"{random_prose(2)} more",
        # Fake credential, used only for this test.
        5: f"{random_prose(5)} password: made-up-value",
        6: random_prose(6).upper(),
        7: random_prose(7, 50_000),
        None: random_prose(8),
    }
    rows = [*texts.items(), (5, texts[5]), *enumerate(EDGE_CASE_TEXTS, start=20)]
    data_dir = write_documents(tmp_path, rows)

    packed_rows = collect_sorted_rows(
        corpus_pipeline.run(spark, data_dir, output_dir), "doc_id", "piece"
    )

    def read_stage_output(stage_dir: str) -> list[tuple]:
        stage_df = spark.read.parquet(f"{output_dir}/{stage_dir}")
        assert stage_df.dtypes == read_documents(spark, data_dir).dtypes
        stage_rows = collect_sorted_rows(stage_df, "doc_id", "text", "n_chars")
        assert all(n_chars == len(text) for _, text, n_chars in stage_rows)
        return [(doc_id, text) for doc_id, text, _ in stage_rows]

    assert read_stage_output("1_quality_rules") == [
        (n, texts[n]) for n in (None, 1, 2, 3, 4, 5, 5, 7)
    ]
    texts[2] = random_prose(2)
    assert read_stage_output("2_line_dedup") == [
        (n, texts[n]) for n in (None, 1, 2, 4, 5, 5, 7)
    ]
    assert read_stage_output("3_jaccard_join") == [
        (n, texts[n]) for n in (None, 1, 2, 5, 7)
    ]
    texts[5] = f"{random_prose(5)} password: [REDACTED]"
    assert read_stage_output("4_secret_scans") == [
        (n, texts[n]) for n in (None, 1, 2, 5, 7)
    ]
    assert packed_rows[:6] == [(None, 0), (1, 0), (2, 0), (5, 0), (7, 0), (7, 1)]

    stubbed_stages = [(name, None) for name, _ in corpus_pipeline.STAGES]
    monkeypatch.setattr(corpus_pipeline, "STAGES", stubbed_stages)
    assert (
        collect_sorted_rows(
            corpus_pipeline.run(spark, data_dir, output_dir), "doc_id", "piece"
        )
        == packed_rows
    )


def test_stages_handle_edge_case_rows_and_conflicting_columns(spark, tmp_path):
    data_dir = write_documents(
        tmp_path, [*enumerate(EDGE_CASE_TEXTS), (3, "one"), (None, None)]
    )
    output_columns = ("kept", "n_removed_lines", "length")
    docs = with_conflicting_columns(read_documents(spark, data_dir), *output_columns)

    results = [stage(spark, docs, data_dir) for _, stage in corpus_pipeline.STAGES]

    assert [result.columns for result in results[:-1]] == [
        corpus_pipeline.DOCUMENT_COLUMNS
    ] * 4
    assert [len(collect_sorted_rows(result)) for result in results] == [
        0,
        10,
        6,
        10,
        10,
    ]


def test_empty_corpus(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_documents(tmp_path, [])).isEmpty()
