"""Tests for the handoff jobs. All files and responses are synthetic; some are deliberately malformed."""

import pytest

from tests.support.comparison import read_csv_rows, collect_sorted_rows
from tests.support.tables import (
    ENTITY_FILE_HEADER,
    MONDAY,
    TUESDAY,
    WEDNESDAY,
    at,
    day_hash,
    make_landed_file,
    make_post_file,
    make_response,
    tweets,
    write_table,
)
from wardtalk.plans.handoff import chain, delivery, entities, export, sentiment, sql
from wardtalk.sources.storage import list_names
from wardtalk.sources.tables import table_path


def test_writes_one_folder_per_model_and_overwrites_on_rerun(
    spark, make_tables, output_dir
):
    def run(body):
        entities.extract_entities_daily(
            spark,
            make_tables(post_files=[make_post_file(1, body)]),
            output_dir,
            models=["ner_diseases", "ner_posology"],
            export_folders={"ner_diseases": "client/diseases"},
        )
        exports = ("client%2Fdiseases", "ner_posology")
        folders = [
            f"{output_dir}/entities/export={name}/batch_date={MONDAY}"
            for name in exports
        ]
        quarantine_df = spark.read.parquet(f"{output_dir}/entities_quarantine")
        return *[
            read_csv_rows(f, ENTITY_FILE_HEADER) for f in folders
        ], collect_sorted_rows(quarantine_df, "raw")

    assert run('IDs|Contents\n@ann|"Acute  ""asthma"": Zorvex"\nshort\n') == (
        [("@ann", "Acute  asthma: Zorvex", "Acute asthma", "Disease")],
        [("@ann", "Acute  asthma: Zorvex", "Zorvex", "DRUG")],
        [("short",)],
    )
    assert run("IDs|Contents\n@bob|10 mg\n") == (
        [],
        [("@bob", "10 mg", "10 mg", "STRENGTH")],
        [],
    )


@pytest.mark.parametrize(
    ("options", "message"),
    [
        ({"models": ["ner_genes"]}, "no model ner_genes"),
        ({"export_folders": {"ner_genes": "genes"}}, "isn't run"),
        (
            {"export_folders": {"ner_diseases": "ner_clinical"}},
            "share an export folder",
        ),
    ],
)
def test_rejects_invalid_models_and_export_folders(
    spark, make_tables, options, message
):
    with pytest.raises(ValueError, match=message):
        entities.extract_entities_daily(spark, make_tables(), **options)


def test_scheduled_run_selects_previous_day_comma_delimited_files_by_name(
    spark, make_tables, output_dir
):
    uploads = [
        make_post_file(1, 'IDs,Contents\n@ann,"a ""rash"""\n'),
        make_post_file(2, "IDs|Contents\n@pipe|rash\n"),
        make_post_file(3, "IDs,Contents\n@renamed,rash\n", file_name="monday.csv"),
        make_post_file(4, "IDs,Contents\n@late,rash\n", landed_at=at(MONDAY, 50)),
        make_post_file(5, "IDs,Contents\n@next_run,rash\n", TUESDAY),
    ]
    data_dir = make_tables(post_files=uploads)

    entities.extract_entities_by_day_hash(spark, data_dir, output_dir, run_day=TUESDAY)

    folder = f"{output_dir}/dated_entities"
    assert len(list_names(spark, folder)) == 3
    assert (
        read_csv_rows(f"{folder}/folder=20240213ner_diseases", ENTITY_FILE_HEADER) == []
    )
    assert read_csv_rows(
        f"{folder}/folder=20240213ner_clinical", ENTITY_FILE_HEADER
    ) == [("@ann", 'a "rash"', "rash", "PROBLEM")]
    quarantine_df = spark.read.parquet(f"{folder}_quarantine")
    assert collect_sorted_rows(quarantine_df, "file_id", "reason") == [
        (2, "missing_column")
    ]


def test_sentiment_uses_selected_model_and_writes_no_header(
    spark, make_tables, output_dir
):
    body = 'Contents|Sentiment\n"""Good"" | fine"|negative\n""""|\n |\n'
    data_dir = make_tables(post_files=[make_post_file(1, body)])
    negative_lexicon = [{"word": "fine", "polarity": -1}]
    write_table(table_path(data_dir, "gloomy"), "polarity_lexicon", negative_lexicon)
    folder = f"{output_dir}/sentiment/batch_date={MONDAY}"

    sentiment.score_sentiment_daily(spark, data_dir, output_dir)
    assert read_csv_rows(folder, None) == [
        (" ", "neutral"),
        ("Good | fine", "positive"),
    ]

    sentiment.score_sentiment_daily(spark, data_dir, output_dir, model="gloomy")
    assert read_csv_rows(folder, None) == [
        (" ", "neutral"),
        ("Good | fine", "negative"),
    ]


def test_pipeline_reruns_only_incomplete_or_stale_stages(
    spark, make_tables, output_dir, monkeypatch
):
    def raise_interrupted(self, days):
        raise InterruptedError

    def list_monday_files(*stages):
        return [
            list_names(spark, f"{output_dir}/chain/{s}/batch_date={MONDAY}")
            for s in stages
        ]

    responses = [make_response(1, tweets('Good: "zorvex"\n10 mg | daily'))]
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(chain.DailyChain, "extract", raise_interrupted)
        chain.collect_and_annotate(
            spark, make_tables(post_responses=responses), output_dir
        )
    files_before = list_monday_files("posts", "sentiment")
    assert all(files_before)

    responses.append(make_response(2, tweets("asthma"), TUESDAY))
    summary_df = chain.collect_and_annotate(
        spark, make_tables(post_responses=responses), output_dir
    )
    assert list_monday_files("posts", "sentiment") == files_before
    assert collect_sorted_rows(summary_df) == [
        (1, 0, MONDAY, 0, 3, 0, "positive"),
        (2, 0, TUESDAY, 1, 0, 1, "neutral"),
    ]

    files_before = list_monday_files("posts", "entities/export=ner_posology")
    empty_lexicon_dir = make_tables(post_responses=responses, polarity_lexicon=[])
    summary_df = chain.collect_and_annotate(spark, empty_lexicon_dir, output_dir)
    assert list_monday_files("posts", "entities/export=ner_posology") == files_before
    assert collect_sorted_rows(summary_df, "sentiment") == [("neutral",), ("neutral",)]


def test_delivery_writes_all_folders_and_clears_output_for_removed_input(
    spark, make_tables, output_dir
):
    file_name = f"{day_hash(MONDAY)}.csv"
    landed_files = [
        make_landed_file(
            f"a/{file_name}", 'Contents|IDs\n"""rash"", asthma"|@ann\n|@silent\nshort\n'
        ),
        make_landed_file(f"late/{file_name}", "IDs|Contents\n", TUESDAY),
        make_landed_file(f"comma/{file_name}", "IDs,Contents\n@bob,rash\n"),
        make_landed_file(f"renamed/copy of {file_name}", "IDs|Contents\n@bob|rash\n"),
    ]

    manifest_df = delivery.deliver_entity_folders(
        spark, make_tables(landed_files=landed_files), output_dir
    )

    chunk_counts = {"ner_clinical": 2, "ner_diseases": 1, "ner_posology": 0}
    assert collect_sorted_rows(manifest_df) == [
        *[
            (MONDAY, model, f"20240213{model}", 2, 2, count)
            for model, count in chunk_counts.items()
        ],
        *[(TUESDAY, model, f"20240214{model}", 0, 0, 0) for model in chunk_counts],
    ]
    folder = f"{output_dir}/delivery/folder=20240213ner_diseases"
    delivery.deliver_entity_folders(spark, make_tables(), output_dir, [WEDNESDAY])
    assert read_csv_rows(folder, ENTITY_FILE_HEADER) == [
        ("@ann", "rash, asthma", "asthma", "Disease")
    ]
    quarantine_path = f"{output_dir}/delivery_quarantine"
    reasons = collect_sorted_rows(spark.read.parquet(quarantine_path), "reason")
    assert reasons == [("field_count",), ("missing_column",)]

    delivery.deliver_entity_folders(spark, make_tables(), output_dir, [TUESDAY])
    assert read_csv_rows(folder, ENTITY_FILE_HEADER) == []
    assert spark.read.parquet(quarantine_path).isEmpty()
    assert (
        collect_sorted_rows(
            spark.read.parquet(f"{output_dir}/delivery_manifest"), "chunks"
        )
        == [(0,)] * 6
    )
