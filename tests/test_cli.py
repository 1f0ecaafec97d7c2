"""All posts and responses in these tests are synthetic."""

import inspect
import json
from pathlib import Path

import pytest

from tests.support.comparison import read_csv_rows, collect_sorted_rows
from tests.support.tables import (
    ENTITY_FILE_HEADER,
    LOOKUP_TABLES,
    MONDAY,
    TUESDAY,
    day_hash,
    post,
    tweets,
    write_table,
)
from wardtalk import cli
from wardtalk.functions.days import utc_today, utc_yesterday
from wardtalk.sources.tables import table_path


def parse_options(command_line):
    return vars(cli.build_parser().parse_args(f"{command_line} --data-dir in".split()))


def test_scheduled_jobs_default_to_todays_run():
    daily_command = "collect_daily_run --output-dir out"
    hash_command = "extract_entities_by_day_hash"
    assert parse_options(daily_command)["days"] == [utc_yesterday()]
    assert parse_options(f"{daily_command} --days 2024-02-12")["days"] == [MONDAY]
    assert parse_options(f"{daily_command} --all-days")["days"] is None
    assert parse_options(f"{hash_command} --output-dir out")["run_day"] == utc_today()


def test_reports_default_to_all_days():
    options = parse_options("top_entities --places 3")
    assert (options["days"], options["places"]) == (None, 3)


@pytest.mark.parametrize(
    "command_line",
    [
        "collect_posts",
        "collect_posts --output-dir out --days 2024-02-12 --all-days",
        "extract_entities_daily --output-dir out --export-folders diseases",
    ],
)
def test_rejects_incomplete_or_conflicting_options(command_line):
    with pytest.raises(SystemExit):
        parse_options(command_line)


def is_scheduled(job):
    parameters = inspect.signature(job).parameters
    required = [
        name for name, param in parameters.items() if param.default is param.empty
    ]
    return {"output_dir", "days"} <= set(parameters) and required == [
        "spark",
        "data_dir",
    ]


@pytest.mark.parametrize("job", list(filter(is_scheduled, cli.find_jobs().values())))
def test_scheduled_job_handles_empty_input(spark, make_tables, output_dir, job):
    assert job(spark, make_tables(entity_lexicon=[]), output_dir, [MONDAY]).isEmpty()


def test_readme_lists_every_job():
    readme = (Path(__file__).parents[1] / "README.md").read_text(encoding="utf-8")
    assert [name for name in cli.find_jobs() if f"`{name}`" not in readme] == []


def test_end_to_end_pipeline_writes_entity_and_sentiment_files(spark, tmp_path):
    data_dir = tmp_path
    out_dir = tmp_path / "out"
    landing_dir = tmp_path / "landing"
    for name, rows in LOOKUP_TABLES.items():
        write_table(table_path(str(data_dir), name), name, rows)
    response_path = (
        landing_dir / "posts" / "account_id=7" / f"batch_date={MONDAY}" / "pull.json"
    )
    response_path.parent.mkdir(parents=True)
    response_path.write_text(
        json.dumps(tweets('Awful "rash",\nagain | today'), indent=2)
    )
    csv_args = (
        f"--csv-path {out_dir}/posts/file_name={day_hash(MONDAY)}.csv --day {MONDAY}"
    )

    for command_line in (
        f"ingest_landed_files --landing-dir {landing_dir} --output-dir {data_dir} --days {MONDAY}",
        f"collect_posts --output-dir {out_dir} --days {MONDAY}",
        f"extract_entities_from_csv --output-dir {out_dir} {csv_args} --export-folders ner_clinical=c",
        f"score_sentiment_from_csv --output-dir {out_dir} {csv_args} --result {out_dir}/result",
        f"deliver_entity_folders --output-dir {out_dir} --collector-dir {out_dir} --run-days {TUESDAY}",
    ):
        cli.main(f"{command_line} --data-dir {data_dir}".split())

    text = "Awful rash,\nagain | today"
    chunks = read_csv_rows(
        f"{out_dir}/entities/export=c/batch_date={MONDAY}", ENTITY_FILE_HEADER
    )
    assert chunks == [("@ann", text, "rash", "PROBLEM")]
    assert (
        read_csv_rows(
            f"{out_dir}/delivery/folder=20240213ner_clinical", ENTITY_FILE_HEADER
        )
        == chunks
    )
    assert read_csv_rows(f"{out_dir}/sentiment/batch_date={MONDAY}", None) == [
        (text, "negative")
    ]
    assert collect_sorted_rows(
        spark.read.parquet(f"{out_dir}/result"), "sentiment"
    ) == [("negative",)]


def test_stream_processes_one_file_per_batch(
    spark, make_tables, tmp_path_factory, output_dir
):
    inbox = tmp_path_factory.mktemp("inbox")
    write_table(f"{inbox}/1.parquet", "posts", [post(1, "good")] * 1000)
    write_table(f"{inbox}/2.parquet", "posts", [post(1, "good"), post(2, "awful")])
    write_table(f"{inbox}/3.parquet", "posts", [])

    dir_args = f"--data-dir {make_tables()} --inbox {inbox} --output-dir {output_dir}"
    cli.main(f"stream post_sentiment {dir_args} --files-per-batch 1".split())

    output_df = spark.read.parquet(f"{output_dir}/post_sentiment/sentiment")
    assert collect_sorted_rows(output_df, "post_id", "sentiment") == [
        (1, "positive"),
        (2, "negative"),
    ]
