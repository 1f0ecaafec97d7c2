"""Tests that a rerun clears output for requested days whose input was removed. All input is synthetic."""

from pathlib import Path

import pyarrow.parquet as pq
import pytest

from tests.support.tables import (
    MONDAY,
    TUESDAY,
    day_hash,
    make_link,
    make_person,
    post,
    make_post_file,
    make_response,
    tweet,
)
from wardtalk.plans.archive.annotation import annotate_posts
from wardtalk.plans.collection import collectors, strict
from wardtalk.plans.handoff import chain, entities, sentiment
from wardtalk.plans.reports.entities import approx_entity_reach

# Monday's output folders are named by batch date, day hash or run date (Tuesday).
MONDAY_PATH_MARKERS = (
    f"batch_date={MONDAY}",
    day_hash(MONDAY),
    day_hash(MONDAY, "_urls"),
)
RUN_PATH_MARKERS = (f"run_day={TUESDAY}", "folder=20240213")


def make_input_tables(*days) -> dict:
    """Build input tables with a mix of valid and invalid records for each day."""
    bodies = {
        "post_responses": {
            "tweets": [tweet("good rash"), tweet("x", stakeholder_categories=[{}])]
        },
        "people_responses": {"influencers": [make_person("Ann"), {}]},
        "link_responses": {"urls": [make_link("u")]},
    }
    uploads = ["IDs|Contents\n@ann|rash\nshort", "IDs,Contents\n@ann,rash"]
    tables = {
        name: [
            make_response(10 * d.day + n, b, d)
            for d in days
            for n, b in enumerate([body, "<html>"])
        ]
        for name, body in bodies.items()
    }
    return tables | {
        "post_files": [
            make_post_file(10 * day.day + n, body, day)
            for day in days
            for n, body in enumerate(uploads)
        ],
        "posts": [post(day.day, "rash", day) for day in days],
    }


def list_non_empty_files(folder: str) -> set[str]:
    def has_rows(part_file: Path) -> bool:
        if part_file.suffix == ".parquet":
            return pq.read_metadata(part_file).num_rows > 0
        header_lines = 0 if part_file.parent.parent.name == "sentiment" else 1
        return len(part_file.read_text().splitlines()) > header_lines

    return {
        str(part_file)
        for part_file in Path(folder).rglob("part-*")
        if has_rows(part_file)
    }


@pytest.mark.parametrize(
    ("job", "monday"),
    [
        (collectors.collect_daily_run, [MONDAY]),
        (strict.collect_links_strict, [MONDAY]),
        (entities.extract_entities_daily, [MONDAY]),
        (entities.extract_entities_by_day_hash, TUESDAY),
        (sentiment.score_sentiment_daily, [MONDAY]),
        (chain.collect_and_annotate, [MONDAY]),
        (annotate_posts, [MONDAY]),
        (approx_entity_reach, [MONDAY]),
    ],
)
def test_rerun_clears_only_the_day_with_removed_input(
    spark, make_tables, output_dir, job, monday
):
    job(spark, make_tables(**make_input_tables(MONDAY, TUESDAY)), output_dir)
    files_before = list_non_empty_files(output_dir)
    monday_files = {
        path
        for path in files_before
        if any(m in path for m in MONDAY_PATH_MARKERS + RUN_PATH_MARKERS)
    }

    result_df = job(
        spark, make_tables(**make_input_tables(TUESDAY)), output_dir, monday
    )

    assert result_df.isEmpty()
    assert set() < monday_files < files_before
    assert list_non_empty_files(output_dir) == files_before - monday_files
