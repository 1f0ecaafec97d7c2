import pytest

from tests.support.comparison import assert_matches_sql
from wardtalk.plans.archive.backfill import backfill_entities
from wardtalk.plans.reports import drugs, sql

REFERENCE_QUERIES = {
    drugs.drug_share_of_voice: sql.DRUG_SHARES,
    drugs.drug_problem_signals: sql.DRUG_PROBLEM_SIGNALS,
    drugs.drug_switches: sql.DRUG_SWITCHES,
}


@pytest.fixture(scope="module")
def backfill_dir(spark, odd_sample_dir, tmp_path_factory) -> str:
    folder = str(tmp_path_factory.mktemp("backfill"))
    backfill_entities(spark, odd_sample_dir, folder, days_per_step=100)
    return folder


@pytest.mark.parametrize("report", REFERENCE_QUERIES)
def test_drug_reports_from_stored_chunks_match_sql(
    spark, odd_sample_dir, backfill_dir, report
):
    report_df = report(spark, odd_sample_dir, backfill_dir=backfill_dir)
    assert_matches_sql(report_df, odd_sample_dir, REFERENCE_QUERIES[report])
