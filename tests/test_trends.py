import pytest

from carelens.plans import trends
from tests.support import assert_same_rows, duck, rows_of_duck, rows_of_spark

CASES = [
    (trends.deaths_trend_report, trends.DEATHS_TREND_REPORT_SQL),
    (trends.deaths_by_state_year, trends.DEATHS_BY_STATE_YEAR_SQL),
    (trends.dedupe_mortality_records, trends.DEDUPE_MORTALITY_RECORDS_SQL),
    (trends.issuers_trend_report, trends.ISSUERS_TREND_REPORT_SQL),
    (trends.issuers_by_state_year, trends.ISSUERS_BY_STATE_YEAR_SQL),
    (trends.claims_by_year, trends.CLAIMS_BY_YEAR_SQL),
    (trends.claims_monthly_series, trends.CLAIMS_MONTHLY_SERIES_SQL),
    (trends.claims_cost_by_primary_coverage, trends.CLAIMS_COST_BY_PRIMARY_COVERAGE_SQL),
    (trends.claims_denial_rate, trends.CLAIMS_DENIAL_RATE_SQL),
    (trends.mortality_rate_by_state, trends.MORTALITY_RATE_BY_STATE_SQL),
    (trends.issuer_entry_exit, trends.ISSUER_ENTRY_EXIT_SQL),
    (trends.claims_per_insured_person, trends.CLAIMS_PER_INSURED_PERSON_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf0.01", "odd"])
def test_matches_reference_sql(spark, sf001, odd, job, sql, which):
    root = sf001 if which == "sf0.01" else odd
    got = job(spark, root)
    assert_same_rows(rows_of_spark(got), rows_of_duck(duck(root), sql), got.columns)
