import pytest

from carelens.plans import coverage
from tests.support import assert_same_rows, duck, rows_of_duck, rows_of_spark

CASES = [
    (coverage.insured_percent_by_state, coverage.INSURED_PERCENT_BY_STATE_SQL),
    (coverage.split_national_totals, coverage.SPLIT_NATIONAL_TOTALS_SQL),
    (coverage.suppress_unreliable_shares, coverage.SUPPRESS_UNRELIABLE_SHARES_SQL),
    (coverage.reconcile_coverage_shares, coverage.RECONCILE_COVERAGE_SHARES_SQL),
    (coverage.attach_state_codes, coverage.ATTACH_STATE_CODES_SQL),
    (coverage.insured_trend_national, coverage.INSURED_TREND_NATIONAL_SQL),
    (coverage.state_insured_trend, coverage.STATE_INSURED_TREND_SQL),
    (coverage.insured_state_map, coverage.INSURED_STATE_MAP_SQL),
    (coverage.stack_cohort_shares, coverage.STACK_COHORT_SHARES_SQL),
    (coverage.coverage_gap_by_cohort, coverage.COVERAGE_GAP_BY_COHORT_SQL),
    (coverage.load_coverage_shares, coverage.LOAD_COVERAGE_SHARES_SQL),
    (coverage.load_state_indicators, coverage.LOAD_STATE_INDICATORS_SQL),
    (coverage.age_distribution_pie, coverage.AGE_DISTRIBUTION_PIE_SQL),
    (coverage.state_profile_page, coverage.STATE_PROFILE_PAGE_SQL),
    (coverage.primary_coverage_assignment, coverage.PRIMARY_COVERAGE_ASSIGNMENT_SQL),
    (coverage.coverage_shares_from_responses, coverage.COVERAGE_SHARES_FROM_RESPONSES_SQL),
    (coverage.coverage_by_age_group, coverage.COVERAGE_BY_AGE_GROUP_SQL),
    (coverage.coverage_change_by_income, coverage.COVERAGE_CHANGE_BY_INCOME_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf0.01", "odd"])
def test_matches_reference_sql(spark, sf001, odd, job, sql, which):
    root = sf001 if which == "sf0.01" else odd
    got = job(spark, root)
    assert_same_rows(rows_of_spark(got), rows_of_duck(duck(root), sql), got.columns)
