import pytest

from carelens.plans import premiums
from tests.support import assert_same_rows, duck, rows_of_duck, rows_of_spark

CASES = [
    (premiums.premium_age_band_report, premiums.PREMIUM_AGE_BAND_REPORT_SQL),
    (premiums.market_metal_report, premiums.MARKET_METAL_REPORT_SQL),
    (premiums.metal_tier_counts, premiums.METAL_TIER_COUNTS_SQL),
    (premiums.rating_area_summary, premiums.RATING_AREA_SUMMARY_SQL),
    (premiums.plan_finder, premiums.PLAN_FINDER_SQL),
    (premiums.policy_trend, premiums.POLICY_TREND_SQL),
    (premiums.rate_preview, premiums.RATE_PREVIEW_SQL),
    (premiums.premium_affordability_by_state, premiums.PREMIUM_AFFORDABILITY_BY_STATE_SQL),
    (premiums.market_metal_exact, premiums.MARKET_METAL_EXACT_SQL),
    (premiums.premium_change_by_state, premiums.PREMIUM_CHANGE_BY_STATE_SQL),
    (premiums.premium_spread_by_rating_area, premiums.PREMIUM_SPREAD_BY_RATING_AREA_SQL),
    (premiums.premium_by_issuer, premiums.PREMIUM_BY_ISSUER_SQL),
    (premiums.issuer_market_concentration, premiums.ISSUER_MARKET_CONCENTRATION_SQL),
    (premiums.premium_rate_gap_by_age, premiums.PREMIUM_RATE_GAP_BY_AGE_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf0.01", "odd"])
def test_matches_reference_sql(spark, sf001, odd, job, sql, which):
    root = sf001 if which == "sf0.01" else odd
    got = job(spark, root)
    assert_same_rows(rows_of_spark(got), rows_of_duck(duck(root), sql), got.columns)
