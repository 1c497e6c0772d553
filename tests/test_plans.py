"""Plan shape: work stays on the JVM, and filters and column pruning reach the scan."""

import pytest
from pyspark.sql import functions as F

from carelens.functions.text import whole_number
from carelens.plans import coverage, events, premiums, quality, trends

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "PythonUDF", "ExistingRDD", "FlatMapGroupsInPandas",
                "MapInPandas", "PythonMapInArrow")

LAZY_JOBS = [
    premiums.metal_tier_counts, premiums.rating_area_summary, premiums.plan_finder, premiums.policy_trend,
    premiums.rate_preview, premiums.premium_affordability_by_state, premiums.market_metal_exact,
    coverage.insured_percent_by_state, coverage.suppress_unreliable_shares, coverage.reconcile_coverage_shares,
    coverage.insured_trend_national, coverage.state_insured_trend, coverage.stack_cohort_shares,
    coverage.coverage_gap_by_cohort, coverage.load_state_indicators, coverage.age_distribution_pie,
    coverage.state_profile_page, coverage.primary_coverage_assignment, coverage.coverage_shares_from_responses,
    trends.deaths_by_state_year, trends.issuers_trend_report, trends.issuers_by_state_year, trends.claims_by_year,
    trends.claims_monthly_series, trends.claims_cost_by_primary_coverage, quality.rate_quality_report,
    quality.review_metal_summary, events.event_count, events.event_sum, events.event_average,
    events.event_median_approx, events.event_count_unique, events.event_count_unique_approx,
    events.event_select_unique, events.event_series, events.stacked_series, events.top_event_groups,
    events.funnel_by_user, events.events_within_radius, events.events_in_timeframe, events.events_recent_window,
    events.filter_event_properties, events.extract_event_properties, events.map_device_labels,
    events.device_error_rate, events.purchase_cost_by_state, events.late_arrival_audit,
    events.sensor_hourly_means, premiums.premium_change_by_state, premiums.premium_spread_by_rating_area,
    premiums.premium_by_issuer, premiums.issuer_market_concentration, coverage.coverage_change_by_income,
    trends.claims_denial_rate, trends.mortality_rate_by_state, trends.issuer_entry_exit,
    trends.claims_per_insured_person, events.late_data_effect, premiums.premium_rate_gap_by_age,
]


def plan_text(df) -> str:
    spark = df.sparkSession
    spark.conf.set("spark.sql.maxMetadataStringLength", "100000")
    try:
        return df._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.unset("spark.sql.maxMetadataStringLength")


@pytest.mark.parametrize("job", LAZY_JOBS, ids=[j.__name__ for j in LAZY_JOBS])
def test_no_python_in_plan(spark, sf001, job):
    text = plan_text(job(spark, sf001))
    assert not [n for n in PYTHON_NODES if n in text], text


def test_time_range_reaches_the_scan(spark, sf001):
    text = plan_text(events.events_in_timeframe(spark, sf001))
    assert "PushedFilters: [IsNotNull(ts), GreaterThanOrEqual(ts," in text
    assert "LessThan(ts," in text
    assert "ReadSchema: struct<event_id:bigint,collection:string,ts:timestamp>" in text


def test_collection_filter_reaches_the_scan(spark, sf001):
    text = plan_text(events.filter_event_properties(spark, sf001))
    assert "EqualTo(collection,user_actions)" in text
    assert "GreaterThan(user.age,50)" in text


def test_reports_read_only_their_columns(spark, sf001):
    cur = premiums.current_quotes(spark, sf001, ["plan_year", "age", "tobacco_premium"])
    rates = cur.select("plan_year", whole_number("age").alias("age"), F.col("tobacco_premium").alias("premium"))
    text = plan_text(premiums.premium_change_by_age(rates))
    assert ("ReadSchema: struct<quote_id:bigint,plan_year:int,age:string,tobacco_premium:decimal(12,2),"
            "loaded_at:timestamp>") in text


def test_current_quotes_shuffle_once_on_the_key(spark, sf001):
    text = plan_text(premiums.rating_area_summary(spark, sf001))
    assert "hashpartitioning(quote_id" in text
    assert "partial_max_by" in text
