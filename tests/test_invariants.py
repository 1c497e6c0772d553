"""Properties that must hold whatever the data: shares add up, funnels never rise, and
partitioning never changes a result."""

import pytest
from pyspark.sql import functions as F

from carelens.functions.text import whole_number
from carelens.plans import coverage, events, premiums


def test_tier_shares_add_up_to_100(spark, sf001):
    total = sum(r["pct_of_total"] for r in premiums.metal_tier_counts(spark, sf001).collect())
    assert total == pytest.approx(100.0)


def test_funnel_never_rises(spark, odd):
    users = [r["users"] for r in events.funnel_by_user(spark, odd).orderBy("step").collect()]
    assert len(users) == 3 and users == sorted(users, reverse=True)


def test_respondent_shares_add_up_to_one(spark, odd):
    df = coverage.coverage_shares_from_responses(spark, odd)
    sums = df.groupBy("survey_year", "state_code").agg(F.sum("share").alias("s")).collect()
    assert sums and all(r["s"] == pytest.approx(1.0) for r in sums)


def test_stack_tops_equal_day_totals(spark, sf001):
    df = events.stacked_series(spark, sf001)
    tops = df.groupBy("day").agg(F.max("upper").alias("top"), F.sum("events").alias("total")).collect()
    assert len(tops) == 91 and all(r["top"] == r["total"] for r in tops)


@pytest.mark.parametrize("parts", [1, 7])
def test_repartitioning_changes_nothing(spark, sf001, parts):
    cur = premiums.current_quotes(spark, sf001, ["plan_year", "age", "tobacco_premium"])
    rates = cur.select("plan_year", whole_number("age").alias("age"), F.col("tobacco_premium").alias("premium"))
    base = sorted(tuple(r) for r in premiums.premium_change_by_age(rates).collect())
    moved = sorted(tuple(r) for r in premiums.premium_change_by_age(rates.repartition(parts)).collect())
    assert [r[:2] for r in base] == [r[:2] for r in moved]
    for a, b in zip(base, moved):
        assert a[2:] == pytest.approx(b[2:])
