"""Hand-built cases for operators whose answer is easy to state."""

import random
import statistics
from datetime import datetime, timezone

import pytest
from pyspark.sql import functions as F

from carelens.functions.categories import age_band
from carelens.functions.json import json_text_value
from carelens.functions.text import money_text, whole_number
from carelens.functions.time import recent_range, timeframe
from carelens.operators import events as ops
from carelens.operators.quantiles import exact_median
from carelens.operators.versions import latest_rows, merge_latest
from carelens.operators.windows import scale_by_group
from carelens.plans.premiums import metal_market_cells


def test_exact_median_rounds_match_brute_force(spark):
    rng = random.Random(7)
    rows = []
    for g, n in [("a", 1), ("b", 2), ("c", 101), ("d", 1000), ("e", 999), (None, 60)]:
        for _ in range(n):
            rows.append((g, float(rng.choice([rng.randint(0, 50), rng.random() * 1e6, -rng.random()]))))
    rows += [("d", 5.0)] * 300  # a heavily repeated value
    rows += [("f", None)]
    df = spark.createDataFrame(rows, "g string, v double")
    got = {r["g"]: (r["median_value"], r["valued_events"])
           for r in exact_median(df, ["g"], "v", buckets=4, finish_at=3).collect()}
    for g in ["a", "b", "c", "d", "e", None]:
        vals = [v for k, v in rows if k == g and v is not None]
        assert got[g][1] == len(vals)
        assert got[g][0] == pytest.approx(statistics.median(vals), rel=1e-12)
    assert "f" not in got


def test_exact_median_with_infinite_values_ends_in_few_rounds(spark):
    values = [float("-inf"), *map(float, range(101)), float("inf"), float("inf")]
    df = spark.createDataFrame([(v,) for v in values], "v double")
    got = exact_median(df, [], "v", buckets=8, finish_at=20, max_rounds=3).first()
    assert (got.median_value, got.valued_events) == (50.5, len(values))


def test_event_series_measures_fill_the_empty_buckets_of_every_group(spark):
    rows = [(1, "2024-01-05 00:00:00", "a", 1.0), (1, "2024-01-05 00:00:00", "a", 1.0), (2, "2024-01-06 00:00:00", "a", 5.0),
            (3, "2024-02-01 00:00:00", None, 7.0)]
    ev = spark.createDataFrame(rows, "event_id long, t string, g string, v double").selectExpr("*", "timestamp(t) AS ts")
    got = ops.event_series(ev, "month", datetime(2024, 1, 1).date(), datetime(2024, 3, 1).date(), by=["g"], target="v",
                           measures=["sum", "median", "distinct"])
    found = {(r.g, r.month.month): (r.events, r.total_value, r.median_value, r.unique_values) for r in got.collect()}
    assert found == {("a", 1): (2, 6.0, 3.0, 2), ("a", 2): (0, None, None, 0), (None, 1): (0, None, None, 0), (None, 2): (1, 7.0, 7.0, 1)}


def test_exact_median_even_count_interpolates(spark):
    df = spark.createDataFrame([(1.0,), (2.0,), (3.0,), (4.0,)], "v double")
    row = exact_median(df, [], "v").collect()[0]
    assert row["median_value"] == 2.5 and row["valued_events"] == 4


def test_latest_rows_keeps_newest_version(spark):
    t1, t2 = datetime(2016, 1, 1, tzinfo=timezone.utc), datetime(2016, 2, 1, tzinfo=timezone.utc)
    df = spark.createDataFrame([(1, t1, 10), (1, t2, 20), (1, t2, 20), (2, t1, 5)],
                               "k long, at timestamp, v int")
    got = {r["k"]: r["v"] for r in latest_rows(df, "k", "at", ["v"]).collect()}
    assert got == {1: 20, 2: 5}


def test_merge_latest_is_order_free_and_idempotent(spark):
    t = [datetime(2016, 1, d, tzinfo=timezone.utc) for d in (1, 2, 3)]
    a = spark.createDataFrame([(1, t[0], 1), (2, t[2], 2)], "k long, at timestamp, v int")
    b = spark.createDataFrame([(1, t[1], 3), (2, t[0], 4)], "k long, at timestamp, v int")
    ab = merge_latest(merge_latest(None, a, "k", "at"), b, "k", "at")
    ba = merge_latest(merge_latest(None, b, "k", "at"), a, "k", "at")
    again = merge_latest(ab, b, "k", "at")
    as_set = lambda df: sorted(tuple(r) for r in df.collect())
    naive = [x.replace(tzinfo=None) for x in t]
    assert as_set(ab) == as_set(ba) == as_set(again) == [(1, naive[1], 3), (2, naive[2], 2)]


def test_whole_number_and_bands(spark):
    df = spark.createDataFrame([(" 45",), ("45.0",), ("0-14",), ("64 and over",), ("3O",), ("60",),
                                ("19",), (None,)], "age string")
    got = [tuple(r) for r in df.select(whole_number("age").alias("a"),
                                       age_band(whole_number("age")).alias("b")).collect()]
    assert got == [(45, "40-49"), (None, None), (None, None), (None, None), (None, None), (60, "60+"),
                   (19, None), (None, None)]


def test_overlapping_market_cells(spark):
    df = spark.createDataFrame([("Expanded Bronze", "On/Off"), ("silver", "On"), ("Gold ", "Off Only"),
                                (None, "On")], "metal_level string, market_place string")
    got = [sorted((c["metal"], c["market"]) for c in r["c"])
           for r in df.select(metal_market_cells().alias("c")).collect()]
    assert got == [[("Bronze", "Off"), ("Bronze", "On")], [], [("Gold", "Off"), ("Gold", "On")], []]


def test_json_values_are_typed(spark):
    # Made-up property payloads for the test.
    df = spark.createDataFrame([('{"a": 52, "b": "true", "c": true, "d": 1.5, "e": "x"}',),
                                ('{"a": 52.5, "b": true}',), ("not json",), (None,)], "p string")
    got = [tuple(r) for r in df.select(
        json_text_value("p", "$.a", "int"), json_text_value("p", "$.b", "boolean"),
        json_text_value("p", "$.c", "boolean"), json_text_value("p", "$.d", "double"),
        json_text_value("p", "$.e", "string"), json_text_value("p", "$.a", "double")).collect()]
    assert got == [(52, None, True, 1.5, "x", 52.0), (None, True, None, None, None, 52.5),
                   (None,) * 6, (None,) * 6]


def test_money_text(spark):
    df = spark.createDataFrame([("$1,200.50",), ("412 per month",), ("n/a",), (" 99.9 ",), ("1.234",)],
                               "t string")
    got = [r[0] for r in df.select(money_text("t").cast("double")).collect()]
    assert got == [1200.5, 412.0, None, 99.9, None]


def test_scale_by_group_buckets(spark):
    df = spark.createDataFrame([(1, 0.0), (1, 5.0), (1, 10.0), (1, None), (2, 3.0), (2, 3.0)], "g int, v double")
    got = sorted(tuple(r) for r in scale_by_group(df, "v", ["g"]).select("g", "v", "scaled", "bucket").collect()
                 if r[1] is not None)
    assert got == [(1, 0.0, 0.0, 0), (1, 5.0, 0.5, 2), (1, 10.0, 1.0, 4), (2, 3.0, None, None),
                   (2, 3.0, None, None)]


def test_time_ranges():
    start, end = timeframe("2024-03-01T00:00:00+00:00")
    assert (end - start).days == 14 and start.isoformat().startswith("2024-02-16")
    lo, hi = recent_range("2024-03-15T12:00:00+00:00", 7, "days", include_current=False)
    assert lo.isoformat().startswith("2024-03-08T00:00") and hi.isoformat().startswith("2024-03-15T00:00")
    lo, hi = recent_range("2024-03-15T12:00:00+00:00", 1, "years", include_current=True)
    assert lo.isoformat().startswith("2024-01-01") and hi.hour == 12


def test_generic_band_and_cell_means_agree_with_reports(spark, sf001):
    from carelens.plans import premiums

    cur = premiums.current_quotes(spark, sf001, ["plan_year", "age", "metal_level", "market_place",
                                                 "tobacco_premium"])
    rates = cur.select("plan_year", whole_number("age").alias("age"), "metal_level", "market_place",
                       F.col("tobacco_premium").alias("premium"))
    bands = {(r["plan_year"], r["band"]): r["avg_premium"] for r in premiums.premium_by_age_band(rates).collect()}
    report = premiums.premium_change_by_age(rates).collect()
    assert len(bands) == 5 * rates.select("plan_year").distinct().count()
    for r in report:
        assert bands[(2016, r["band"])] == pytest.approx(r["avg_2016"]) if r["avg_2016"] is not None else True
        assert bands[(2017, r["band"])] == pytest.approx(r["avg_2017"]) if r["avg_2017"] is not None else True
    cells = {(r["plan_year"], r["metal"], r["market"]): r["quotes"]
             for r in premiums.premium_by_market_metal(rates).collect()}
    for r in premiums.compare_market_metal(rates).collect():
        assert cells[(2016, r["metal"], r["market"])] == r["quotes_2016"]
        assert cells[(2017, r["metal"], r["market"])] == r["quotes_2017"]


def test_generic_event_measures(spark):

    # Made-up events: one redelivered copy, a null value and a null group.
    t = lambda d, h: datetime(2024, 1, d, h, 30, tzinfo=timezone.utc)
    rows = [(1, "a", t(1, 0), 1.0), (1, "a", t(1, 0), 1.0), (2, "a", t(1, 0), 3.0), (3, "a", t(1, 2), None),
            (4, None, t(2, 5), 10.0), (5, "b", t(3, 1), 4.0)]
    ev = spark.createDataFrame(rows, "event_id long, g string, ts timestamp, value double")
    counts = {r["g"]: r["events"] for r in ops.event_count(ev, ["g"]).collect()}
    assert counts == {"a": 3, None: 1, "b": 1}
    sums = {r["g"]: (r["total_value"], r["valued_events"]) for r in ops.event_sum(ev, "value", ["g"]).collect()}
    assert sums["a"] == (4.0, 2)
    med = {r["g"]: r["median_value"] for r in ops.event_median(ev, "value", ["g"]).collect()}
    assert med == {"a": 2.0, None: 10.0, "b": 4.0}
    uniq = ops.event_count_unique(ev, "g", approx=True).collect()[0]["unique"]
    assert uniq == 2.0
    hours = ops.event_series(ev, "hour", datetime(2024, 1, 1, tzinfo=timezone.utc),
                             datetime(2024, 1, 1, 4, tzinfo=timezone.utc), target="value").collect()
    got = sorted((r["hour"].hour, r["events"], r["avg_value"]) for r in hours)
    assert got == [(0, 2, 2.0), (1, 0, None), (2, 1, None), (3, 0, None)]
    months = ops.event_series(ev, "month", datetime(2024, 1, 1).date(), datetime(2024, 3, 1).date()).collect()
    assert sorted((r["month"].month, r["events"]) for r in months) == [(1, 5), (2, 0)]
    pairs = ops.event_select_unique(ev, ["g"]).count()
    assert pairs == 3
