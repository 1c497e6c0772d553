"""Hand-built cases for the filters, labels and window measures."""

from datetime import datetime, timezone

from pyspark.sql import functions as F

from carelens.functions.geo import haversine_m
from carelens.functions.labels import era, map_labels, with_label
from carelens.operators.filters import (filter_contains, filter_equals, filter_radius, filter_range,
                                        filter_recent, filter_timeframe, with_point)
from carelens.operators.reshape import preview, shares_to_percent
from carelens.operators.windows import change_from_previous, share_of_total, stack_series


def test_range_equals_and_contains(spark):
    df = spark.createDataFrame([(19, "On/Off", "Expanded Bronze"), (20, "On", "Gold"), (60, "Off Only", "silver"),
                                (61, "off", None)], "age int, market string, metal string")
    assert [r.age for r in filter_range(df, "age", 20, 60).collect()] == [20, 60]
    assert [r.age for r in filter_range(df, "age", lo=60).collect()] == [60, 61]
    assert [r.age for r in filter_equals(df, "market", ["On", "off"]).collect()] == [20, 61]
    assert [r.age for r in filter_contains(df, {"market": "On"}).collect()] == [19, 20, 60]
    assert [r.age for r in filter_contains(df, {"market": "Off", "metal": "Bronze"}).collect()] == [19]


def test_radius_keeps_the_boundary(spark):
    center = (-122.4, 37.8)
    df = spark.createDataFrame([(1, [-122.4, 37.8]), (2, [-122.4, 37.9]), (3, [-122.4, None]), (4, None),
                                (5, [-122.4]), (6, [-121.0, 37.8])], "id long, coords array<double>")
    pts = with_point(df)
    exact = pts.where(F.col("id") == 2).select(haversine_m("lon", "lat", *center).alias("d")).collect()[0]["d"]
    got = sorted(r.id for r in filter_radius(pts, center, exact, "m").collect())
    assert got == [1, 2]
    assert sorted(r.id for r in filter_radius(pts, center, exact * 0.999, "m").collect()) == [1]
    assert 11_000 < exact < 11_200


def test_time_filters(spark):
    ts = [datetime(2024, 3, d, h, tzinfo=timezone.utc) for d, h in [(7, 23), (8, 0), (14, 23), (15, 0), (15, 13)]]
    df = spark.createDataFrame([(t,) for t in ts], "ts timestamp")
    prev = filter_recent(df, "ts", 7, "days", "2024-03-15T12:00:00+00:00").count()
    this = filter_recent(df, "ts", 1, "days", "2024-03-15T12:00:00+00:00", include_current=True).count()
    window = filter_timeframe(df, "ts", "2024-03-15T00:00:00+00:00", default_days=7).count()
    assert (prev, this, window) == (2, 1, 2)


def test_labels_and_eras(spark):
    df = spark.createDataFrame([("iPhone", 2009, "Zanrosshire", "92.00"), ("Spider", 2010, " Istmaron", None),
                                (None, 2016, "x", "1.50")], "d string, y int, name string, v string")
    df = df.withColumn("v", F.col("v").cast("decimal(6,2)"))
    got = df.select(map_labels("d", {"iPhone": "Apple"}).alias("l"), era("y").alias("e"),
                    with_label("name", "v").alias("lab")).collect()
    assert [tuple(r) for r in got] == [("Apple", "2006-2009", "Zanrosshire: 92.00"), ("Spider", "2010-2016", None),
                                       ("Other", "2010-2016", "x: 1.50")]


def test_shares_and_windows(spark):
    wide = spark.createDataFrame([("US", 0.25, 0.75)], "loc string, a double, b double")
    pct = [(r.ordinal, r.label, float(r.pct)) for r in
           shares_to_percent(wide, ["loc"], [("young", "a"), ("old", "b")]).collect()]
    assert pct == [(1, "young", 25.0), (2, "old", 75.0)]
    df = spark.createDataFrame([("d1", "a", 1), ("d1", "b", None), ("d1", "c", 3), ("d2", "a", 0), ("d2", "b", 0)],
                               "day string, s string, v int")
    shares = {(r.day, r.s): r.pct_of_total for r in share_of_total(df, "v", ["day"]).collect()}
    assert shares[("d1", "a")] == 25.0 and shares[("d1", "b")] is None and shares[("d2", "a")] is None
    stacked = sorted((r.day, r.s, r.lower, r.upper) for r in stack_series(df, ["day"], "s", "v").collect())
    assert stacked == [("d1", "a", 0, 1), ("d1", "b", 1, 1), ("d1", "c", 1, 4), ("d2", "a", 0, 0), ("d2", "b", 0, 0)]


def test_change_needs_the_previous_year(spark):
    df = spark.createDataFrame([("ZI", 2013, 90), ("ZI", 2014, 92), ("ZI", 2016, 95), ("IA", 2014, None),
                                ("IA", 2015, 80)], "s string, y int, v int")
    got = sorted((r.s, r.y, r.change) for r in df.select("s", "y", change_from_previous(df, ["s"], "y", "v")).collect())
    assert got == [("IA", 2014, None), ("IA", 2015, None), ("ZI", 2013, None), ("ZI", 2014, 2), ("ZI", 2016, None)]


def test_preview_is_repeatable(spark):
    df = spark.createDataFrame([(i % 3, i) for i in range(20)], "k int, i int")
    first = [tuple(r) for r in preview(df.repartition(5), 4, [F.col("k").desc(), "i"]).collect()]
    again = [tuple(r) for r in preview(df.repartition(3), 4, [F.col("k").desc(), "i"]).collect()]
    assert first == again == [(2, 2), (2, 5), (2, 8), (2, 11)]
