import random
from datetime import datetime, timedelta, timezone

import pytest
from pyspark.sql import functions as F

from carelens.operators.asof import join_latest_before
from carelens.operators.ranks import running_total, value_frequencies
from carelens.plans import dashboards
from tests.support import assert_same_rows, duck, rows_of_duck, rows_of_spark

CASES = [
    (dashboards.event_dashboard_rollup, dashboards.EVENT_DASHBOARD_ROLLUP_SQL),
    (dashboards.score_frequency, dashboards.SCORE_FREQUENCY_SQL),
    (dashboards.purchases_by_last_ad, dashboards.PURCHASES_BY_LAST_AD_SQL),
    (dashboards.user_visits, dashboards.USER_VISITS_SQL),
    (dashboards.event_heat_map, dashboards.EVENT_HEAT_MAP_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf0.01", "odd"])
def test_matches_reference_sql(spark, sf001, odd, job, sql, which):
    root = sf001 if which == "sf0.01" else odd
    got = job(spark, root)
    assert_same_rows(rows_of_spark(got), rows_of_duck(duck(root), sql), got.columns)


def test_hours_add_up_to_days_and_months(spark, odd):
    rows = dashboards.event_dashboard_rollup(spark, odd).groupBy("collection", "grain").agg(F.sum("events").alias("n")).collect()
    sums = {}
    for r in rows:
        sums.setdefault(r["collection"], set()).add(r["n"])
    assert len(rows) == 21 and all(len(s) == 1 for s in sums.values())


@pytest.mark.parametrize("span", [7, 86_400])
def test_latest_before_against_brute_force(spark, span):
    """One key holds most rows; times and ties repeat."""
    rng = random.Random(1)
    start = datetime(2024, 1, 1, tzinfo=timezone.utc)

    def made(n, offset):
        return [(offset + i, rng.choice([1, 1, 1, 1, 2, 3, None]), start + timedelta(seconds=rng.randint(0, 60))) for i in range(n)]

    asks, offers = made(300, 0), made(60, 1000)
    left = spark.createDataFrame(asks, "id long, who long, ts timestamp")
    right = spark.createDataFrame([(*o, f"ad{o[0]}") for o in offers], "id long, who long, ts timestamp, ad string")
    got = {r["id"]: r["ad"] for r in join_latest_before(left, right, "who", "ts", ["ad"], "id", span).collect()}
    assert len(got) == len(asks)
    for i, who, ts in asks:
        earlier = [(t, o) for o, w, t in offers if who is not None and w == who and t < ts]
        assert got[i] == (f"ad{max(earlier)[1]}" if earlier else None)


def test_running_total_and_frequencies(spark):
    rng = random.Random(2)
    values = [rng.choice([None, *range(30)]) for _ in range(500)]
    df = spark.createDataFrame([(v,) for v in values], "v long").repartition(5)
    rows = {r["v"]: r for r in value_frequencies(df, "v").collect()}
    counts = {v: values.count(v) for v in set(values) - {None}}
    order = sorted(counts, key=lambda v: (-counts[v], v))
    for v, r in rows.items():
        assert r["rows"] == counts[v] and r["rank"] == order.index(v) + 1
        assert abs(r["percentile"] - 100 * sum(n for x, n in counts.items() if x <= v) / sum(counts.values())) < 1e-9
    assert len(rows) == len(counts)
    assert value_frequencies(df.where("false"), "v").count() == 0
    summed = running_total(spark.range(100), ["id"], F.col("id"), "s").collect()
    assert all(r["s"] == r["id"] * (r["id"] + 1) // 2 for r in summed)
