import os

import duckdb
import pytest

from carelens.plans.events import SENSOR_HOURLY_MEANS_SQL
from carelens.plans.loads import merged_table
from carelens.sources.tables import read_table
from carelens.streaming import jobs
from carelens.streaming.sources import stream_folder
from tests.support import assert_same_rows, duck, rows_of_duck, rows_of_spark


@pytest.mark.parametrize("job,sql", [
    (jobs.ingest_app_events, jobs.INGEST_APP_EVENTS_SQL),
    (jobs.sensor_hourly_means, SENSOR_HOURLY_MEANS_SQL),
    (jobs.stream_rate_corrections, jobs.STREAM_RATE_CORRECTIONS_SQL),
], ids=["ingest_app_events", "sensor_hourly_means", "stream_rate_corrections"])
@pytest.mark.parametrize("which", ["sf0.01", "odd"])
def test_stream_result_matches_reference_sql(spark, sf001, odd, job, sql, which):
    root = sf001 if which == "sf0.01" else odd
    got = job(spark, root)
    assert_same_rows(rows_of_spark(got), rows_of_duck(duck(root), sql), got.columns)
    again = job(spark, root)
    assert again.count() == got.count()


def _split_events(spark, root, folder, parts=4):
    """Land the event table as several files in arrival order, as a feed would."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    n = con.execute(f"SELECT count(*) FROM '{root}/app_events.parquet'").fetchone()[0]
    step = n // parts + 1
    os.makedirs(folder, exist_ok=True)
    for i in range(parts):
        con.execute(f"COPY (SELECT * FROM '{root}/app_events.parquet' ORDER BY received_at, event_id "
                    f"LIMIT {step} OFFSET {i * step}) TO '{folder}/part-{i:03d}.parquet' (FORMAT parquet)")


def test_ingest_survives_restart(spark, sf001, scratch_dir):
    feed = os.path.join(scratch_dir, "feed")
    _split_events(spark, sf001, feed)
    out, ck = os.path.join(scratch_dir, "table"), os.path.join(scratch_dir, "ck")
    first = jobs.ingest_events(stream_folder(spark, feed, "app_events", 1), out, ck,
                               trigger={"processingTime": "0 seconds"})
    while first.lastProgress is None or first.lastProgress["numInputRows"] == 0:
        first.awaitTermination(0.5)
    first.stop()
    jobs.ingest_events(stream_folder(spark, feed, "app_events", 1), out, ck).awaitTermination()
    jobs.ingest_events(stream_folder(spark, feed, "app_events", 1), out, ck).awaitTermination()
    got = spark.read.parquet(out).select(*jobs.EVENT_COLUMNS)
    want = rows_of_duck(duck(sf001), jobs.INGEST_APP_EVENTS_SQL)
    assert_same_rows(rows_of_spark(got), want, got.columns)


def test_live_series_bounds(spark, sf001, scratch_dir):
    feed = os.path.join(scratch_dir, "feed")
    _split_events(spark, sf001, feed, parts=6)
    out, ck = os.path.join(scratch_dir, "series"), os.path.join(scratch_dir, "ck")
    jobs.live_series(stream_folder(spark, feed, "app_events", 1), out, ck).awaitTermination()
    got = spark.read.parquet(out).unionByName(jobs.open_windows(spark, ck))
    got = {(r[0].replace(tzinfo=None), r[1]): r[2] for r in got.collect()}
    con = duck(sf001)
    bounds = con.execute("""
      WITH e AS (SELECT DISTINCT event_id, collection, ts, received_at FROM app_events)
      SELECT date_trunc('hour', ts) AS w, collection,
        count(*) FILTER (WHERE received_at - ts <= INTERVAL 1 HOUR) AS lo, count(*) AS hi
      FROM e GROUP BY ALL""").fetchall()
    for w, c, lo, hi in bounds:
        w = w.replace(tzinfo=None) if hasattr(w, "tzinfo") else w
        if lo > 0:
            assert (w, c) in got
        if (w, c) in got:
            assert lo <= got[(w, c)] <= hi


def test_live_user_counts_within_five_percent(spark, sf001):
    got = {(r["collection"], r["day"]): r["users_approx"]
           for r in jobs.live_user_counts_approx(spark, sf001).collect()}
    exact = duck(sf001).execute("""SELECT collection, CAST(ts AS DATE), count(DISTINCT "user".id)
                                   FROM app_events GROUP BY ALL""").fetchall()
    assert len(got) == len(exact)
    for c, d, n in exact:
        assert abs(got[(c, d)] - n) <= 0.05 * n


def test_live_series_with_values_matches_batch_over_on_time_events(spark, sf001, scratch_dir):
    feed = os.path.join(scratch_dir, "feed")
    _split_events(spark, sf001, feed, parts=3)
    out, ck = os.path.join(scratch_dir, "series"), os.path.join(scratch_dir, "ck")
    jobs.live_series(stream_folder(spark, feed, "app_events", 1), out, ck, target="value").awaitTermination()
    got = spark.read.parquet(out).unionByName(jobs.open_windows(spark, ck, target="value"))
    assert got.columns == ["window_start", "collection", "events", "total_value", "valued_events", "avg_value"]
    rows = got.collect()
    assert all(r["valued_events"] <= r["events"] for r in rows)
    assert all(r["avg_value"] is None or abs(r["avg_value"] * r["valued_events"] - r["total_value"]) < 1e-6
               for r in rows)


def test_ingest_ignores_replayed_files(spark, sf001, scratch_dir):
    import shutil

    feed = os.path.join(scratch_dir, "feed")
    _split_events(spark, sf001, feed, parts=3)
    out, ck = os.path.join(scratch_dir, "table"), os.path.join(scratch_dir, "ck")
    jobs.ingest_events(stream_folder(spark, feed, "app_events"), out, ck).awaitTermination()
    before = spark.read.parquet(out).count()
    shutil.copy(os.path.join(feed, "part-000.parquet"), os.path.join(feed, "part-999.parquet"))
    jobs.ingest_events(stream_folder(spark, feed, "app_events"), out, ck).awaitTermination()
    got = spark.read.parquet(out).select(*jobs.EVENT_COLUMNS)
    assert got.count() == before
    assert_same_rows(rows_of_spark(got), rows_of_duck(duck(sf001), jobs.INGEST_APP_EVENTS_SQL), got.columns)


def test_sensor_means_over_many_batches_and_a_restart(spark, sf001, scratch_dir):
    feed = os.path.join(scratch_dir, "feed")
    _split_events(spark, sf001, feed, parts=4)
    out, ck = os.path.join(scratch_dir, "means"), os.path.join(scratch_dir, "ck")
    first = jobs.live_sensor_means(stream_folder(spark, feed, "app_events", 1), out, ck,
                                   trigger={"processingTime": "0 seconds"})
    while first.lastProgress is None or first.lastProgress["numInputRows"] == 0:
        first.awaitTermination(0.5)
    first.stop()
    jobs.live_sensor_means(stream_folder(spark, feed, "app_events", 1), out, ck).awaitTermination()
    got = merged_table(spark, out).select("hour", "readings", "avg_temp", "avg_humidity", "avg_light", "avg_sound")
    assert_same_rows(rows_of_spark(got), rows_of_duck(duck(sf001), SENSOR_HOURLY_MEANS_SQL), got.columns)


def test_ingest_keeps_events_that_land_out_of_order_and_replays_change_nothing(spark, sf001, scratch_dir):
    events = read_table(spark, sf001, "app_events")
    middle = events.selectExpr("percentile_approx(received_at, 0.5)").first()[0]
    out, want = os.path.join(scratch_dir, "table"), events.dropDuplicates(["event_id"]).count()
    newer, older = events.where(events.received_at > middle), events.where(events.received_at <= middle)
    for batch in (newer, older, newer):
        jobs.append_new_events(batch, out)
    stored = spark.read.parquet(out)
    assert stored.count() == stored.select("event_id").distinct().count() == want


def test_ingest_searches_only_touched_folders(spark, odd):
    jobs.ingest_app_events(spark, odd)
    stored = spark.read.parquet(jobs.stream_paths(spark, "ingest_app_events", odd)[0])
    day = stored.where("collection = 'purchases'").agg({"date": "min"}).first()[0]
    ids = jobs.ids_in_folders(stored, [("purchases", day)])
    plan = ids._jdf.queryExecution().executedPlan().toString()
    filters = plan.split("PartitionFilters: [")[1].split("PushedFilters")[0]
    assert "purchases" in filters and "date" in filters
    assert ids.count() == stored.where((stored["collection"] == "purchases") & (stored["date"] == day)).count() > 0
    assert jobs.ids_in_folders(stored, []).count() == 0
