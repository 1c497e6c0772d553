"""Event analytics over the app event collections (pageviews, signups, purchases,
user actions, sensor readings, errors, game scores).

An event is one ``event_id``: redelivered copies are identical rows, so each job
first projects the few columns it needs and removes copies with a hash aggregate
on those columns (combined map-side) before grouping. Properties are read from the
JSON ``props`` text with typed, path-based reads. Time buckets are UTC.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carelens.functions.json import json_value, parse_props
from carelens.functions.labels import map_labels
from carelens.functions.time import utc_date, utc_hour, utc_month
from carelens.functions.util import mean_of
from carelens.operators import events as ops
from carelens.operators.events import unique_events
from carelens.operators.filters import filter_properties, filter_radius, filter_recent, filter_timeframe, with_point
from carelens.operators.versions import distinct_rows
from carelens.operators.windows import stack_series
from carelens.sources.tables import read_table

COLLECTIONS = ["pageviews", "signups", "purchases", "user_actions", "sensor_readings", "errors",
               "game_scores"]

# Event rows in DuckDB with copies removed and props readable as JSON.
EVENTS_SQL = """
ev AS (SELECT DISTINCT * REPLACE (CASE WHEN json_valid(props) THEN props END AS props) FROM app_events)"""


def events(spark: SparkSession, root: str) -> DataFrame:
    """The raw event table (copies included; each measure removes them itself)."""
    return read_table(spark, root, "app_events")


def event_count(spark: SparkSession, root: str) -> DataFrame:
    """Events per collection and device family; null devices form their own group."""
    return ops.event_count(events(spark, root),
                           ["collection", F.col("user.device_family").alias("device_family")])


EVENT_COUNT_SQL = """
SELECT collection, "user".device_family AS device_family, count(DISTINCT event_id)::BIGINT AS events
FROM app_events GROUP BY ALL
"""


def event_sum(spark: SparkSession, root: str) -> DataFrame:
    """Sum of event values per collection and UTC day."""
    return ops.event_sum(events(spark, root), "value", ["collection", utc_date("ts").alias("day")])


EVENT_SUM_SQL = f"""
WITH {EVENTS_SQL}
SELECT collection, CAST(timezone('UTC', ts) AS DATE) AS day, sum(value) AS total_value, count(value)::BIGINT AS valued_events
FROM ev GROUP BY ALL
"""


def event_average(spark: SparkSession, root: str) -> DataFrame:
    """Mean event value per collection and browser family, skipping events without one."""
    return ops.event_average(events(spark, root), "value",
                             ["collection", F.col("user.browser_family").alias("browser_family")])


EVENT_AVERAGE_SQL = f"""
WITH {EVENTS_SQL}
SELECT collection, "user".browser_family AS browser_family, avg(value) AS avg_value,
  count(value)::BIGINT AS valued_events
FROM ev GROUP BY ALL
"""


def event_median(spark: SparkSession, root: str) -> DataFrame:
    """Exact (interpolating) median of the event value per collection.

    Collections without any value still get a row with a null median.
    """
    return ops.event_median(events(spark, root), "value", ["collection"])


EVENT_MEDIAN_SQL = f"""
WITH {EVENTS_SQL}
SELECT collection, median(value)::DOUBLE AS median_value, count(value)::BIGINT AS valued_events
FROM ev GROUP BY collection
"""


def event_median_approx(spark: SparkSession, root: str, accuracy: int = 10_000) -> DataFrame:
    """Approximate median per collection: a value of the collection within 1/accuracy of
    the middle rank, from mergeable sketches (no value list per group)."""
    return ops.event_median(events(spark, root), "value", ["collection"], approx=True, accuracy=accuracy)


def event_count_unique(spark: SparkSession, root: str) -> DataFrame:
    """Distinct users per collection and UTC month."""
    out = ops.event_count_unique(events(spark, root), "user.id", ["collection", utc_month("ts").alias("month")])
    return out.withColumnRenamed("unique", "users")


EVENT_COUNT_UNIQUE_SQL = """
SELECT collection, CAST(date_trunc('month', timezone('UTC', ts)) AS DATE) AS month,
  count(DISTINCT "user".id)::BIGINT AS users
FROM app_events GROUP BY ALL
"""


def event_count_unique_approx(spark: SparkSession, root: str, lg_k: int = 14) -> DataFrame:
    """Estimated distinct users per collection and UTC month, from mergeable sketches."""
    out = ops.event_count_unique(events(spark, root), "user.id", ["collection", utc_month("ts").alias("month")],
                                 approx=True, lg_k=lg_k)
    return out.withColumnRenamed("unique", "users_approx")


def event_select_unique(spark: SparkSession, root: str) -> DataFrame:
    """Distinct coordinate pairs with the number of events at each."""
    pts = with_point(events(spark, root).select("event_id", "coords"))
    return ops.event_select_unique(pts, ["lon", "lat"])


EVENT_SELECT_UNIQUE_SQL = """
SELECT coords[1] AS lon, coords[2] AS lat, count(DISTINCT event_id)::BIGINT AS events
FROM app_events WHERE coords IS NOT NULL AND len(coords) = 2 AND coords[1] IS NOT NULL AND coords[2] IS NOT NULL
GROUP BY ALL
"""


def event_series(spark: SparkSession, root: str, start: str = "2024-01-01",
                 end: str = "2024-04-01") -> DataFrame:
    """Daily events and mean value per collection, every day of ``[start, end)`` present."""
    lo, hi = date.fromisoformat(start), date.fromisoformat(end)
    return ops.event_series(events(spark, root), "day", lo, hi, by=["collection"], groups=COLLECTIONS,
                            target="value").select("day", "collection", "events", "avg_value")


EVENT_SERIES_SQL = f"""
WITH {EVENTS_SQL},
d AS (SELECT CAST(range AS DATE) AS day FROM range(DATE '2024-01-01', DATE '2024-04-01', INTERVAL 1 DAY)),
c(collection) AS (VALUES ('pageviews'), ('signups'), ('purchases'), ('user_actions'), ('sensor_readings'),
  ('errors'), ('game_scores')),
a AS (SELECT CAST(timezone('UTC', ts) AS DATE) AS day, collection, count(*) AS events, avg(value) AS avg_value FROM ev
      WHERE ts >= TIMESTAMPTZ '2024-01-01 00:00:00+00' AND ts < TIMESTAMPTZ '2024-04-01 00:00:00+00' GROUP BY ALL)
SELECT d.day, c.collection, coalesce(a.events, 0)::BIGINT AS events, a.avg_value
FROM d CROSS JOIN c LEFT JOIN a ON a.day = d.day AND a.collection = c.collection
"""


def stacked_series(spark: SparkSession, root: str, start: str = "2024-01-01",
                   end: str = "2024-04-01") -> DataFrame:
    """Daily events per collection with running lower and upper bounds for stacking."""
    series = event_series(spark, root, start, end).select("day", "collection", "events")
    stacked = stack_series(series, ["day"], "collection", "events")
    return stacked.select("day", "collection", "events", "lower", "upper")


STACKED_SERIES_SQL = f"""
WITH {EVENTS_SQL},
d AS (SELECT CAST(range AS DATE) AS day FROM range(DATE '2024-01-01', DATE '2024-04-01', INTERVAL 1 DAY)),
c(collection) AS (VALUES ('pageviews'), ('signups'), ('purchases'), ('user_actions'), ('sensor_readings'),
  ('errors'), ('game_scores')),
a AS (SELECT CAST(timezone('UTC', ts) AS DATE) AS day, collection, count(*) AS events FROM ev GROUP BY ALL),
s AS (SELECT d.day, c.collection, coalesce(a.events, 0)::BIGINT AS events
      FROM d CROSS JOIN c LEFT JOIN a ON a.day = d.day AND a.collection = c.collection)
SELECT day, collection, events,
  (coalesce(sum(events) OVER (PARTITION BY day ORDER BY collection ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0))::BIGINT AS lower,
  (sum(events) OVER (PARTITION BY day ORDER BY collection ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW))::BIGINT AS upper
FROM s
"""


def top_event_groups(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    """The ten users with the highest best game score."""
    ev = events(spark, root).where(F.col("collection") == "game_scores")
    scored = ev.select("event_id", F.col("user.id").alias("user_id"),
                       json_value(parse_props("props"), "$.score", "double").alias("score"))
    scored = distinct_rows(scored.where(F.col("user_id").isNotNull() & F.col("score").isNotNull()),
                           ["event_id", "user_id", "score"])
    top = ops.top_groups(scored, "user_id", "score", k)
    return top.select("rank", "user_id", F.col("best").cast("long").alias("best_score"), "games")


TOP_EVENT_GROUPS_SQL = f"""
WITH {EVENTS_SQL},
s AS (SELECT DISTINCT event_id, "user".id AS user_id, json_extract(props, '$.score')::DOUBLE AS score FROM ev
      WHERE collection = 'game_scores' AND "user".id IS NOT NULL
        AND json_type(props, '$.score') IN ('UBIGINT', 'BIGINT', 'DOUBLE')),
u AS (SELECT user_id, max(score) AS best, count(*) AS games FROM s GROUP BY user_id)
SELECT (row_number() OVER (ORDER BY best DESC, user_id ASC))::INT AS rank, user_id,
  CAST(best AS BIGINT) AS best_score, games::BIGINT AS games
FROM u ORDER BY best DESC, user_id ASC LIMIT 10
"""


def funnel_by_user(spark: SparkSession, root: str) -> DataFrame:
    """Users left at each step of pageview -> signup -> purchase."""
    ev = events(spark, root).select(F.col("user.id").alias("user_id"), "collection")
    names = ["pageviews", "signups", "purchases"]
    return ops.funnel(ev, "user_id", [(n, F.col("collection") == n) for n in names])


FUNNEL_BY_USER_SQL = """
WITH u AS (SELECT "user".id AS uid, bool_or(collection = 'pageviews') AS a, bool_or(collection = 'signups') AS b,
  bool_or(collection = 'purchases') AS c FROM app_events WHERE "user".id IS NOT NULL GROUP BY 1)
SELECT 1 AS step, 'pageviews' AS collection, count(*) FILTER (WHERE a)::BIGINT AS users FROM u
UNION ALL SELECT 2, 'signups', count(*) FILTER (WHERE a AND b)::BIGINT FROM u
UNION ALL SELECT 3, 'purchases', count(*) FILTER (WHERE a AND b AND c)::BIGINT FROM u
"""


def events_within_radius(spark: SparkSession, root: str, lon: float = -122.4, lat: float = 37.8,
                         radius_km: float = 10.0) -> DataFrame:
    """Events within ``radius_km`` of a point, with their distance in metres."""
    pts = with_point(events(spark, root).select("event_id", "collection", "coords"))
    near = filter_radius(pts, (lon, lat), radius_km, "km")
    return distinct_rows(near, ["event_id", "collection", "distance_m"])


EVENTS_WITHIN_RADIUS_SQL = """
WITH p AS (SELECT DISTINCT event_id, collection, coords[1] AS lon, coords[2] AS lat FROM app_events
           WHERE coords IS NOT NULL AND len(coords) = 2 AND coords[1] IS NOT NULL AND coords[2] IS NOT NULL),
d AS (SELECT event_id, collection, 2 * 6371008.8 * asin(least(1.0, sqrt(
  pow(sin((radians(lat) - radians(37.8)) / 2), 2)
  + cos(radians(lat)) * cos(radians(37.8)) * pow(sin((radians(lon) - radians(-122.4)) / 2), 2)))) AS distance_m FROM p)
SELECT event_id, collection, distance_m FROM d WHERE distance_m <= 10000
"""


def events_in_timeframe(spark: SparkSession, root: str, end: str = "2024-03-01T00:00:00+00:00",
                        start: str | None = None) -> DataFrame:
    """Events per collection in ``[start, end)``; start defaults to 14 days before end.

    The time bounds are literals, so the scan reads only matching row groups.
    """
    ev = unique_events(filter_timeframe(events(spark, root), "ts", end, start), "collection")
    return ev.groupBy("collection").agg(F.count(F.lit(1)).alias("events"))


EVENTS_IN_TIMEFRAME_SQL = """
SELECT collection, count(DISTINCT event_id)::BIGINT AS events FROM app_events
WHERE ts >= TIMESTAMPTZ '2024-02-16 00:00:00+00' AND ts < TIMESTAMPTZ '2024-03-01 00:00:00+00'
GROUP BY collection
"""


def events_recent_window(spark: SparkSession, root: str, now: str = "2024-03-15T12:00:00+00:00",
                         days: int = 7) -> DataFrame:
    """Distinct users and events per collection over the previous ``days`` whole UTC days."""
    ev = filter_recent(events(spark, root), "ts", days, "days", now, include_current=False)
    ev = unique_events(ev, "collection", F.col("user.id").alias("user_id"))
    return ev.groupBy("collection").agg(F.count_distinct("user_id").alias("users"),
                                        F.count(F.lit(1)).alias("events"))


EVENTS_RECENT_WINDOW_SQL = """
SELECT collection, count(DISTINCT "user".id)::BIGINT AS users, count(DISTINCT event_id)::BIGINT AS events
FROM app_events WHERE ts >= TIMESTAMPTZ '2024-03-08 00:00:00+00' AND ts < TIMESTAMPTZ '2024-03-15 00:00:00+00'
GROUP BY collection
"""


def filter_event_properties(spark: SparkSession, root: str) -> DataFrame:
    """User actions of users over 50 that report an error.

    The age literal is given as text and cast to the column's type.
    """
    ev = events(spark, root)
    picked = filter_properties(ev, [
        ("collection", "eq", "user_actions"),
        ("user.age", "gt", "50"),
        ("error_detected", "eq", "true", "props", "boolean"),
    ])
    return distinct_rows(picked.select("event_id", F.col("user.id").alias("user_id"),
                                       F.col("user.age").alias("user_age")),
                         ["event_id", "user_id", "user_age"])


FILTER_EVENT_PROPERTIES_SQL = f"""
WITH {EVENTS_SQL}
SELECT DISTINCT event_id, "user".id AS user_id, "user".age AS user_age FROM ev
WHERE collection = 'user_actions' AND "user".age > 50
  AND json_type(props, '$.error_detected') = 'BOOLEAN' AND json_extract(props, '$.error_detected')::BOOLEAN
"""

EXTRACTED_PROPERTIES = [
    ("heart_rate", "$.bio_sensors.heart_rate", "int"),
    ("battery_level", "$.battery_level", "double"),
    ("error_detected", "$.error_detected", "boolean"),
    ("acquisition_cost", "$['Acquisition Cost']", "double"),
    ("light_trigger", "$['light-trigger']", "int"),
    ("advertiser", "$.ad.advertiser", "string"),
]


def extract_properties(df: DataFrame, source: str, fields=EXTRACTED_PROPERTIES) -> DataFrame:
    """Typed columns read by path from a JSON text column; props are parsed once."""
    parsed = df.withColumn("_props", parse_props(source))
    return parsed.select(*[c for c in df.columns if c != source],
                         *[json_value(F.col("_props"), path, kind).alias(name) for name, path, kind in fields])


def extract_event_properties(spark: SparkSession, root: str) -> DataFrame:
    """Typed columns read from nested and oddly named JSON properties, one row per event."""
    ev = extract_properties(events(spark, root).select("event_id", "props"), "props")
    return distinct_rows(ev, ev.columns)


EXTRACT_EVENT_PROPERTIES_SQL = f"""
WITH {EVENTS_SQL}
SELECT DISTINCT event_id,
  CASE WHEN json_type(props, '$.bio_sensors.heart_rate') IN ('UBIGINT', 'BIGINT')
       THEN TRY_CAST(json_extract(props, '$.bio_sensors.heart_rate') AS INTEGER) END AS heart_rate,
  CASE WHEN json_type(props, '$.battery_level') IN ('UBIGINT', 'BIGINT', 'DOUBLE')
       THEN json_extract(props, '$.battery_level')::DOUBLE END AS battery_level,
  CASE WHEN json_type(props, '$.error_detected') = 'BOOLEAN' THEN json_extract(props, '$.error_detected')::BOOLEAN END
    AS error_detected,
  CASE WHEN json_type(props, '$."Acquisition Cost"') IN ('UBIGINT', 'BIGINT', 'DOUBLE')
       THEN json_extract(props, '$."Acquisition Cost"')::DOUBLE END AS acquisition_cost,
  CASE WHEN json_type(props, '$."light-trigger"') IN ('UBIGINT', 'BIGINT')
       THEN TRY_CAST(json_extract(props, '$."light-trigger"') AS INTEGER) END AS light_trigger,
  CASE WHEN json_type(props, '$.ad.advertiser') = 'VARCHAR' THEN json_extract_string(props, '$.ad.advertiser') END
    AS advertiser
FROM ev
"""

# Device families recoded to their makers for the device tile.
DEVICE_LABELS = {"iPhone": "Apple", "iPad": "Apple", "Pixel": "Google", "Galaxy": "Samsung"}


def map_device_labels(spark: SparkSession, root: str) -> DataFrame:
    """Events per recoded device label; null devices count as Other."""
    ev = unique_events(events(spark, root), F.col("user.device_family").alias("device_family"))
    labelled = ev.select(map_labels("device_family", DEVICE_LABELS, "Other").alias("label"))
    return labelled.groupBy("label").agg(F.count(F.lit(1)).alias("events"))


MAP_DEVICE_LABELS_SQL = """
WITH e AS (SELECT DISTINCT event_id, "user".device_family AS d FROM app_events)
SELECT coalesce(CASE d WHEN 'iPhone' THEN 'Apple' WHEN 'iPad' THEN 'Apple' WHEN 'Pixel' THEN 'Google'
  WHEN 'Galaxy' THEN 'Samsung' END, d, 'Other') AS label, count(*)::BIGINT AS events
FROM e GROUP BY 1
"""


def device_error_rate(spark: SparkSession, root: str) -> DataFrame:
    """Share of user actions reporting an error, per device family."""
    ev = events(spark, root).where(F.col("collection") == "user_actions")
    flagged = unique_events(ev, F.col("user.device_family").alias("device_family"),
                            json_value(parse_props("props"), "$.error_detected", "boolean").alias("err"))
    reported = flagged.where(F.col("err").isNotNull())
    agg = reported.groupBy("device_family").agg(F.count(F.lit(1)).alias("reporting"),
                                                F.count_if("err").alias("errors"))
    return agg.withColumn("error_rate", F.col("errors").cast("double") / F.col("reporting").cast("double"))


DEVICE_ERROR_RATE_SQL = f"""
WITH {EVENTS_SQL},
e AS (SELECT DISTINCT event_id, "user".device_family AS device_family,
  json_extract(props, '$.error_detected')::BOOLEAN AS err FROM ev
  WHERE collection = 'user_actions' AND json_type(props, '$.error_detected') = 'BOOLEAN')
SELECT device_family, count(*)::BIGINT AS reporting, count(*) FILTER (WHERE err)::BIGINT AS errors,
  (count(*) FILTER (WHERE err))::DOUBLE / count(*)::DOUBLE AS error_rate
FROM e GROUP BY device_family
"""


def purchase_cost_by_state(spark: SparkSession, root: str) -> DataFrame:
    """Purchases, quantity and total acquisition cost per state named in the events."""
    ev = events(spark, root).where(F.col("collection") == "purchases")
    p = parse_props("props")
    rows = unique_events(ev, json_value(p, "$.State", "string").alias("state"),
                         json_value(p, "$.Quantity", "double").alias("q"),
                         json_value(p, "$['Acquisition Cost']", "double").alias("c"))
    rows = rows.where(F.col("state").isNotNull())
    return rows.groupBy("state").agg(
        F.count(F.lit(1)).alias("purchases"), F.sum("q").cast("long").alias("quantity"),
        F.sum(F.col("q") * F.col("c")).alias("cost"))


PURCHASE_COST_BY_STATE_SQL = f"""
WITH {EVENTS_SQL},
e AS (SELECT DISTINCT event_id, json_extract_string(props, '$.State') AS state,
  CASE WHEN json_type(props, '$.Quantity') IN ('UBIGINT', 'BIGINT', 'DOUBLE') THEN json_extract(props, '$.Quantity')::DOUBLE END AS q,
  CASE WHEN json_type(props, '$."Acquisition Cost"') IN ('UBIGINT', 'BIGINT', 'DOUBLE')
       THEN json_extract(props, '$."Acquisition Cost"')::DOUBLE END AS c
  FROM ev WHERE collection = 'purchases' AND json_type(props, '$.State') = 'VARCHAR')
SELECT state, count(*)::BIGINT AS purchases, CAST(sum(q) AS BIGINT) AS quantity, sum(q * c) AS cost
FROM e GROUP BY state
"""


def purchase_flow_by_month(spark: SparkSession, root: str, start: str = "2024-01-01",
                           end: str = "2024-04-01") -> DataFrame:
    """Monthly purchases, quantity and acquisition cost per state and, as series ``All``, overall.

    ``All`` also holds purchases that name no state. A month without purchases has 0 of them and
    null sums; costs are sums of acquisition costs as stated, whatever the quantity.
    """
    lo, hi = date.fromisoformat(start), date.fromisoformat(end)
    bought = filter_timeframe(events(spark, root), "ts", end, start).where(F.col("collection") == "purchases")
    p = parse_props("props")
    rows = unique_events(bought, utc_month("ts").alias("month"), json_value(p, "$.State", "string").alias("state"),
                         json_value(p, "$.Quantity", "double").alias("quantity"),
                         json_value(p, "$['Acquisition Cost']", "double").alias("cost"))
    by_state = rows.groupBy("month", "state").agg(F.count(F.lit(1)).alias("purchases"), F.sum("quantity").alias("quantity"),
                                                  F.sum("cost").alias("cost"))
    series = F.explode(F.array_compact(F.array(F.lit("All"), "state"))).alias("series")
    flow = (by_state.select(series, "month", "purchases", "quantity", "cost").groupBy("series", "month")
            .agg(F.sum("purchases").alias("purchases"), F.sum("quantity").cast("long").alias("quantity"), F.sum("cost").alias("cost")))
    return (ops.in_every_bucket(flow, "month", ops.bucket_sequence("month", lo, hi), ["series"])
            .fillna({"purchases": 0}).select("series", "month", "purchases", "quantity", "cost"))


PURCHASE_FLOW_BY_MONTH_SQL = f"""
WITH {EVENTS_SQL},
e AS (SELECT CAST(date_trunc('month', timezone('UTC', ts)) AS DATE) AS month,
  CASE WHEN json_type(props, '$.State') = 'VARCHAR' THEN json_extract_string(props, '$.State') END AS state,
  CASE WHEN json_type(props, '$.Quantity') IN ('UBIGINT', 'BIGINT', 'DOUBLE') THEN json_extract(props, '$.Quantity')::DOUBLE END AS q,
  CASE WHEN json_type(props, '$."Acquisition Cost"') IN ('UBIGINT', 'BIGINT', 'DOUBLE')
       THEN json_extract(props, '$."Acquisition Cost"')::DOUBLE END AS c
  FROM ev WHERE collection = 'purchases'
    AND ts >= TIMESTAMPTZ '2024-01-01 00:00:00+00' AND ts < TIMESTAMPTZ '2024-04-01 00:00:00+00'),
s AS (SELECT 'All' AS series, * FROM e UNION ALL SELECT state, * FROM e WHERE state IS NOT NULL),
m(month) AS (VALUES (DATE '2024-01-01'), (DATE '2024-02-01'), (DATE '2024-03-01'))
SELECT k.series, m.month, count(s.month)::BIGINT AS purchases, CAST(sum(s.q) AS BIGINT) AS quantity, sum(s.c) AS cost
FROM (SELECT DISTINCT series FROM s) k CROSS JOIN m LEFT JOIN s ON s.series = k.series AND s.month = m.month
GROUP BY k.series, m.month
"""


def late_arrival_audit(spark: SparkSession, root: str, late_after_s: int = 3600) -> DataFrame:
    """Events, late events and the worst lateness per collection and UTC day."""
    lateness_us = F.unix_micros("received_at") - F.unix_micros("ts")
    ev = unique_events(events(spark, root), "collection", utc_date("ts").alias("day"),
                       lateness_us.alias("_late_us"))
    return ev.groupBy("collection", "day").agg(
        F.count(F.lit(1)).alias("events"),
        F.count_if(F.col("_late_us") > late_after_s * 1_000_000).alias("late_events"),
        F.floor(F.max("_late_us") / F.lit(1_000_000)).cast("long").alias("max_lateness_s"))


LATE_ARRIVAL_AUDIT_SQL = f"""
WITH {EVENTS_SQL},
e AS (SELECT collection, CAST(timezone('UTC', ts) AS DATE) AS day, epoch_us(received_at) - epoch_us(ts) AS late_us FROM ev)
SELECT collection, day, count(*)::BIGINT AS events,
  count(*) FILTER (WHERE late_us > 3600000000)::BIGINT AS late_events,
  CAST(floor(max(late_us) / 1000000) AS BIGINT) AS max_lateness_s
FROM e GROUP BY ALL
"""


def sensor_hourly_means(spark: SparkSession, root: str) -> DataFrame:
    """Hourly mean temperature, humidity, light and sound of sensor readings (batch form
    of the live series)."""
    ev = events(spark, root).where(F.col("collection") == "sensor_readings")
    return sensor_means(ev)


def sensor_readings(ev: DataFrame) -> DataFrame:
    """Sensor measures of each reading, read from props as numbers."""
    p = parse_props("props")
    return ev.select("event_id", "received_at", utc_hour("ts").alias("hour"),
                     *[json_value(p, f"$.{k}", "double").alias(k) for k in ("temp", "humidity", "light", "sound")])


def sensor_means(ev: DataFrame) -> DataFrame:
    """Hourly sensor means over sensor events, one reading per event."""
    readings = distinct_rows(sensor_readings(ev).drop("received_at"),
                             ["event_id", "hour", "temp", "humidity", "light", "sound"])
    return sensor_hour_aggregate(readings)


def sensor_hour_aggregate(readings: DataFrame) -> DataFrame:
    """Readings per hour and the mean of each measure over the readings that have it."""
    return readings.groupBy("hour").agg(
        F.count(F.lit(1)).alias("readings"),
        *[mean_of(k).alias(f"avg_{k}") for k in ("temp", "humidity", "light", "sound")])


SENSOR_HOURLY_MEANS_SQL = f"""
WITH {EVENTS_SQL},
e AS (SELECT date_trunc('hour', timezone('UTC', ts)) AS hour,
  CASE WHEN json_type(props, '$.temp') IN ('UBIGINT', 'BIGINT', 'DOUBLE') THEN json_extract(props, '$.temp')::DOUBLE END AS t,
  CASE WHEN json_type(props, '$.humidity') IN ('UBIGINT', 'BIGINT', 'DOUBLE') THEN json_extract(props, '$.humidity')::DOUBLE END AS h,
  CASE WHEN json_type(props, '$.light') IN ('UBIGINT', 'BIGINT', 'DOUBLE') THEN json_extract(props, '$.light')::DOUBLE END AS l,
  CASE WHEN json_type(props, '$.sound') IN ('UBIGINT', 'BIGINT', 'DOUBLE') THEN json_extract(props, '$.sound')::DOUBLE END AS s
  FROM ev WHERE collection = 'sensor_readings')
SELECT hour, count(*)::BIGINT AS readings, avg(t) AS avg_temp, avg(h) AS avg_humidity, avg(l) AS avg_light,
  avg(s) AS avg_sound
FROM e GROUP BY hour
"""


def late_data_effect(spark: SparkSession, root: str, allowed_s: int = 3600) -> DataFrame:
    """Per hourly window and collection, how many events arrive later than the live
    series' allowed lateness, and so how far its counts can fall short of the full ones.

    ``events`` counts all events of the window, ``on_time`` those within the allowance,
    ``beyond_allowance`` the rest and ``shortfall_pct`` their share in percent.
    """
    lateness_us = F.unix_micros("received_at") - F.unix_micros("ts")
    ev = unique_events(events(spark, root), "collection", utc_hour("ts").alias("window_start"),
                       lateness_us.alias("_late_us"))
    agg = ev.groupBy("window_start", "collection").agg(
        F.count(F.lit(1)).alias("events"),
        F.count_if(F.col("_late_us") <= allowed_s * 1_000_000).alias("on_time"))
    beyond = F.col("events") - F.col("on_time")
    return agg.select("window_start", "collection", "events", "on_time", beyond.alias("beyond_allowance"),
                      (F.lit(100.0) * beyond.cast("double") / F.col("events").cast("double")).alias("shortfall_pct"))


LATE_DATA_EFFECT_SQL = f"""
WITH {EVENTS_SQL},
e AS (SELECT date_trunc('hour', timezone('UTC', ts)) AS window_start, collection,
        epoch_us(received_at) - epoch_us(ts) AS late_us FROM ev)
SELECT window_start, collection, count(*)::BIGINT AS events,
  count(*) FILTER (WHERE late_us <= 3600000000)::BIGINT AS on_time,
  count(*) FILTER (WHERE late_us > 3600000000)::BIGINT AS beyond_allowance,
  100.0 * (count(*) FILTER (WHERE late_us > 3600000000))::DOUBLE / count(*)::DOUBLE AS shortfall_pct
FROM e GROUP BY ALL
"""
