"""Analyses behind the event dashboards that combine several grains, ranks or tables of events."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carelens.functions.json import json_value, parse_props
from carelens.functions.text import strip_ws
from carelens.operators.asof import join_latest_before
from carelens.operators.events import event_rollup, unique_events
from carelens.operators.filters import with_point
from carelens.operators.ranks import value_frequencies
from carelens.operators.visits import visits
from carelens.sources.tables import read_table

COLLECTIONS = ["pageviews", "signups", "purchases", "user_actions", "sensor_readings", "errors", "game_scores"]


def event_dashboard_rollup(spark: SparkSession, root: str, start: datetime = datetime(2024, 1, 1),
                           end: datetime = datetime(2024, 4, 1)) -> DataFrame:
    """Events, sum, mean and median value and distinct users per collection for every hour, day
    and month, so that a dashboard reads any of its tiles and charts from one table."""
    return event_rollup(read_table(spark, root, "app_events"), start, end, "collection", COLLECTIONS, "value", "user.id")


EVENT_DASHBOARD_ROLLUP_SQL = """
WITH ev AS (SELECT DISTINCT event_id, collection, ts AT TIME ZONE 'UTC' AS t, value, "user".id AS u FROM app_events
            WHERE ts >= TIMESTAMPTZ '2024-01-01 00:00:00+00' AND ts < TIMESTAMPTZ '2024-04-01 00:00:00+00'),
domain AS (
  SELECT g.grain, b.bucket_start, c.collection
  FROM (VALUES ('hour', INTERVAL 1 HOUR), ('day', INTERVAL 1 DAY), ('month', INTERVAL 1 MONTH)) g(grain, step),
    LATERAL (SELECT unnest(generate_series(TIMESTAMP '2024-01-01', TIMESTAMP '2024-03-31 23:00:00', g.step)) AS bucket_start) b,
    (VALUES ('pageviews'), ('signups'), ('purchases'), ('user_actions'), ('sensor_readings'), ('errors'), ('game_scores')) c(collection)),
grains AS (SELECT unnest(['hour', 'day', 'month']) AS grain),
measured AS (
  SELECT grain, date_trunc(grain, t) AS bucket_start, collection, count(*) AS events, sum(value) AS total,
    avg(value) AS average, median(value) AS median, count(DISTINCT u) AS users
  FROM ev, grains GROUP BY ALL)
SELECT grain, bucket_start, collection, coalesce(events, 0)::BIGINT AS events, total, average, median,
  coalesce(users, 0)::BIGINT AS users
FROM domain LEFT JOIN measured USING (grain, bucket_start, collection)
"""


def score_frequency(spark: SparkSession, root: str) -> DataFrame:
    """How often each game score was reached, most frequent first, with the percentile it stands for."""
    score = json_value(parse_props("props"), "$.score", "double").cast("long").alias("score")
    games = read_table(spark, root, "app_events").where(F.col("collection") == "game_scores")
    return value_frequencies(unique_events(games, score), "score", "games")


SCORE_FREQUENCY_SQL = """
WITH ev AS (SELECT DISTINCT event_id, CASE WHEN json_valid(props) THEN props END AS props FROM app_events
            WHERE collection = 'game_scores'),
f AS (SELECT json_extract(props, '$.score')::BIGINT AS score, count(*) AS games FROM ev
      WHERE json_type(props, '$.score') IN ('UBIGINT', 'BIGINT', 'DOUBLE') GROUP BY ALL)
SELECT row_number() OVER (ORDER BY games DESC, score) AS rank, score, games,
  100.0 * (sum(games) OVER (ORDER BY score))::DOUBLE / (sum(games) OVER ())::DOUBLE AS percentile
FROM f
"""


def credit_last_ad(events: DataFrame) -> DataFrame:
    """Ad views, and purchases credited to the ad their buyer saw last before, per advertiser.

    Spellings of an advertiser that agree once stripped and in lower case are one. Purchases
    without an earlier ad view of a known user are credited to the null advertiser, which is
    always there.
    """
    spark = events.sparkSession
    advertiser = F.lower(strip_ws("ad_advertiser"))
    once = unique_events(events.where(F.col("collection").isin("pageviews", "purchases")), "collection", "ts",
                         F.col("user.id").alias("user_id"), advertiser.alias("advertiser"), "value")
    views = once.where((F.col("collection") == "pageviews") & (F.length("advertiser") > 0))
    bought = once.where(F.col("collection") == "purchases").select("event_id", "ts", "user_id", "value")
    credited = join_latest_before(bought, views.select("event_id", "ts", "user_id", "advertiser"), "user_id", "ts",
                                  ["advertiser"], "event_id")
    nobody = spark.range(1).select(F.lit(None).cast("string").alias("advertiser"), F.lit(0).cast("long").alias("ad_views"))
    seen = views.groupBy("advertiser").agg(F.count(F.lit(1)).alias("ad_views")).unionByName(nobody)
    sales = credited.groupBy("advertiser").agg(
        F.count(F.lit(1)).alias("purchases"), F.count_distinct("user_id").alias("buyers"), F.sum("value").alias("revenue"))
    sales = sales.withColumnRenamed("advertiser", "_to")
    return (seen.join(sales, F.col("advertiser").eqNullSafe(F.col("_to")), "left").drop("_to")
            .fillna({"purchases": 0, "buyers": 0}))


def purchases_by_last_ad(spark: SparkSession, root: str) -> DataFrame:
    """What each advertiser brings in: purchases credited to the last ad the buyer saw before."""
    return credit_last_ad(read_table(spark, root, "app_events"))


PURCHASES_BY_LAST_AD_SQL = """
WITH ev AS (SELECT DISTINCT event_id, collection, ts, "user".id AS u, value,
              lower(regexp_replace(ad_advertiser, '^\\s+|\\s+$', '', 'g')) AS advertiser FROM app_events),
views AS (SELECT * FROM ev WHERE collection = 'pageviews' AND length(advertiser) > 0),
credited AS (
  SELECT p.event_id, p.u, p.value,
    (SELECT max(struct_pack(ts := v.ts, id := v.event_id, a := v.advertiser)) FROM views v WHERE v.u = p.u AND v.ts < p.ts).a
      AS advertiser
  FROM ev p WHERE p.collection = 'purchases'),
names AS (SELECT advertiser, count(*) AS ad_views FROM views GROUP BY ALL UNION ALL SELECT NULL, 0)
SELECT n.advertiser, n.ad_views, count(c.event_id) AS purchases, count(DISTINCT c.u) AS buyers, sum(c.value) AS revenue
FROM names n LEFT JOIN credited c ON c.advertiser IS NOT DISTINCT FROM n.advertiser
GROUP BY n.advertiser, n.ad_views
"""


def user_visits(spark: SparkSession, root: str) -> DataFrame:
    """Each user's visits, to see who comes back, how soon, and in which visit they buy."""
    once = unique_events(read_table(spark, root, "app_events"), F.col("user.id").alias("user_id"), "ts", "collection")
    return visits(once, "user_id", "ts", "event_id", counted={"purchases": F.col("collection") == "purchases"})


USER_VISITS_SQL = """
WITH ev AS (SELECT DISTINCT event_id, "user".id AS user_id, ts, collection FROM app_events WHERE "user".id IS NOT NULL),
f AS (SELECT *, coalesce(ts - lag(ts) OVER w > INTERVAL 30 MINUTE, true)::INT AS starts FROM ev WINDOW w AS (PARTITION BY user_id ORDER BY ts, event_id)),
n AS (SELECT *, sum(starts) OVER (PARTITION BY user_id ORDER BY ts, event_id ROWS UNBOUNDED PRECEDING)::BIGINT AS visit FROM f),
v AS (SELECT user_id, visit, min(ts) AS started, max(ts) AS ended, count(*) AS events,
        count(*) FILTER (WHERE collection = 'purchases') AS purchases FROM n GROUP BY ALL)
SELECT *, floor((epoch_us(started) - epoch_us(lag(ended) OVER (PARTITION BY user_id ORDER BY visit))) / 1000000)::BIGINT AS away_s FROM v
"""

DEEPEST_ZOOM = 14


def map_cells(events: DataFrame, deepest: int = DEEPEST_ZOOM) -> DataFrame:
    """Events and users per collection and Web Mercator map cell at every zoom from 0 to ``deepest``.

    Events are reduced to the cells of the deepest zoom first; coarser cells are sums of those and
    count the distinct users among their cells. Places off the map are ignored.
    """
    placed = with_point(unique_events(events, "collection", "coords", F.col("user.id").alias("user_id")))
    placed = placed.where((F.col("lon") >= -180) & (F.col("lon") < 180) & F.col("lat").between(-85, 85))
    lat, size = F.radians("lat"), float(1 << deepest)
    x = F.floor(size * (F.col("lon") + 180) / 360)
    y = F.floor(size * (1 - F.log(F.tan(lat) + 1 / F.cos(lat)) / F.pi()) / 2)
    finest = placed.groupBy("collection", x.cast("int").alias("_x"), y.cast("int").alias("_y"), "user_id").agg(F.count(F.lit(1)).alias("_n"))
    cells = F.array(*[F.struct(F.lit(z).alias("zoom"), F.shiftright("_x", deepest - z).alias("x"), F.shiftright("_y", deepest - z).alias("y"))
                      for z in range(deepest + 1)])
    per_user = finest.select("collection", "user_id", "_n", F.inline(cells)).groupBy("collection", "zoom", "x", "y", "user_id").agg(
        F.sum("_n").alias("_n"))
    return per_user.groupBy("collection", "zoom", "x", "y").agg(F.sum("_n").alias("events"), F.count("user_id").alias("users"))


def event_heat_map(spark: SparkSession, root: str) -> DataFrame:
    """The heat map's cells at every zoom level, so that it can show any number of events."""
    return map_cells(read_table(spark, root, "app_events"))


EVENT_HEAT_MAP_SQL = """
WITH ev AS (SELECT DISTINCT event_id, collection, coords[1] AS lon, coords[2] AS lat, "user".id AS u FROM app_events
            WHERE len(coords) = 2 AND coords[1] >= -180 AND coords[1] < 180 AND coords[2] BETWEEN -85 AND 85)
SELECT collection, z.zoom::INT AS zoom, floor(pow(2, zoom) * (lon + 180) / 360)::INT AS x,
  floor(pow(2, zoom) * (1 - ln(tan(radians(lat)) + 1 / cos(radians(lat))) / pi()) / 2)::INT AS y, count(*) AS events,
  count(DISTINCT u) AS users
FROM ev, (SELECT range AS zoom FROM range(15)) z GROUP BY ALL
"""
