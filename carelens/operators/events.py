"""Dashboard measures over event collections.

Every measure counts an event once: redelivered copies share ``event_id`` and are
identical, so each operator projects ``event_id`` with the columns it needs and
removes copies with a hash aggregate on them before grouping. ``by`` entries are
column names or Columns (for example ``utc_date("ts").alias("day")``); a null group
value forms its own group.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date, datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from carelens.functions.time import GRAINS, as_utc, utc_date, utc_hour, utc_month, utc_start
from carelens.functions.util import as_col, mean_of
from carelens.operators.quantiles import exact_median
from carelens.operators.reshape import complete_domain, join_null_safe
from carelens.session import checkpoint_root

ByArg = Sequence[Column | str]


def _cols(by: ByArg) -> list[Column]:
    return [F.col(c) if isinstance(c, str) else c for c in by]


def unique_events(events: DataFrame, *columns: Column | str) -> DataFrame:
    """``event_id`` plus ``columns``, one row per event."""
    projected = events.select(F.col("event_id"), *_cols(columns))
    return projected.distinct()


def _prepared(events: DataFrame, by: ByArg, target: Column | str | None):
    names_df = events.select(*_cols(by))
    names = names_df.columns
    cols = list(_cols(by))
    if target is not None:
        cols.append((F.col(target) if isinstance(target, str) else target).alias("_target"))
    return unique_events(events, *cols), names


def event_count(events: DataFrame, by: ByArg = ()) -> DataFrame:
    """Events per group (``events``)."""
    ev, names = _prepared(events, by, None)
    return ev.groupBy(*names).agg(F.count(F.lit(1)).alias("events"))


def event_sum(events: DataFrame, target: Column | str, by: ByArg = ()) -> DataFrame:
    """Sum of a property per group (``total_value``, null when nothing is summed) and the
    number of events having it (``valued_events``)."""
    ev, names = _prepared(events, by, target)
    return ev.groupBy(*names).agg(F.sum("_target").alias("total_value"),
                                  F.count("_target").alias("valued_events"))


def event_average(events: DataFrame, target: Column | str, by: ByArg = ()) -> DataFrame:
    """Mean of a property per group, skipping events without it (``avg_value``)."""
    ev, names = _prepared(events, by, target)
    return ev.groupBy(*names).agg(mean_of("_target").alias("avg_value"),
                                  F.count("_target").alias("valued_events"))


def event_median(events: DataFrame, target: Column | str, by: ByArg = (), approx: bool = False,
                 accuracy: int = 10_000) -> DataFrame:
    """Median of a property per group (``median_value``) and the values used.

    Exact by default: even counts average the two middle values, and no group's values
    are gathered into one task. ``approx=True`` uses mergeable quantile sketches whose
    answer is a value within ``1/accuracy`` of the middle rank. For the exact median, the events
    without copies are checkpointed, so the source is read once.
    """
    ev, names = _prepared(events, by, target)
    if approx:
        return ev.groupBy(*names).agg(F.percentile_approx("_target", 0.5, accuracy).alias("median_value"),
                                      F.count("_target").alias("valued_events"))
    checkpoint_root(events.sparkSession)
    ev = ev.checkpoint()
    med = exact_median(ev, names, "_target")
    groups = ev.select(*names).distinct()
    joined = join_null_safe(groups, med, names, "left") if names else med
    return joined.fillna({"valued_events": 0}).select(
        *names, "median_value", F.col("valued_events").cast("long").alias("valued_events"))


def approx_distinct(c: Column | str, lg_k: int = 14) -> Column:
    """Mergeable HyperLogLog estimate of distinct non-null values.

    The sketch keeps exact hash lists while a group is small and about 1% relative
    error (lg_k = 14) once it is large; per group it holds at most 2**lg_k registers.
    """
    return F.hll_sketch_estimate(F.hll_sketch_agg(c, lg_k)).cast("double")


def event_count_unique(events: DataFrame, target: Column | str, by: ByArg = (), approx: bool = False,
                       lg_k: int = 14) -> DataFrame:
    """Distinct non-null values of a property per group (``unique``; a double estimate
    with ``approx=True``). Copies cannot change a distinct count, so no dedupe runs."""
    t = (F.col(target) if isinstance(target, str) else target).alias("_target")
    df = events.select(*_cols(by), t)
    names = [c for c in df.columns if c != "_target"]
    measure = approx_distinct("_target", lg_k) if approx else F.count_distinct("_target")
    return df.groupBy(*names).agg(measure.alias("unique"))


def event_select_unique(events: DataFrame, targets: ByArg) -> DataFrame:
    """The distinct value combinations of ``targets`` as rows, with their event counts."""
    ev, names = _prepared(events, targets, None)
    return ev.groupBy(*names).agg(F.count(F.lit(1)).alias("events"))


BUCKETS = {"hour": (utc_hour, "INTERVAL 1 HOUR"), "day": (utc_date, "INTERVAL 1 DAY"),
           "month": (utc_month, "INTERVAL 1 MONTH")}


def bucket_sequence(interval: str, start: datetime | date, end: datetime | date) -> Column:
    """Array of the starts of every hour, day or month of ``[start, end)``."""
    step = F.expr(BUCKETS[interval][1])
    if interval == "hour":
        return F.sequence(F.lit(as_utc(start)), F.lit(as_utc(end)) - step, step)
    lo, hi = (d if isinstance(d, date) and not isinstance(d, datetime) else as_utc(d).date() for d in (start, end))
    return F.sequence(F.lit(lo), F.date_sub(F.lit(hi), 1), step)


def in_every_bucket(measured: DataFrame, bucket: str, starts: Column, groups: Sequence[str]) -> DataFrame:
    """``measured`` with a row for each of its groups and every bucket; measures of empty ones are null."""
    found = measured.select(*groups).distinct().select(F.explode(starts).alias(bucket), *groups)
    return join_null_safe(found, measured, [bucket, *groups], "left")


SERIES_MEASURES = {"mean": ("avg_value", mean_of), "sum": ("total_value", F.sum), "distinct": ("unique_values", F.count_distinct)}


def event_series(events: DataFrame, interval: str, start: datetime | date, end: datetime | date,
                 by: ByArg = (), groups: Sequence[str] | None = None, target: Column | str | None = None,
                 ts: str = "ts", bucket_name: str | None = None, measures: Sequence[str] = ("mean",)) -> DataFrame:
    """Events (and measures of ``target``) per hour, day or month of ``[start, end)``, per group.

    ``measures`` are any of mean (``avg_value``), sum (``total_value``), median
    (``median_value``) and distinct (``unique_values``). Every bucket is present: on its own,
    for each declared value ``groups`` of a single ``by`` column, or else for each group that
    has events in the range. Empty buckets have 0 events and distinct values, other measures
    are null. The buckets are generated, not scanned.
    """
    name = bucket_name or interval
    bucket = BUCKETS[interval][0](ts).alias(name)
    lo_ts = as_utc(datetime(start.year, start.month, start.day) if not isinstance(start, datetime) else start)
    hi_ts = as_utc(datetime(end.year, end.month, end.day) if not isinstance(end, datetime) else end)
    in_range = events.where((F.col(ts) >= F.lit(lo_ts)) & (F.col(ts) < F.lit(hi_ts)))
    ev, names = _prepared(in_range, [bucket, *by], target)
    if groups is not None:
        ev = ev.where(F.col(names[1]).isin(list(groups)))
    wanted = list(measures) if target is not None else []
    agg = ev.groupBy(*names).agg(F.count(F.lit(1)).alias("events"), *(
        SERIES_MEASURES[m][1]("_target").alias(SERIES_MEASURES[m][0]) for m in wanted if m != "median"))
    if "median" in wanted:
        agg = join_null_safe(agg, exact_median(ev, names, "_target").drop("valued_events"), names, "left")
    starts = bucket_sequence(interval, start, end)
    empty = {"events": 0} | ({"unique_values": 0} if "distinct" in wanted else {})
    if groups is None and len(names) > 1:
        return in_every_bucket(agg, name, starts, names[1:]).fillna(empty)
    domain = events.sparkSession.range(1).select(F.explode(starts).alias(name))
    if groups is not None:
        domain = domain.select(name, F.explode(F.array(*[F.lit(g) for g in groups])).alias(names[1]))
    return complete_domain(agg, domain, names, empty)


def event_rollup(events: DataFrame, start: datetime, end: datetime, by: str, groups: Sequence[str],
                 target: Column | str, actor: Column | str, ts: str = "ts",
                 grains: Sequence[str] = GRAINS) -> DataFrame:
    """Count, sum, mean, exact median of ``target`` and distinct ``actor`` values per hour, day and month.

    One row per grain, bucket of ``[start, end)`` and declared value ``groups`` of ``by``; ``start``
    and ``end`` begin a bucket of every grain. Events without copies are checkpointed, so the
    source is read once for all grains. Counts and sums are grouped by hour (the finest grain)
    first and those few rows add up to the coarser grains. Users are reduced to one row per finest
    bucket before they are counted, and the median never gathers a group's values in one task.
    Empty buckets have 0 events and users; their other measures are null.
    """
    spark = events.sparkSession
    in_range = events.where((F.col(ts) >= F.lit(as_utc(start))) & (F.col(ts) < F.lit(as_utc(end)))
                            & F.col(by).isin(list(groups)))
    ev = unique_events(in_range, F.col(by), utc_start(ts, grains[0]).alias("_finest"),
                       as_col(target).cast("double").alias("_target"), as_col(actor).alias("_actor"))
    checkpoint_root(spark)
    ev = ev.checkpoint()

    def in_every_grain(rows: DataFrame) -> DataFrame:
        buckets = F.array(*[F.struct(F.lit(g).alias("grain"), utc_start("_finest", g).alias("bucket_start")) for g in grains])
        return rows.select(F.inline(buckets), *rows.columns)

    keys = ["grain", "bucket_start", by]
    finest = ev.groupBy("_finest", by).agg(F.count(F.lit(1)).alias("events"), F.sum("_target").alias("total"),
                                           F.count("_target").alias("valued"))
    sums = in_every_grain(finest).groupBy(*keys).agg(
        F.sum("events").alias("events"), F.sum("total").alias("total"),
        F.try_divide(F.sum("total"), F.sum("valued")).alias("average"))
    users = (in_every_grain(ev.where(F.col("_actor").isNotNull()).select("_finest", by, "_actor").distinct())
             .groupBy(*keys).agg(F.count_distinct("_actor").alias("users")))
    valued = in_every_grain(ev.where(F.col("_target").isNotNull()).select("_finest", by, "_target"))
    medians = exact_median(valued, keys, "_target", "median").drop("valued_events")

    hours = spark.range(1).select(F.explode(bucket_sequence("hour", start, end)).alias("_finest"))
    domain = in_every_grain(hours).select("grain", "bucket_start").distinct()
    domain = domain.select("grain", "bucket_start", F.explode(F.array(*[F.lit(g) for g in groups])).alias(by))
    measured = sums.join(users, keys, "left").join(medians, keys, "left")
    return complete_domain(measured, domain, keys, {"events": 0, "users": 0}).select(
        *keys, "events", "total", "average", "median", "users")


def top_groups(df: DataFrame, by: str, score: Column | str, k: int = 10) -> DataFrame:
    """Leaderboard: best ``score`` (``best``) and number of rows (``games``) per ``by``; the
    ``k`` best, ties by key, with their rank. Each task keeps its own best ``k`` before
    the merge."""
    s = F.col(score) if isinstance(score, str) else score
    per = df.groupBy(by).agg(F.max(s).alias("best"), F.count(F.lit(1)).alias("games"))
    top = per.orderBy(F.col("best").desc(), F.col(by).asc()).limit(k)
    w = Window.orderBy(F.col("best").desc(), F.col(by).asc())
    return top.withColumn("rank", F.row_number().over(w).cast("int"))


def funnel(df: DataFrame, actor: str, steps: list[tuple[str, Column]]) -> DataFrame:
    """Actors left at each step: an actor reaches step i when it matches steps 1..i, in any
    time order.

    One aggregate per actor records which steps it matched (combined map-side, so an
    actor with very many events is a single row per task before the shuffle); a
    second counts the actors reaching each step. Null actors are ignored.
    """
    flagged = df.where(F.col(actor).isNotNull()).groupBy(actor).agg(
        *[F.bool_or(cond).alias(f"_s{i}") for i, (_, cond) in enumerate(steps, start=1)])
    reach = []
    cond = F.lit(True)
    for i in range(1, len(steps) + 1):
        cond = cond & F.col(f"_s{i}")
        reach.append(F.count_if(cond).alias(f"_r{i}"))
    counts = flagged.agg(*reach)
    entries = [F.struct(F.lit(i).alias("step"), F.lit(label).alias("collection"),
                        F.col(f"_r{i}").alias("users")) for i, (label, _) in enumerate(steps, start=1)]
    return counts.select(F.inline(F.array(*entries)))
