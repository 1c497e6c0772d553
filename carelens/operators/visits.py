"""Grouping events that follow each other closely into visits."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

MICROS_PER_SECOND = 1_000_000


def visits(events: DataFrame, by: str, ts: str, tie: str, gap_seconds: int = 1800,
           counted: Mapping[str, Column] | None = None, span_seconds: int = 86_400) -> DataFrame:
    """Visits per ``by``: an event more than ``gap_seconds`` after the one before starts a new one.

    Returns ``by``, visit (from 1), started, ended, events, one count per entry of ``counted`` and
    away_s, the whole seconds since the visit before. ``tie`` orders events of one moment. Rows
    with a null ``by`` are ignored; copies must have been removed.

    A user's events are cut into spans of time, so one with a large share of all events is spread
    over many tasks. Each span learns only the last moment of the span before; the pieces of
    visits that it yields are few, and are joined up across spans.
    """
    counted = counted or {}
    micros = F.unix_micros(ts)
    rows = events.where(F.col(by).isNotNull()).select(
        by, tie, micros.alias("_at"), F.floor(micros / F.lit(span_seconds * MICROS_PER_SECOND)).alias("_span"),
        *[c.cast("long").alias(n) for n, c in counted.items()])
    in_span, of_user = Window.partitionBy(by, "_span").orderBy("_at", tie), Window.partitionBy(by)
    spans = rows.groupBy(by, "_span").agg(F.max("_at").alias("_last"))
    spans = spans.select(by, "_span", F.lag("_last").over(of_user.orderBy("_span")).alias("_earlier"))
    before = F.coalesce(F.lag("_at").over(in_span), "_earlier")
    starts = (before.isNull() | (F.col("_at") - before > gap_seconds * MICROS_PER_SECOND)).cast("long")
    pieces = (rows.join(spans, [by, "_span"]).withColumn("_starts", starts)
              .withColumn("_piece", F.sum("_starts").over(in_span.rowsBetween(Window.unboundedPreceding, 0)))
              .groupBy(by, "_span", "_piece")
              .agg(F.max("_starts").alias("_starts"), F.min("_at").alias("started"), F.max("_at").alias("ended"),
                   F.count(F.lit(1)).alias("events"), *[F.sum(n).alias(n) for n in counted]))
    number = F.sum("_starts").over(of_user.orderBy("_span", "_piece").rowsBetween(Window.unboundedPreceding, 0))
    whole = pieces.withColumn("visit", number).groupBy(by, "visit").agg(
        F.min("started").alias("started"), F.max("ended").alias("ended"), *[F.sum(n).alias(n) for n in ("events", *counted)])
    away = F.floor((F.col("started") - F.lag("ended").over(of_user.orderBy("visit"))) / MICROS_PER_SECOND)
    return whole.withColumn("away_s", away).select(
        by, "visit", F.timestamp_micros("started").alias("started"), F.timestamp_micros("ended").alias("ended"), "events", *counted, "away_s")
