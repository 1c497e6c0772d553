"""Joining each row with the latest earlier row of another table."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

MICROS_PER_SECOND = 1_000_000


def join_latest_before(left: DataFrame, right: DataFrame, by: str, ts: str, carried: Sequence[str],
                       tie: str, span_seconds: int = 86_400) -> DataFrame:
    """``left`` with ``carried`` columns of the latest ``right`` row of the same ``by`` strictly before ``ts``.

    Among right rows at one ``ts`` the largest ``tie`` wins. Left rows without an earlier right
    row, or with a null ``by``, have nulls. The columns ``carried`` must not be in ``left``.

    A key's rows are cut into spans of time, so one with a large share of all rows is spread over
    many tasks. Each span looks back within itself; what it inherits is one row per key and span
    that has right rows or asks for them, found in a second, much smaller pass.
    """
    micros = F.unix_micros(ts)
    span = F.floor(micros / F.lit(span_seconds * MICROS_PER_SECOND)).alias("_span")
    seen = F.struct(micros.alias("_at"), F.col(tie).alias("_tie"), *carried)
    offers = right.where(F.col(by).isNotNull()).select(F.col(by), span, micros.alias("_micros"), seen.alias("_seen"))
    asks = left.where(F.col(by).isNotNull()).withColumn("_row", F.struct(*left.columns))
    asks = asks.select(F.col(by), span, micros.alias("_micros"), "_row")
    rows = offers.unionByName(asks, allowMissingColumns=True)

    earlier = Window.partitionBy(by, "_span").orderBy("_micros").rangeBetween(Window.unboundedPreceding, -1)
    near = rows.withColumn("_near", F.max("_seen").over(earlier)).where(F.col("_row").isNotNull())

    spans = rows.groupBy(by, "_span").agg(F.max("_seen").alias("_last"))
    before = Window.partitionBy(by).orderBy("_span").rowsBetween(Window.unboundedPreceding, -1)
    inherited = spans.select(by, "_span", F.max("_last").over(before).alias("_far"))

    found = near.join(inherited, [by, "_span"], "left").withColumn("_seen", F.coalesce("_near", "_far"))
    joined = found.select("_row.*", *[F.col(f"_seen.{c}").alias(c) for c in carried])
    return joined.unionByName(left.where(F.col(by).isNull()), allowMissingColumns=True)
