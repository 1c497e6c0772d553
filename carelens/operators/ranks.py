"""Ranks and running totals over a whole table, without all rows in one task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from carelens.session import checkpoint_root


def running_total(df: DataFrame, order: Sequence[Column | str], value: Column, name: str) -> DataFrame:
    """Add ``name``: the sum of ``value`` over all rows up to and including each, in ``order``.

    ``order`` must leave no ties. Rows are range-partitioned and checkpointed in that order, each
    range sums its own, and one total per range is added up in one place. With a ``value`` of 1
    this is the row's rank.
    """
    checkpoint_root(df.sparkSession)
    ranged = df.repartitionByRange(*order).withColumn("_range", F.spark_partition_id()).withColumn("_value", value).checkpoint()
    ahead = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    before = (ranged.groupBy("_range").agg(F.sum("_value").alias("_sum"))
              .select("_range", F.coalesce(F.sum("_sum").over(ahead), F.lit(0)).alias("_before")))
    within = Window.partitionBy("_range").orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    return (ranged.withColumn("_own", F.sum("_value").over(within)).join(F.broadcast(before), "_range")
            .withColumn(name, F.col("_before") + F.col("_own")).drop("_range", "_value", "_own", "_before"))


def value_frequencies(df: DataFrame, value: str, count: str = "rows") -> DataFrame:
    """How often each non-null ``value`` occurs, its rank by that and its percentile.

    ``rank`` counts from 1 by falling frequency, ties by value, so no rank repeats. ``percentile``
    is the share of rows, in per cent, with this value or a lower one.
    """
    counts = df.where(F.col(value).isNotNull()).groupBy(value).agg(F.count(F.lit(1)).alias(count))
    lower = running_total(counts, [value], F.col(count), "_up_to")
    ranked = running_total(lower, [F.desc(count), F.asc(value)], F.lit(1).cast("long"), "rank")
    total = ranked.agg(F.max("_up_to").alias("_all"))
    return (ranked.crossJoin(F.broadcast(total))
            .select("rank", value, count, (100 * F.col("_up_to") / F.col("_all")).alias("percentile")))
