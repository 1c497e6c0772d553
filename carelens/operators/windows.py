"""Window measures over aggregated rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def share_of_total(df: DataFrame, value: str, within: Sequence[str], name: str = "pct_of_total",
                   scale: float = 100.0) -> DataFrame:
    """Each row's percentage of its group's total, null when the total is 0 or null.

    Intended for aggregated rows (a handful per group).
    """
    w = Window.partitionBy(*within)
    total = F.sum(F.col(value)).over(w)
    return df.withColumn(name, F.try_divide(F.lit(scale) * F.col(value).cast("double"),
                                            total.cast("double")))


def scale_by_group(df: DataFrame, value: str, within: Sequence[str], buckets: int = 5,
                   scaled: str = "scaled", bucket: str = "bucket") -> DataFrame:
    """Min-max scale ``value`` within each group to 0-1 and cut it into ``buckets`` stops.

    ``scaled`` is null when the value is null or all values of the group are equal;
    ``bucket = min(floor(buckets * scaled), buckets - 1)`` and null with ``scaled``.
    """
    w = Window.partitionBy(*within)
    v = F.col(value).cast("double")
    lo, hi = F.min(v).over(w), F.max(v).over(w)
    s = F.when(hi > lo, (v - lo) / (hi - lo))
    out = df.withColumn(scaled, s)
    return out.withColumn(bucket, F.when(F.col(scaled).isNotNull(),
                                         F.least(F.floor(F.col(scaled) * buckets),
                                                 F.lit(buckets - 1)).cast("int")))


def stack_series(df: DataFrame, bucket: Sequence[str], series: str, value: str,
                 lower: str = "lower", upper: str = "upper") -> DataFrame:
    """Running bounds for a stacked chart: within a bucket, series stack in ascending order;
    ``lower`` sums the values before the row, ``upper = lower + value``; null counts as 0."""
    w = (Window.partitionBy(*bucket).orderBy(series)
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    v = F.coalesce(F.col(value), F.lit(0))
    running = F.sum(v).over(w)
    return df.withColumn(upper, running).withColumn(lower, F.col(upper) - v)


def change_from_previous(df: DataFrame, partition: Sequence[str], step: str, value: str,
                         name: str = "change", gap: int = 1) -> Column:
    """Expression (to be selected over ``df``) for ``value`` minus its value at
    ``step - gap`` in the same partition; null unless that earlier row exists."""
    w = Window.partitionBy(*partition).orderBy(step)
    prev_step = F.lag(F.col(step)).over(w)
    prev_value = F.lag(F.col(value)).over(w)
    return F.when(prev_step == F.col(step) - gap, F.col(value) - prev_value).alias(name)
