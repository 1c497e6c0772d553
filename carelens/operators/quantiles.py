"""Exact median without gathering a group's values into one task.

``percentile``/``median`` merge every distinct value of a group into a single task's
memory, which fails for a group holding a large share of all rows. Here the value
range of each group is narrowed instead:

1. Count the values of each group and find the 1-based ranks of its middle value(s).
2. While a rank's candidate range ``[lo, hi]`` still holds more than ``finish_at``
   values, cut it into ``buckets`` equal-width buckets, count values per bucket (a
   grouped aggregate: work spreads over all tasks), and keep the bucket that holds
   the rank. The range holding the rank strictly shrinks every round.
3. Rank the at most ``finish_at`` values left in each range with a window, and
   average the two middle values (1, 2, 3, 4 gives 2.5).

Per round only one row per (group, rank) is kept as state; it is checkpointed so
the plan does not grow with the number of rounds.
"""

from __future__ import annotations

import sys
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from carelens.operators.reshape import join_null_safe
from carelens.session import checkpoint_root

STATE_BROADCAST_ROWS = 100_000


def _join_state(vals: DataFrame, state: DataFrame, keys: list[str], state_rows: int) -> DataFrame:
    """Equi-join on the group keys; the state (one row per group and rank) is broadcast
    only while its counted size is small."""
    side = F.broadcast(state) if state_rows <= STATE_BROADCAST_ROWS else state
    return join_null_safe(vals, side, keys)


def _bucket_of(value: Column, low: Column, high: Column, buckets: int) -> Column:
    """The equal-width bucket of a value; infinite values and NaN get buckets of their own.

    Halves are compared, since the width of the widest finite range is not finite.
    """
    low, high = F.greatest(low, F.lit(-sys.float_info.max)), F.least(high, F.lit(sys.float_info.max))
    part = F.coalesce(F.try_divide(value / 2 - low / 2, high / 2 - low / 2), F.lit(0.0))
    return (F.when(F.isnan(value), buckets + 1).when(value == float("inf"), buckets).when(value == float("-inf"), -1)
            .otherwise(F.least(F.floor(part * buckets), F.lit(buckets - 1))))


def exact_median(df: DataFrame, groups: Sequence[str], value: str, name: str = "median_value",
                 count_name: str = "valued_events", buckets: int = 1024,
                 finish_at: int = 200_000, max_rounds: int = 64) -> DataFrame:
    """Exact median of ``value`` per ``groups`` over non-null values, with the count used.

    Groups without a non-null value are absent. NaN counts as the largest value.
    """
    keys = list(groups)
    whole = not keys
    if whole:
        df, keys = df.withColumn("_all", F.lit(0)), ["_all"]
    spark = df.sparkSession
    checkpoint_root(spark)
    vals = df.select(*keys, F.col(value).cast("double").alias("_v")).where(F.col("_v").isNotNull())
    stats = vals.groupBy(*keys).agg(F.count(F.lit(1)).alias("_n"), F.min("_v").alias("_lo"),
                                    F.max("_v").alias("_hi"))

    summary = stats.agg(F.max("_n"), F.count(F.lit(1))).collect()[0]
    largest, state_rows = summary[0] or 0, 2 * summary[1]
    ranks = F.array(F.struct(F.lit(1).alias("_t"), F.floor((F.col("_n") + 1) / 2).alias("_k")),
                    F.struct(F.lit(2).alias("_t"), (F.floor(F.col("_n") / 2) + 1).alias("_k")))
    state = stats.select(*keys, "_n", F.inline(ranks), "_lo", "_hi",
                         F.lit(0).cast("long").alias("_below"), F.col("_n").alias("_cnt"))
    if largest > finish_at:
        # Rounds rescan the values and update the state, so both are materialised.
        vals = vals.checkpoint(eager=True)
        state = state.checkpoint(eager=True)
    else:
        max_rounds = 0
    open_cond = (F.col("_lo") < F.col("_hi")) & (F.col("_cnt") > finish_at)
    for _ in range(max_rounds):
        opened = state.where(open_cond)
        if opened.isEmpty():
            break
        joined = _join_state(vals, opened.select(*keys, "_t", "_lo", "_hi"), keys, state_rows)
        bucket = _bucket_of(F.col("_v"), F.col("_lo"), F.col("_hi"), buckets)
        hist = (joined.where(F.col("_v").between(F.col("_lo"), F.col("_hi")))
                .groupBy(*keys, "_t", bucket.alias("_b"))
                .agg(F.count(F.lit(1)).alias("_c"), F.min("_v").alias("_blo"), F.max("_v").alias("_bhi")))
        # At most ``buckets`` rows per (group, rank) meet in this window.
        w = Window.partitionBy(*keys, "_t").orderBy("_b").rowsBetween(Window.unboundedPreceding, 0)
        hist = join_null_safe(hist, opened.select(*keys, "_t", "_n", "_k", "_below"), [*keys, "_t"])
        hist = hist.withColumn("_cum", F.sum("_c").over(w))
        chosen = hist.where((F.col("_below") + F.col("_cum") - F.col("_c") < F.col("_k"))
                            & (F.col("_below") + F.col("_cum") >= F.col("_k")))
        narrowed = chosen.select(*keys, "_n", "_t", "_k", F.col("_blo").alias("_lo"),
                                 F.col("_bhi").alias("_hi"),
                                 (F.col("_below") + F.col("_cum") - F.col("_c")).alias("_below"),
                                 F.col("_c").alias("_cnt"))
        state = state.where(~open_cond).unionByName(narrowed).checkpoint(eager=True)
    settled = state.where(F.col("_lo") == F.col("_hi")).select(*keys, "_n", "_t", F.col("_lo").alias("_x"))
    remaining = state.where(F.col("_lo") < F.col("_hi"))
    # Each remaining range holds at most ``finish_at`` values (unless max_rounds ran out).
    cand = _join_state(vals, remaining.select(*keys, "_n", "_t", "_k", "_lo", "_hi", "_below"), keys,
                       state_rows).where(F.col("_v").between(F.col("_lo"), F.col("_hi")))
    rn = F.row_number().over(Window.partitionBy(*keys, "_t").orderBy("_v"))
    picked = (cand.withColumn("_r", rn).where(F.col("_below") + F.col("_r") == F.col("_k"))
              .select(*keys, "_n", "_t", F.col("_v").alias("_x")))
    both = settled.unionByName(picked)
    out = both.groupBy(*keys).agg(F.avg("_x").alias(name), F.first("_n").alias(count_name))
    return out.drop("_all") if whole else out
