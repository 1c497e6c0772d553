"""Every version of each rate quote with the time it was valid."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from carelens.plans.loads import QUOTE_COLUMNS, merge_into_table, merged_table
from carelens.session import job_dir
from carelens.sources.tables import read_table

COMPARED = [c for c in QUOTE_COLUMNS if c not in ("quote_id", "loaded_at", "source_file")]
HISTORY_COLUMNS = [*QUOTE_COLUMNS, "version", "valid_to", "changed"]


def with_validity(quotes: DataFrame) -> DataFrame:
    """Number each quote's versions, close each at the next one's load and name what it changed.

    Copies of a version count once. ``changed`` lists the columns that differ from the version
    before; it is empty for the first version and for a load that changes nothing. All steps
    share one shuffle by quote.
    """
    versions = quotes.repartition("quote_id").dropDuplicates(["quote_id", "loaded_at"])
    by_load = Window.partitionBy("quote_id").orderBy("loaded_at")
    before = F.lag(F.struct(*COMPARED)).over(by_load)
    differing = [F.when(~F.col(c).eqNullSafe(F.col("_before")[c]), F.lit(c)) for c in COMPARED]
    changed = F.when(F.col("version") > 1, F.array_compact(F.array(*differing))).otherwise(F.array().cast("array<string>"))
    return (versions.withColumn("version", F.row_number().over(by_load)).withColumn("valid_to", F.lead("loaded_at").over(by_load))
            .withColumn("_before", before).withColumn("changed", changed).select(*HISTORY_COLUMNS))


def merge_loads(spark: SparkSession, path: str, loads: DataFrame) -> DataFrame:
    """Merge rate quote loads into the history stored at ``path`` and return the whole history.

    Loads may come in any order and more than once: a late one takes its place between the
    versions around it. Only the buckets of quotes that a load touches are read and rewritten.
    """
    def merge(stored: DataFrame | None, batch: DataFrame) -> DataFrame:
        return with_validity(batch if stored is None else stored.unionByName(batch))

    merge_into_table(spark, path, loads.select(*QUOTE_COLUMNS), merge=merge)
    history = merged_table(spark, path)
    return with_validity(loads.select(*QUOTE_COLUMNS)) if history is None else history.select(*HISTORY_COLUMNS)


def quotes_at(history: DataFrame, moment: datetime) -> DataFrame:
    """The quotes as they stood at ``moment``, at most one version of each."""
    valid = (F.col("loaded_at") <= F.lit(moment)) & (F.col("valid_to").isNull() | (F.col("valid_to") > F.lit(moment)))
    return history.where(valid).select(*QUOTE_COLUMNS)


def rate_quote_history(spark: SparkSession, root: str) -> DataFrame:
    """Every version of each quote with its validity, so that earlier reports can be rebuilt."""
    return merge_loads(spark, job_dir(spark, "rate_quote_history", root), read_table(spark, root, "rate_quotes"))


_CHANGED_SQL = ", ".join(f"CASE WHEN row_number() OVER w > 1 AND {c} IS DISTINCT FROM lag({c}) OVER w THEN '{c}' END" for c in COMPARED)

RATE_QUOTE_HISTORY_SQL = f"""
SELECT {", ".join(QUOTE_COLUMNS)}, row_number() OVER w AS version, lead(loaded_at) OVER w AS valid_to,
  list_filter([{_CHANGED_SQL}], lambda c: c IS NOT NULL) AS changed
FROM (SELECT DISTINCT * FROM rate_quotes) WINDOW w AS (PARTITION BY quote_id ORDER BY loaded_at)
"""
