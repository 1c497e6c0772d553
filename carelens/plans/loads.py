"""Loading and maintaining stored tables: conformed rate quotes, the current-quotes
table, and SQL over named tables."""

from __future__ import annotations

import re
from collections.abc import Callable, Mapping
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType, LongType, StringType, StructField, StructType, TimestampType

from carelens.operators.reshape import conform_columns, domain_frame, stack_years
from carelens.operators.versions import latest_rows, merge_latest
from carelens.functions.text import whole_number
from carelens.plans.premiums import conform_rates
from carelens.session import job_dir
from carelens.sources.schemas import RATE_QUOTES
from carelens.sources.sinks import read_if_exists, stored
from carelens.sources.sql import query_tables
from carelens.sources.tables import read_table

CONFORMED_COLUMNS = ["quote_id", "plan_year", "state_code", "issuer_id", "rating_area", "counties",
                     "market_place", "metal_level", "age", "premium", "rate", "loaded_at"]


def load_rate_files(spark: SparkSession, root: str) -> DataFrame:
    """Conformed rate quotes of all plan years, written partitioned by plan year.

    Every raw row is kept (corrections and repeats included); a rerun replaces the
    whole output.
    """
    conformed = conform_rates(read_table(spark, root, "rate_quotes"))
    return stored(conformed, job_dir(spark, "load_rate_files", root), partition_by=["plan_year"],
                  columns=CONFORMED_COLUMNS, mode="overwrite")


LOAD_RATE_FILES_SQL = """
SELECT quote_id, plan_year, state_code, issuer_id, rating_area, counties, market_place, metal_level,
  CASE WHEN regexp_matches(regexp_replace(age, '^\\s+|\\s+$', '', 'g'), '^[0-9]+$')
       THEN TRY_CAST(regexp_replace(age, '^\\s+|\\s+$', '', 'g') AS INTEGER) END AS age,
  tobacco_premium AS premium, individual_rate AS rate, loaded_at
FROM rate_quotes
"""

QUOTE_COLUMNS = [f.name for f in RATE_QUOTES.fields]


BUCKET_COLUMN = "key_bucket"
SLOT_COLUMN = "slot"


def _live_slots(spark: SparkSession, path: str) -> tuple[int, int, dict[int, int]]:
    """Number of the last finished merge, the table's bucket count and each bucket's live slot."""
    found = read_if_exists(spark, f"{path}/live")
    rows = found.collect() if found is not None else []  # at most two rows per bucket
    if not rows:
        return 0, 0, {}
    last = max(r.merge for r in rows)
    return last, rows[0].buckets, {r[BUCKET_COLUMN]: r[SLOT_COLUMN] for r in rows if r.merge == last}


def _live_rows(spark: SparkSession, path: str, slots: Mapping[int, int]) -> DataFrame:
    """Rows of the given buckets' live slots; other folders are pruned."""
    live = F.lit(False)
    for slot in (0, 1):
        live = live | ((F.col(SLOT_COLUMN) == slot) & F.col(BUCKET_COLUMN).isin([b for b, s in slots.items() if s == slot]))
    return spark.read.parquet(f"{path}/rows").where(live).drop(BUCKET_COLUMN, SLOT_COLUMN)


def merged_table(spark: SparkSession, path: str) -> DataFrame | None:
    """The table that ``merge_into_table`` keeps at ``path``, or None before its first merge."""
    slots = _live_slots(spark, path)[2]
    return _live_rows(spark, path, slots) if slots else None


def _switch_slots(spark: SparkSession, path: str, merge: int, buckets: int, slots: Mapping[int, int]) -> None:
    """Make ``slots`` the live ones. Merges take turns between two folders, so the last
    finished list stays readable while the next is written."""
    rows = [(merge, buckets, b, s, merge % 2) for b, s in sorted(slots.items())]
    live = domain_frame(spark, rows, f"merge long, buckets int, {BUCKET_COLUMN} int, {SLOT_COLUMN} int, turn int")
    (live.coalesce(1).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("turn").parquet(f"{path}/live"))


def merge_into_table(spark: SparkSession, path: str, batch: DataFrame, key: str | list[str] = "quote_id",
                     order: str = "loaded_at", buckets: int = 16,
                     merge: Callable[[DataFrame | None, DataFrame], DataFrame] | None = None) -> DataFrame:
    """Merge a batch into the keyed table stored at ``path``: latest version per key wins.

    The table is partitioned by a hash bucket of the key, and each bucket has two slots. A
    merge reads the live slots of the buckets its batch touches and writes their new rows to
    the spare ones. Only once these are complete does it switch over, so a merge that breaks
    off leaves the table as it was. Replaying a batch, or applying batches in another order,
    gives the same table. ``buckets`` counts for a new table; an existing one keeps its own.
    Size it so a bucket holds about a gigabyte of the full table. One merge runs at a time.

    ``merge(stored rows, batch)`` makes a table that keeps something else than the latest version
    of each key. It sees whole keys and may add columns, which the stored rows then have too.

    Read the table with ``merged_table``.
    """
    columns = batch.columns
    keys = [key] if isinstance(key, str) else list(key)
    last, own_buckets, slots = _live_slots(spark, path)
    buckets = own_buckets or buckets
    # Spark deals shuffled keys to tasks by this same hash. Many tasks so share a bucket, while
    # each task holds few buckets and writes few files.
    bucket = F.pmod(F.hash(*keys), F.lit(buckets)).cast("int")
    touched = [r[0] for r in batch.select(bucket.alias(BUCKET_COLUMN)).distinct().collect()]
    if not touched:
        return _live_rows(spark, path, slots).select(*columns) if slots else batch
    stored_slots = {b: slots[b] for b in touched if b in slots}
    current = _live_rows(spark, path, stored_slots).select(*columns) if stored_slots else None
    merged = merge(current, batch) if merge else merge_latest(current, batch, keys, order)
    spare = {b: 1 - slots.get(b, 1) for b in touched}
    in_second = F.col(BUCKET_COLUMN).isin([b for b, s in spare.items() if s == 1])
    (merged.withColumn(BUCKET_COLUMN, bucket)
     .withColumn(SLOT_COLUMN, in_second.cast("int"))
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(BUCKET_COLUMN, SLOT_COLUMN).parquet(f"{path}/rows"))
    _switch_slots(spark, path, last + 1, buckets, slots | spare)
    return _live_rows(spark, path, slots | spare).select(*columns)


def upsert_rate_corrections(spark: SparkSession, root: str) -> DataFrame:
    """Merge the rate quote loads into the current-quotes table and return it."""
    batch = read_table(spark, root, "rate_quotes").select(*QUOTE_COLUMNS)
    return merge_into_table(spark, job_dir(spark, "current_quotes", root), batch)


UPSERT_RATE_CORRECTIONS_SQL = """
SELECT * FROM (SELECT DISTINCT * FROM rate_quotes)
QUALIFY loaded_at = max(loaded_at) OVER (PARTITION BY quote_id)
"""

# An analysis over named tables: current mean premium per state and plan year.
STATE_PREMIUM_SQL = """
SELECT state_code, plan_year, count(*) AS quotes,
       CAST(sum(tobacco_premium) AS DOUBLE) / count(tobacco_premium) AS avg_premium
FROM quotes
WHERE plan_year >= :first_year
GROUP BY state_code, plan_year
"""


def sql_over_named_tables(spark: SparkSession, root: str, sql: str = STATE_PREMIUM_SQL,
                          args: Mapping[str, Any] | None = None) -> DataFrame:
    """Run caller SQL over the input tables registered under names.

    ``quotes`` is first registered as the raw table, then re-registered as the current
    quotes, so the SQL sees the replacement. Only columns whose names occur in the
    SQL are read and shuffled, or all if it holds a ``*`` other than ``count(*)``.
    """
    raw = read_table(spark, root, "rate_quotes")
    tables = {"quotes": raw, "state_facts": read_table(spark, root, "state_facts")}
    query_tables(spark, tables, "SELECT 1")
    named = [c for c in raw.columns if "*" in re.sub(r"count\s*\(\s*\*\s*\)", "", sql, flags=re.I)
             or re.search(rf"\b{c}\b", sql, re.I)]
    current = latest_rows(raw, "quote_id", "loaded_at", ["quote_id", *(c for c in named if c != "quote_id")])
    return query_tables(spark, {"quotes": current}, sql, args or {"first_year": 2016})


SQL_OVER_NAMED_TABLES_SQL = """
WITH quotes AS (SELECT * FROM (SELECT DISTINCT * FROM rate_quotes)
                QUALIFY loaded_at = max(loaded_at) OVER (PARTITION BY quote_id))
SELECT state_code, plan_year, count(*) AS quotes,
       CAST(sum(tobacco_premium) AS DOUBLE) / count(tobacco_premium) AS avg_premium
FROM quotes WHERE plan_year >= 2016 GROUP BY state_code, plan_year
"""


# Header spellings seen across the yearly rate files, mapped to one schema.
RATE_FILE_ALIASES = {
    "Quote ID": "quote_id", "State": "state_code", "Rating Area": "rating_area",
    "Counties": "counties", "Marketplace": "market_place", "Market Place": "market_place",
    "Metal Level": "metal_level", "Age": "age", "Tobacco Premium": "premium",
    "Loaded At": "loaded_at",
}

RATE_FILE_SCHEMA = StructType([StructField(n, t, True) for n, t in [
    ("quote_id", LongType()), ("state_code", StringType()), ("rating_area", StringType()),
    ("counties", StringType()), ("market_place", StringType()), ("metal_level", StringType()),
    ("age", StringType()), ("premium", DecimalType(12, 2)), ("loaded_at", TimestampType())]])

STACKED_RATE_COLUMNS = ["quote_id", "plan_year", "state_code", "rating_area", "counties", "market_place",
                        "metal_level", "age", "premium", "loaded_at"]


def read_rate_file(spark: SparkSession, path: str, aliases=RATE_FILE_ALIASES) -> DataFrame:
    """One yearly rate CSV, values kept as written, headers conformed to one schema."""
    raw = spark.read.option("header", True).option("inferSchema", False).option("escape", '"').csv(path)
    return conform_columns(raw, aliases, RATE_FILE_SCHEMA)


def stack_rate_files(spark: SparkSession, files: Mapping[int, str]) -> DataFrame:
    """Stack yearly rate files whose headers drift (padding, renamed columns) into one
    typed table tagged with the plan year; every row is kept. Each file is read on its
    own and the results are stacked by column name, never by position."""
    stacked = stack_years({year: read_rate_file(spark, path) for year, path in files.items()})
    return stacked.select(*[c for c in STACKED_RATE_COLUMNS if c != "age"],
                          whole_number("age").alias("age")).select(*STACKED_RATE_COLUMNS)


STACK_RATE_FILES_SQL = """
SELECT quote_id, plan_year, state_code, rating_area, counties, market_place, metal_level,
  CASE WHEN regexp_matches(regexp_replace(age, '^\\s+|\\s+$', '', 'g'), '^[0-9]+$')
       THEN TRY_CAST(regexp_replace(age, '^\\s+|\\s+$', '', 'g') AS INTEGER) END AS age,
  tobacco_premium AS premium, loaded_at
FROM rate_quotes WHERE plan_year IN (2016, 2017)
"""
