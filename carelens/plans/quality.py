"""Data quality checks: raw rate files, plan reviews and typed-in premiums."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from carelens.functions.categories import MARKETS, METAL_TIERS
from carelens.functions.matching import matches_any
from carelens.functions.text import DIGITS_ONLY, capitalized, money_text, strip_ws
from carelens.functions.util import mean_of
from carelens.operators.rules import Rule, checked_rows, email, equal, min_length, required, whole
from carelens.session import job_dir
from carelens.sources.sinks import publish, stored
from carelens.sources.tables import read_table


def rate_quality(rates: DataFrame) -> DataFrame:
    """Quality counts per source file over raw rows.

    Copies share ``(quote_id, loaded_at)``, so distinct rows are counted as distinct
    pairs: a first aggregate per ``(source_file, quote_id, loaded_at)`` carries the
    row flags, a second sums them per file. Only these few columns are shuffled.
    """
    age = strip_ws("age")
    flags = rates.select(
        "source_file", "quote_id", "loaded_at",
        F.col("tobacco_premium").isNull().cast("long").alias("null_premium"),
        F.col("age").isNull().cast("long").alias("null_age"),
        (F.col("age").isNotNull() & ~age.rlike(DIGITS_ONLY)).cast("long").alias("bad_age"),
        (~matches_any("metal_level", METAL_TIERS)).cast("long").alias("unknown_metal"),
        (~matches_any("market_place", MARKETS)).cast("long").alias("unknown_market"))
    counted = ["null_premium", "null_age", "bad_age", "unknown_metal", "unknown_market"]
    per_version = flags.groupBy("source_file", "quote_id", "loaded_at").agg(
        F.count(F.lit(1)).alias("rows"), *[F.sum(c).alias(c) for c in counted])
    per_file = per_version.groupBy("source_file").agg(
        F.sum("rows").alias("rows"), F.count(F.lit(1)).alias("_distinct"),
        *[F.sum(c).alias(c) for c in counted])
    return per_file.select("source_file", "rows", (F.col("rows") - F.col("_distinct")).alias("repeated_rows"),
                           *counted)


def rate_quality_report(spark: SparkSession, root: str) -> DataFrame:
    """Data quality counts per source file of raw rate quotes."""
    return rate_quality(read_table(spark, root, "rate_quotes"))


RATE_QUALITY_REPORT_SQL = """
SELECT source_file, count(*)::BIGINT AS rows,
  (count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM rate_quotes d WHERE d.source_file = r.source_file)))::BIGINT
    AS repeated_rows,
  count(*) FILTER (WHERE tobacco_premium IS NULL)::BIGINT AS null_premium,
  count(*) FILTER (WHERE age IS NULL)::BIGINT AS null_age,
  count(*) FILTER (WHERE age IS NOT NULL AND NOT regexp_matches(regexp_replace(age, '^\\s+|\\s+$', '', 'g'), '^[0-9]+$'))::BIGINT
    AS bad_age,
  count(*) FILTER (WHERE metal_level IS NULL OR NOT (contains(metal_level, 'Bronze') OR contains(metal_level, 'Silver')
    OR contains(metal_level, 'Gold') OR contains(metal_level, 'Platinum')))::BIGINT AS unknown_metal,
  count(*) FILTER (WHERE market_place IS NULL OR NOT (contains(market_place, 'On') OR contains(market_place, 'Off')))::BIGINT
    AS unknown_market
FROM rate_quotes r GROUP BY source_file
"""

REVIEW_RULES = [required("full_name", "name_required"), min_length("full_name", 5, "name_too_short"),
                required("email", "email_required"), email("email", "email_invalid"),
                required("premium_text", "premium_required"), min_length("premium_text", 5, "premium_too_short"),
                required("comment", "comment_required")]


def validate_plan_reviews(spark: SparkSession, root: str) -> DataFrame:
    """Check every review; invalid ones are written to a quarantine table with their
    violations."""
    checked = checked_rows(read_table(spark, root, "plan_reviews"), REVIEW_RULES)
    out = job_dir(spark, "validate_plan_reviews", root)
    result = stored(checked.select("review_id", "violations", "valid"), f"{out}/checked", mode="overwrite")
    quarantine = checked.where(~F.col("valid"))
    publish(quarantine, f"{out}/quarantine", mode="overwrite")
    return result


VALIDATE_PLAN_REVIEWS_SQL = """
WITH t AS (SELECT review_id,
  regexp_replace(full_name, '^\\s+|\\s+$', '', 'g') AS n, regexp_replace(email, '^\\s+|\\s+$', '', 'g') AS e,
  regexp_replace(premium_text, '^\\s+|\\s+$', '', 'g') AS p, regexp_replace(comment, '^\\s+|\\s+$', '', 'g') AS c
  FROM plan_reviews),
v AS (SELECT review_id, list_filter([
  CASE WHEN n IS NULL OR length(n) = 0 THEN 'name_required' END,
  CASE WHEN length(n) > 0 AND length(n) < 5 THEN 'name_too_short' END,
  CASE WHEN e IS NULL OR length(e) = 0 THEN 'email_required' END,
  CASE WHEN length(e) > 0 AND NOT regexp_matches(e, '^[^@\\s]+@[^@\\s]+\\.[^@\\s]+$') THEN 'email_invalid' END,
  CASE WHEN p IS NULL OR length(p) = 0 THEN 'premium_required' END,
  CASE WHEN length(p) > 0 AND length(p) < 5 THEN 'premium_too_short' END,
  CASE WHEN c IS NULL OR length(c) = 0 THEN 'comment_required' END], lambda x: x IS NOT NULL) AS violations FROM t)
SELECT review_id, violations, len(violations) = 0 AS valid FROM v
"""


def plan_issuer() -> Column:
    """The issuer that a plan id begins with."""
    return F.regexp_extract("plan_id", r"^([0-9]+)", 1).try_cast("decimal(38,0)")


def plan_state() -> Column:
    """The state that a plan id names after its issuer; null if it names none."""
    return F.nullif(F.regexp_extract("plan_id", r"^[0-9]+(\p{L}+)", 1), F.lit(""))


RATE_RULES = [required("age"), required("metal_level", "metal_required"), required("market_place", "market_required"),
              required("rating_area", "area_required"), required("individual_rate", "rate_required"), whole("age", "age_not_whole"),
              equal(plan_issuer, "issuer_id", "issuer_differs"), equal(plan_state, "state_code", "state_differs")]


def screen_rate_quotes(spark: SparkSession, root: str, rules: Sequence[Rule] = tuple(RATE_RULES)) -> DataFrame:
    """Check every loaded version of every quote against ``rules`` before it is used.

    They are written in one pass, valid quotes to the folder ``valid=true`` and the others, with the
    names of the rules they break, to the quarantine ``valid=false``.
    """
    quotes = read_table(spark, root, "rate_quotes").dropDuplicates(["quote_id", "loaded_at"])
    out = job_dir(spark, "screen_rate_quotes", root)
    publish(checked_rows(quotes, rules), f"{out}/checked", partition_by=["valid"], mode="overwrite")
    checked = spark.read.parquet(f"{out}/checked")
    return checked.select("quote_id", "loaded_at", "violations", F.col("valid").cast("boolean").alias("valid"))


SCREEN_RATE_QUOTES_SQL = """
WITH t AS (SELECT DISTINCT quote_id, loaded_at, issuer_id, state_code, individual_rate,
  regexp_replace(age, '^\\s+|\\s+$', '', 'g') AS a, regexp_replace(metal_level, '^\\s+|\\s+$', '', 'g') AS m,
  regexp_replace(market_place, '^\\s+|\\s+$', '', 'g') AS k, regexp_replace(rating_area, '^\\s+|\\s+$', '', 'g') AS r,
  TRY_CAST(regexp_extract(plan_id, '^([0-9]+)', 1) AS HUGEINT) AS issuer, regexp_extract(plan_id, '^[0-9]+(\\p{L}+)', 1) AS state
  FROM rate_quotes),
v AS (SELECT quote_id, loaded_at, list_filter([
  CASE WHEN coalesce(a, '') = '' THEN 'age_required' END, CASE WHEN coalesce(m, '') = '' THEN 'metal_required' END,
  CASE WHEN coalesce(k, '') = '' THEN 'market_required' END, CASE WHEN coalesce(r, '') = '' THEN 'area_required' END,
  CASE WHEN individual_rate IS NULL THEN 'rate_required' END,
  CASE WHEN a <> '' AND NOT regexp_matches(a, '^[0-9]+$') THEN 'age_not_whole' END,
  CASE WHEN issuer IS DISTINCT FROM issuer_id THEN 'issuer_differs' END,
  CASE WHEN state IS DISTINCT FROM state_code THEN 'state_differs' END], lambda x: x IS NOT NULL) AS violations FROM t)
SELECT quote_id, loaded_at, violations, len(violations) = 0 AS valid FROM v
"""


def review_metals(reviews: DataFrame) -> DataFrame:
    """Reviews, priced reviews and mean stated monthly premium per metal level."""
    metal = F.coalesce(capitalized("metal_level"), F.lit("Unknown"))
    priced = reviews.select(metal.alias("metal"), money_text("premium_text").alias("premium"))
    return priced.groupBy("metal").agg(F.count(F.lit(1)).alias("reviews"),
                                       F.count("premium").alias("priced"),
                                       mean_of("premium").alias("avg_premium"))


def review_metal_summary(spark: SparkSession, root: str) -> DataFrame:
    """Review counts and mean stated monthly premium per metal level."""
    return review_metals(read_table(spark, root, "plan_reviews"))


REVIEW_METAL_SUMMARY_SQL = """
WITH t AS (SELECT coalesce(upper(substr(regexp_replace(metal_level, '^\\s+|\\s+$', '', 'g'), 1, 1))
    || lower(substr(regexp_replace(metal_level, '^\\s+|\\s+$', '', 'g'), 2)), 'Unknown') AS metal,
  regexp_replace(regexp_replace(regexp_replace(premium_text, '[$,]', '', 'g'), '^\\s+|\\s+$', '', 'g'),
    ' per month$', '') AS p FROM plan_reviews),
v AS (SELECT metal, CASE WHEN regexp_matches(p, '^[0-9]+(\\.[0-9]{1,2})?$') THEN CAST(p AS DECIMAL(20,2)) END AS x
      FROM t)
SELECT metal, count(*)::BIGINT AS reviews, count(x)::BIGINT AS priced,
  sum(x)::DOUBLE / nullif(count(x), 0) AS avg_premium
FROM v GROUP BY metal
"""


WORD_PATTERN = r"\p{L}[\p{L}\p{M}]*"


def terms_by_tier(reviews: DataFrame, tiers: Sequence[str] = METAL_TIERS) -> DataFrame:
    """How many reviews of each tier use a word, their share, and its lift over all tiers.

    A word is a run of letters of any script with their combining marks, in lower case. It counts
    once per review. Reviews without a word, or of no tier in ``tiers``, are left out. No word is
    dropped. Reviews are counted from one row per tier, and words per tier before they are added
    up over tiers, so a very common word is a few rows per task.
    """
    level = F.lower(strip_ws("metal_level"))
    metal = F.coalesce(*[F.when(level == t.lower(), F.lit(t)) for t in tiers])
    words = F.array_distinct(F.regexp_extract_all(F.lower("comment"), F.lit(WORD_PATTERN), F.lit(0)))
    used = reviews.select(metal.alias("metal"), words.alias("words")).where(F.col("metal").isNotNull() & (F.size("words") > 0))
    per_tier = used.groupBy("metal").agg(F.count(F.lit(1)).alias("_tier"))
    sizes = per_tier.crossJoin(per_tier.agg(F.sum("_tier").alias("_all")))
    counts = (used.select("metal", F.explode("words").alias("word")).groupBy("word", "metal").agg(F.count(F.lit(1)).alias("reviews"))
              .withColumn("_total", F.sum("reviews").over(Window.partitionBy("word"))))
    share = F.col("reviews") / F.col("_tier")
    return counts.join(F.broadcast(sizes), "metal").select(
        "metal", "word", "reviews", share.alias("share"), (share / (F.col("_total") / F.col("_all"))).alias("lift"))


def review_terms_by_metal(spark: SparkSession, root: str) -> DataFrame:
    """Words that reviewers of each metal tier use more, or less, often than reviewers overall."""
    return terms_by_tier(read_table(spark, root, "plan_reviews"))


REVIEW_TERMS_BY_METAL_SQL = """
WITH r AS (SELECT t.metal, list_distinct(regexp_extract_all(lower(comment), '\\p{L}[\\p{L}\\p{M}]*')) AS words
  FROM plan_reviews JOIN (VALUES ('Bronze'), ('Silver'), ('Gold'), ('Platinum')) t(metal)
    ON lower(regexp_replace(metal_level, '^\\s+|\\s+$', '', 'g')) = lower(t.metal)),
u AS (SELECT * FROM r WHERE len(words) > 0),
w AS (SELECT metal, word, count(*) AS reviews FROM (SELECT metal, unnest(words) AS word FROM u) GROUP BY ALL)
SELECT metal, word, reviews, reviews / (SELECT count(*) FROM u WHERE u.metal = w.metal) AS share,
  (reviews / (SELECT count(*) FROM u WHERE u.metal = w.metal))
    / ((sum(reviews) OVER (PARTITION BY word))::DOUBLE / (SELECT count(*) FROM u)) AS lift
FROM w
"""
