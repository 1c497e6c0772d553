"""Premium analyses over rate quotes.

Every report works on *current quotes*: for each ``quote_id`` only its latest load
(``loaded_at``), copies counted once. That step is one hash-partitioned aggregate on
``quote_id`` over the few columns a report needs; everything after it is a grouped
aggregate with map-side partial aggregation, so a state holding a large share of the
rows never concentrates in one task. Categories are matched as in the published
reports: by case-sensitive substring, with overlapping cells.
"""

from __future__ import annotations

from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from carelens.functions.categories import AGE_BANDS, MARKETS, METAL_TIERS, age_band
from carelens.functions.matching import matched_categories
from carelens.functions.text import whole_number
from carelens.functions.util import mean_of
from carelens.operators.filters import filter_range, in_states
from carelens.operators.reshape import complete_domain, domain_frame, join_null_safe
from carelens.operators.versions import latest_rows
from carelens.operators.windows import share_of_total
from carelens.session import job_dir
from carelens.sources.sinks import stored
from carelens.sources.tables import read_table

# Current quotes in DuckDB: copies removed, latest load per quote.
CURRENT_QUOTES_SQL = """
current_quotes AS (
  SELECT * FROM (SELECT DISTINCT * FROM rate_quotes)
  QUALIFY loaded_at = max(loaded_at) OVER (PARTITION BY quote_id)
)"""

# Whole-number age text in DuckDB.
AGE_SQL = ("CASE WHEN regexp_matches(regexp_replace(age, '^\\s+|\\s+$', '', 'g'), '^[0-9]+$') "
           "THEN TRY_CAST(regexp_replace(age, '^\\s+|\\s+$', '', 'g') AS INTEGER) END")


def current_quotes(spark: SparkSession, root: str, columns: list[str]) -> DataFrame:
    """Latest version of every quote, carrying only ``columns``."""
    return latest_rows(read_table(spark, root, "rate_quotes"), "quote_id", "loaded_at", columns)


def conform_rates(rates: DataFrame) -> DataFrame:
    """Typed view of raw quotes: whole-number ``age``, ``premium`` and ``rate`` columns."""
    return rates.select(
        "quote_id", "plan_year", "state_code", "issuer_id", "rating_area", "counties",
        "market_place", "metal_level", whole_number("age").alias("age"),
        F.col("tobacco_premium").alias("premium"), F.col("individual_rate").alias("rate"),
        "loaded_at")


def premium_change_by_age(rates: DataFrame, base_year: int = 2016, year: int = 2017,
                          bands=AGE_BANDS) -> DataFrame:
    """Mean premium per age band for two plan years side by side, and the change.

    ``rates`` has ``plan_year``, integer ``age`` and ``premium``. One pass: each band is a
    group and each year a conditional mean. All bands are present; an empty band has
    null means and a null change. Rows in no band form one extra group, which the
    domain join leaves out.
    """
    spark = rates.sparkSession
    base_col, cur_col = f"avg_{base_year}", f"avg_{year}"
    banded = (rates.where(F.col("plan_year").isin(base_year, year))
              .select("plan_year", "premium", age_band("age", bands).alias("band")))
    agg = banded.groupBy("band").agg(
        mean_of("premium", F.col("plan_year") == base_year).alias(base_col),
        mean_of("premium", F.col("plan_year") == year).alias(cur_col))
    domain = domain_frame(spark, [(i + 1, b[0]) for i, b in enumerate(bands)],
                          "band_order int, band string")
    out = complete_domain(agg, domain, ["band"])
    return out.select("band_order", "band", base_col, cur_col,
                      (F.col(cur_col) - F.col(base_col)).alias("delta"))


def _per_group_domain(rates: DataFrame, by: list[str], entries: list) -> DataFrame:
    """Every declared entry for every group value present: one ``inline`` per group row,
    over the distinct group values (a small aggregate), so no cross join is needed."""
    return rates.select(*by).distinct().select(*by, F.inline(F.array(*entries)))


def premium_by_age_band(rates: DataFrame, by: list[str] | tuple = ("plan_year",),
                        bands=AGE_BANDS) -> DataFrame:
    """Mean premium per age band and group ``(by, ordinal, band, avg_premium, quotes)``.

    ``rates`` has integer ``age`` and ``premium``. Every band appears for every group
    value present; an empty band has a null mean and 0 quotes.
    """
    by = list(by)
    agg = (rates.select(*by, "premium", age_band("age", bands).alias("band"))
           .groupBy(*by, "band").agg(mean_of("premium").alias("avg_premium"),
                                     F.count(F.lit(1)).alias("quotes")))
    entries = [F.struct(F.lit(i + 1).alias("ordinal"), F.lit(b[0]).alias("band")) for i, b in enumerate(bands)]
    domain = _per_group_domain(rates, by, entries)
    out = join_null_safe(domain, agg, [*by, "band"], "left").fillna({"quotes": 0})
    return out.select(*by, "ordinal", "band", "avg_premium", "quotes")


def premium_age_band_report(spark: SparkSession, root: str) -> DataFrame:
    """Mean tobacco premium per age band, 2016 against 2017, stored as a table."""
    cur = current_quotes(spark, root, ["plan_year", "age", "tobacco_premium"])
    rates = cur.select("plan_year", whole_number("age").alias("age"),
                       F.col("tobacco_premium").alias("premium"))
    report = premium_change_by_age(rates, 2016, 2017)
    return stored(report, job_dir(spark, "premium_age_band_report", root), mode="overwrite")


PREMIUM_AGE_BAND_REPORT_SQL = f"""
WITH {CURRENT_QUOTES_SQL},
aged AS (SELECT plan_year, tobacco_premium, {AGE_SQL} AS a FROM current_quotes),
bands(band_order, band, lo, hi) AS (VALUES (1, '20-29', 20, 29), (2, '30-39', 30, 39),
  (3, '40-49', 40, 49), (4, '50-59', 50, 59), (5, '60+', 60, 1000000000)),
cells AS (
  SELECT b.band_order, b.band,
    (SELECT sum(tobacco_premium)::DOUBLE / count(tobacco_premium) FROM aged
      WHERE plan_year = 2016 AND a BETWEEN b.lo AND b.hi) AS avg_2016,
    (SELECT sum(tobacco_premium)::DOUBLE / count(tobacco_premium) FROM aged
      WHERE plan_year = 2017 AND a BETWEEN b.lo AND b.hi) AS avg_2017
  FROM bands b)
SELECT band_order::INT AS band_order, band, avg_2016, avg_2017, avg_2017 - avg_2016 AS delta
FROM cells
"""


def metal_market_cells(metal: str = "metal_level", market: str = "market_place",
                       match: str = "substring"):
    """Array of (metal_order, metal, market_order, market) cells a quote falls in."""
    metals = matched_categories(metal, METAL_TIERS, match, "metal_order", "metal")
    markets = matched_categories(market, MARKETS, match, "market_order", "market")
    return F.flatten(F.transform(metals, lambda m: F.transform(
        markets, lambda k: F.struct(m["metal_order"].alias("metal_order"), m["metal"].alias("metal"),
                                    k["market_order"].alias("market_order"),
                                    k["market"].alias("market")))))


def cell_domain(spark: SparkSession) -> DataFrame:
    """The eight metal tier x marketplace cells in report order."""
    rows = [(mi + 1, m, ki + 1, k) for mi, m in enumerate(METAL_TIERS) for ki, k in enumerate(MARKETS)]
    return domain_frame(spark, rows, "metal_order int, metal string, market_order int, market string")


def compare_market_metal(rates: DataFrame, base_year: int = 2016, year: int = 2017,
                         match: str = "substring") -> DataFrame:
    """Mean premium and quote count of every metal tier x marketplace cell for two years.

    ``rates`` has ``plan_year``, ``metal_level``, ``market_place`` and ``premium``. A quote
    can fall in several cells; all eight cells are present.
    """
    spark = rates.sparkSession
    cells = (rates.where(F.col("plan_year").isin(base_year, year))
             .select("plan_year", "premium", F.explode(metal_market_cells(match=match)).alias("c"))
             .select("plan_year", "premium", "c.*"))
    agg = cells.groupBy("metal_order", "metal", "market_order", "market").agg(
        mean_of("premium", F.col("plan_year") == base_year).alias(f"avg_{base_year}"),
        mean_of("premium", F.col("plan_year") == year).alias(f"avg_{year}"),
        F.count_if(F.col("plan_year") == base_year).alias(f"quotes_{base_year}"),
        F.count_if(F.col("plan_year") == year).alias(f"quotes_{year}"))
    out = complete_domain(agg.drop("metal_order", "market_order"), cell_domain(spark),
                          ["metal", "market"], {f"quotes_{base_year}": 0, f"quotes_{year}": 0})
    return out.select(
        "metal_order", "metal", "market", f"avg_{base_year}", f"avg_{year}",
        f"quotes_{base_year}", f"quotes_{year}")


def premium_by_market_metal(rates: DataFrame, by: list[str] | tuple = ("plan_year",),
                            match: str = "substring") -> DataFrame:
    """Mean premium and quotes per metal tier x marketplace cell and group
    ``(by, metal_order, metal, market, avg_premium, quotes)``; all eight cells appear for
    every group value present, and a quote can fall in several cells."""
    by = list(by)
    cells = (rates.select(*by, "premium", F.explode(metal_market_cells(match=match)).alias("c"))
             .select(*by, "premium", "c.metal", "c.market"))
    agg = cells.groupBy(*by, "metal", "market").agg(mean_of("premium").alias("avg_premium"),
                                                     F.count(F.lit(1)).alias("quotes"))
    entries = [F.struct(F.lit(mi + 1).alias("metal_order"), F.lit(m).alias("metal"), F.lit(k).alias("market"))
               for mi, m in enumerate(METAL_TIERS) for k in MARKETS]
    out = join_null_safe(_per_group_domain(rates, by, entries), agg, [*by, "metal", "market"], "left")
    return out.fillna({"quotes": 0}).select(*by, "metal_order", "metal", "market", "avg_premium", "quotes")


def market_metal_report(spark: SparkSession, root: str) -> DataFrame:
    """Metal tier x marketplace mean premiums, 2016 and 2017 side by side, stored."""
    cur = current_quotes(spark, root, ["plan_year", "metal_level", "market_place", "tobacco_premium"])
    report = compare_market_metal(cur.withColumnRenamed("tobacco_premium", "premium"))
    return stored(report, job_dir(spark, "market_metal_report", root), mode="overwrite")


MARKET_METAL_REPORT_SQL = f"""
WITH {CURRENT_QUOTES_SQL},
cells(metal_order, metal, market) AS (VALUES (1, 'Bronze', 'On'), (1, 'Bronze', 'Off'),
  (2, 'Silver', 'On'), (2, 'Silver', 'Off'), (3, 'Gold', 'On'), (3, 'Gold', 'Off'),
  (4, 'Platinum', 'On'), (4, 'Platinum', 'Off'))
SELECT c.metal_order::INT AS metal_order, c.metal, c.market,
  (SELECT sum(tobacco_premium)::DOUBLE / count(tobacco_premium) FROM current_quotes q
    WHERE q.plan_year = 2016 AND contains(q.metal_level, c.metal) AND contains(q.market_place, c.market)) AS avg_2016,
  (SELECT sum(tobacco_premium)::DOUBLE / count(tobacco_premium) FROM current_quotes q
    WHERE q.plan_year = 2017 AND contains(q.metal_level, c.metal) AND contains(q.market_place, c.market)) AS avg_2017,
  (SELECT count(*) FROM current_quotes q
    WHERE q.plan_year = 2016 AND contains(q.metal_level, c.metal) AND contains(q.market_place, c.market))::BIGINT AS quotes_2016,
  (SELECT count(*) FROM current_quotes q
    WHERE q.plan_year = 2017 AND contains(q.metal_level, c.metal) AND contains(q.market_place, c.market))::BIGINT AS quotes_2017
FROM cells c
"""


def metal_counts(rates: DataFrame, tiers=METAL_TIERS) -> DataFrame:
    """Quotes per metal tier (substring match, null premiums included) with each tier's
    percentage of the tiers' sum. All tiers are present."""
    spark = rates.sparkSession
    tiered = rates.select(F.explode(matched_categories("metal_level", tiers, "substring",
                                                       "tier_order", "metal")).alias("t"))
    agg = tiered.groupBy("t.metal").agg(F.count(F.lit(1)).alias("quotes"))
    domain = domain_frame(spark, [(i + 1, t) for i, t in enumerate(tiers)], "tier_order int, metal string")
    counts = complete_domain(agg, domain, ["metal"], {"quotes": 0})
    # The window spans only the one row per tier produced above.
    return share_of_total(counts, "quotes", [], "pct_of_total").select(
        "tier_order", "metal", "quotes", "pct_of_total")


def metal_tier_counts(spark: SparkSession, root: str) -> DataFrame:
    """Current quotes per metal tier over both plan years, with each tier's share."""
    return metal_counts(current_quotes(spark, root, ["metal_level"]))


METAL_TIER_COUNTS_SQL = f"""
WITH {CURRENT_QUOTES_SQL},
tiers(tier_order, metal) AS (VALUES (1, 'Bronze'), (2, 'Silver'), (3, 'Gold'), (4, 'Platinum')),
counts AS (SELECT t.tier_order, t.metal,
  (SELECT count(*) FROM current_quotes q WHERE contains(q.metal_level, t.metal)) AS quotes FROM tiers t)
SELECT tier_order::INT AS tier_order, metal, quotes::BIGINT AS quotes,
  CASE WHEN sum(quotes) OVER () = 0 THEN NULL
       ELSE 100.0::DOUBLE * quotes::DOUBLE / (sum(quotes) OVER ())::DOUBLE END AS pct_of_total
FROM counts
"""


def premium_by_rating_area(rates: DataFrame) -> DataFrame:
    """Highest premium, non-null county cells and quotes per state and rating area text.

    ``county_cells`` counts rows with a county list, not distinct counties.
    """
    return rates.groupBy("state_code", "rating_area").agg(
        F.max("tobacco_premium").alias("max_premium"),
        F.count("counties").alias("county_cells"),
        F.count(F.lit(1)).alias("quotes"))


def rating_area_summary(spark: SparkSession, root: str) -> DataFrame:
    """Highest premium, county entries and quotes per state and rating area, over current quotes."""
    cur = current_quotes(spark, root, ["state_code", "rating_area", "counties", "tobacco_premium"])
    return premium_by_rating_area(cur)


RATING_AREA_SUMMARY_SQL = f"""
WITH {CURRENT_QUOTES_SQL}
SELECT state_code, rating_area, max(tobacco_premium) AS max_premium,
  count(counties)::BIGINT AS county_cells, count(*)::BIGINT AS quotes
FROM current_quotes GROUP BY state_code, rating_area
"""


def plan_options(rates: DataFrame, age: int, state: str, metal: str, lo, hi,
                 years=(2016, 2017), markets=MARKETS) -> DataFrame:
    """Premiums on offer for one profile per plan year and marketplace.

    Qualifying quotes: whole-number age equal to ``age``, exact state, metal text
    containing ``metal``, premium within ``[lo, hi]``. All year x market rows present.
    """
    spark = rates.sparkSession
    picked = rates.where((whole_number("age") == age) & (F.col("state_code") == state)
                         & F.col("metal_level").contains(metal)
                         & F.col("tobacco_premium").between(F.lit(lo), F.lit(hi))
                         & F.col("plan_year").isin(list(years)))
    cells = picked.select("plan_year", "tobacco_premium", F.explode(
        matched_categories("market_place", markets, "substring", "market_order", "market")).alias("m"))
    agg = cells.groupBy("plan_year", "m.market").agg(
        F.count(F.lit(1)).alias("n"), F.min("tobacco_premium").alias("min_premium"),
        mean_of("tobacco_premium").alias("avg_premium"), F.max("tobacco_premium").alias("max_premium"))
    domain = domain_frame(spark, [(y, mi + 1, m) for y in years for mi, m in enumerate(markets)],
                          "plan_year int, market_order int, market string")
    out = complete_domain(agg, domain, ["plan_year", "market"], {"n": 0})
    return out.select(
        "plan_year", "market", "n", "min_premium", "avg_premium", "max_premium")


def plan_finder(spark: SparkSession, root: str, age: int = 40, state: str = "ZI",
                metal: str = "Silver", lo: str = "100.00", hi: str = "1000.00") -> DataFrame:
    """Premiums on offer for a 40-year-old in state ZI looking at Silver plans."""
    cur = current_quotes(spark, root, ["plan_year", "state_code", "age", "metal_level",
                                       "market_place", "tobacco_premium"])
    return plan_options(cur, age, state, metal, Decimal(lo), Decimal(hi))


PLAN_FINDER_SQL = f"""
WITH {CURRENT_QUOTES_SQL},
q AS (SELECT * FROM current_quotes WHERE {AGE_SQL} = 40 AND state_code = 'ZI'
      AND contains(metal_level, 'Silver') AND tobacco_premium BETWEEN 100.00 AND 1000.00),
cells(plan_year, market) AS (VALUES (2016, 'On'), (2016, 'Off'), (2017, 'On'), (2017, 'Off'))
SELECT c.plan_year::INT AS plan_year, c.market,
  (SELECT count(*) FROM q WHERE q.plan_year = c.plan_year AND contains(q.market_place, c.market))::BIGINT AS n,
  (SELECT min(tobacco_premium) FROM q WHERE q.plan_year = c.plan_year AND contains(q.market_place, c.market)) AS min_premium,
  (SELECT sum(tobacco_premium)::DOUBLE / count(tobacco_premium) FROM q
    WHERE q.plan_year = c.plan_year AND contains(q.market_place, c.market)) AS avg_premium,
  (SELECT max(tobacco_premium) FROM q WHERE q.plan_year = c.plan_year AND contains(q.market_place, c.market)) AS max_premium
FROM cells c
"""


def premium_trend_by_policy(rates: DataFrame, tiers=METAL_TIERS, states: Sequence[str] | None = None,
                            first_year: int | None = None, last_year: int | None = None) -> DataFrame:
    """Quotes, priced quotes and mean premium per state, metal tier and plan year, for chosen
    ``states`` and years (all if None)."""
    tiered = filter_range(in_states(rates, states), "plan_year", first_year, last_year).select("state_code", "plan_year", "tobacco_premium", F.explode(
        matched_categories("metal_level", tiers, "substring", "tier_order", "metal")).alias("t"))
    return tiered.groupBy("state_code", "t.metal", "plan_year").agg(
        F.count(F.lit(1)).alias("quotes"), F.count("tobacco_premium").alias("n"),
        mean_of("tobacco_premium").alias("avg_premium"))


def policy_trend(spark: SparkSession, root: str) -> DataFrame:
    """Mean premium by state, metal tier and plan year, for insurers comparing policy types."""
    cur = current_quotes(spark, root, ["state_code", "plan_year", "metal_level", "tobacco_premium"])
    return premium_trend_by_policy(cur).select("state_code", "metal", "plan_year", "quotes", "n",
                                               "avg_premium")


POLICY_TREND_SQL = f"""
WITH {CURRENT_QUOTES_SQL},
tiers(metal) AS (VALUES ('Bronze'), ('Silver'), ('Gold'), ('Platinum'))
SELECT q.state_code, t.metal, q.plan_year::INT AS plan_year, count(*)::BIGINT AS quotes,
  count(q.tobacco_premium)::BIGINT AS n,
  sum(q.tobacco_premium)::DOUBLE / nullif(count(q.tobacco_premium), 0) AS avg_premium
FROM current_quotes q JOIN tiers t ON contains(q.metal_level, t.metal)
GROUP BY q.state_code, t.metal, q.plan_year
"""


def top_premiums(rates: DataFrame, n: int = 20) -> DataFrame:
    """The ``n`` highest premiums, ties by quote id, with their rank (a top-n report)."""
    top = (rates.where(F.col("tobacco_premium").isNotNull())
           .orderBy(F.col("tobacco_premium").desc(), F.col("quote_id").asc()).limit(n))
    w = Window.orderBy(F.col("tobacco_premium").desc(), F.col("quote_id").asc())
    return top.withColumn("rank", F.row_number().over(w).cast("int"))


def rate_preview(spark: SparkSession, root: str) -> DataFrame:
    """The twenty current quotes with the highest tobacco premium."""
    cur = current_quotes(spark, root, ["plan_year", "state_code", "plan_id", "tobacco_premium"])
    return top_premiums(cur, 20).select("rank", "quote_id", "plan_year", "state_code", "plan_id",
                                        "tobacco_premium")


RATE_PREVIEW_SQL = f"""
WITH {CURRENT_QUOTES_SQL}
SELECT (row_number() OVER (ORDER BY tobacco_premium DESC, quote_id ASC))::INT AS rank,
  quote_id, plan_year, state_code, plan_id, tobacco_premium
FROM current_quotes WHERE tobacco_premium IS NOT NULL
ORDER BY tobacco_premium DESC, quote_id ASC LIMIT 20
"""


def premium_affordability(rates: DataFrame, states: DataFrame, year: int = 2017) -> DataFrame:
    """Yearly premium of a state's mean monthly rate against its median income and its 2013
    average premium; one row per state of ``states``."""
    mean_rate = (rates.where(F.col("plan_year") == year).groupBy("state_code")
                 .agg(mean_of("individual_rate").alias(f"mean_rate_{year}")))
    m = F.col(f"mean_rate_{year}")
    joined = states.select("state_code", "median_income", "avg_premium_2013").join(
        mean_rate, "state_code", "left")
    income = F.col("median_income").cast("double")
    base = F.col("avg_premium_2013").cast("double")
    return joined.select(
        "state_code", m,
        (F.lit(12.0) * m).alias("annual_premium"),
        F.when(income != 0, (F.lit(12.0) * m) / income).alias("income_share"),
        F.when(base != 0, F.lit(100.0) * (m - base) / base).alias("change_vs_2013_pct"))


def premium_affordability_by_state(spark: SparkSession, root: str) -> DataFrame:
    """Yearly 2017 premium per state against median income and the 2013 average premium."""
    cur = current_quotes(spark, root, ["state_code", "plan_year", "individual_rate"])
    return premium_affordability(cur, read_table(spark, root, "state_facts"), 2017)


PREMIUM_AFFORDABILITY_BY_STATE_SQL = f"""
WITH {CURRENT_QUOTES_SQL},
m AS (SELECT state_code, sum(individual_rate)::DOUBLE / count(individual_rate) AS mean_rate_2017
      FROM current_quotes WHERE plan_year = 2017 AND individual_rate IS NOT NULL GROUP BY state_code)
SELECT s.state_code, m.mean_rate_2017, 12.0::DOUBLE * m.mean_rate_2017 AS annual_premium,
  CASE WHEN s.median_income <> 0 THEN 12.0::DOUBLE * m.mean_rate_2017 / s.median_income::DOUBLE END AS income_share,
  CASE WHEN s.avg_premium_2013 <> 0 THEN 100.0::DOUBLE * (m.mean_rate_2017 - s.avg_premium_2013::DOUBLE)
       / s.avg_premium_2013::DOUBLE END AS change_vs_2013_pct
FROM state_facts s LEFT JOIN m ON m.state_code = s.state_code
"""


def market_metal_exact(spark: SparkSession, root: str, years=(2016, 2017)) -> DataFrame:
    """Metal tier x marketplace means when categories must match exactly."""
    cur = current_quotes(spark, root, ["plan_year", "metal_level", "market_place", "tobacco_premium"])
    cells = (cur.where(F.col("plan_year").isin(list(years)))
             .select("plan_year", "tobacco_premium",
                     F.explode(metal_market_cells(match="exact")).alias("c"))
             .select("plan_year", "tobacco_premium", "c.metal", "c.market"))
    agg = cells.groupBy("plan_year", "metal", "market").agg(
        mean_of("tobacco_premium").alias("avg_premium"), F.count(F.lit(1)).alias("quotes"))
    domain = domain_frame(spark, [(y, mi + 1, m, ki + 1, k) for y in years
                                  for mi, m in enumerate(METAL_TIERS) for ki, k in enumerate(MARKETS)],
                          "plan_year int, metal_order int, metal string, market_order int, market string")
    out = complete_domain(agg, domain, ["plan_year", "metal", "market"], {"quotes": 0})
    return out.select(
        "plan_year", "metal", "market", "avg_premium", "quotes")


MARKET_METAL_EXACT_SQL = f"""
WITH {CURRENT_QUOTES_SQL},
cells AS (SELECT y.plan_year, m.metal, k.market
  FROM (VALUES (2016), (2017)) y(plan_year), (VALUES ('Bronze'), ('Silver'), ('Gold'), ('Platinum')) m(metal),
       (VALUES ('On'), ('Off')) k(market))
SELECT c.plan_year::INT AS plan_year, c.metal, c.market,
  sum(q.tobacco_premium)::DOUBLE / nullif(count(q.tobacco_premium), 0) AS avg_premium,
  count(q.quote_id)::BIGINT AS quotes
FROM cells c LEFT JOIN current_quotes q
  ON q.plan_year = c.plan_year AND q.metal_level = c.metal AND q.market_place = c.market
GROUP BY c.plan_year, c.metal, c.market
"""



def premium_change_by_state(spark: SparkSession, root: str, base_year: int = 2016,
                            year: int = 2017) -> DataFrame:
    """Change of the mean current tobacco premium per state and metal tier between two plan
    years, with the quotes behind each mean.

    Tiers match by case-sensitive substring (a quote can count for several). One row per
    state and tier that has a matching quote in either year; a mean is null when its year
    has no priced quote, and so is the change.
    """
    cur = current_quotes(spark, root, ["state_code", "plan_year", "metal_level", "tobacco_premium"])
    tiered = (cur.where(F.col("plan_year").isin(base_year, year))
              .select("state_code", "plan_year", "tobacco_premium", F.explode(
                  matched_categories("metal_level", METAL_TIERS, "substring", "tier_order", "metal")).alias("t"))
              .select("state_code", "plan_year", "tobacco_premium", "t.metal"))
    is_base, is_cur = F.col("plan_year") == base_year, F.col("plan_year") == year
    agg = tiered.groupBy("state_code", "metal").agg(
        mean_of("tobacco_premium", is_base).alias(f"avg_{base_year}"),
        mean_of("tobacco_premium", is_cur).alias(f"avg_{year}"),
        F.count_if(is_base).alias(f"quotes_{base_year}"), F.count_if(is_cur).alias(f"quotes_{year}"))
    return agg.withColumn("change", F.col(f"avg_{year}") - F.col(f"avg_{base_year}"))


PREMIUM_CHANGE_BY_STATE_SQL = f"""
WITH {CURRENT_QUOTES_SQL},
tiers(metal) AS (VALUES ('Bronze'), ('Silver'), ('Gold'), ('Platinum')),
q AS (SELECT c.state_code, c.plan_year, c.tobacco_premium, t.metal FROM current_quotes c
      JOIN tiers t ON contains(c.metal_level, t.metal) WHERE c.plan_year IN (2016, 2017))
SELECT state_code, metal,
  sum(tobacco_premium) FILTER (WHERE plan_year = 2016)::DOUBLE
    / nullif(count(tobacco_premium) FILTER (WHERE plan_year = 2016), 0) AS avg_2016,
  sum(tobacco_premium) FILTER (WHERE plan_year = 2017)::DOUBLE
    / nullif(count(tobacco_premium) FILTER (WHERE plan_year = 2017), 0) AS avg_2017,
  count(*) FILTER (WHERE plan_year = 2016)::BIGINT AS quotes_2016,
  count(*) FILTER (WHERE plan_year = 2017)::BIGINT AS quotes_2017,
  sum(tobacco_premium) FILTER (WHERE plan_year = 2017)::DOUBLE
    / nullif(count(tobacco_premium) FILTER (WHERE plan_year = 2017), 0)
  - sum(tobacco_premium) FILTER (WHERE plan_year = 2016)::DOUBLE
    / nullif(count(tobacco_premium) FILTER (WHERE plan_year = 2016), 0) AS change
FROM q GROUP BY state_code, metal
"""


def premium_spread_by_rating_area(spark: SparkSession, root: str, metal: str = "Silver") -> DataFrame:
    """Spread between the cheapest and the dearest current premium of one metal tier per
    state, rating area and age band: how much shopping around can save.

    Quotes count when their metal text contains ``metal`` (case-sensitive), their age is a
    whole number inside a band and their premium is known. ``rating_area`` is the area's
    number, as its text is spelled in many ways (null without a number). ``spread_pct`` is the spread
    as a percentage of the cheapest premium, null when that is 0.
    """
    cur = current_quotes(spark, root, ["state_code", "rating_area", "metal_level", "age", "tobacco_premium"])
    rows = (cur.where(F.col("metal_level").contains(metal) & F.col("tobacco_premium").isNotNull())
            .select("state_code", F.regexp_extract("rating_area", "[0-9]+", 0).try_cast("int").alias("rating_area"),
                    age_band(whole_number("age")).alias("band"), "tobacco_premium")
            .where(F.col("band").isNotNull()))
    agg = rows.groupBy("state_code", "rating_area", "band").agg(
        F.count(F.lit(1)).alias("quotes"), F.min("tobacco_premium").alias("min_premium"),
        F.max("tobacco_premium").alias("max_premium"))
    spread = F.col("max_premium") - F.col("min_premium")
    return agg.select("state_code", "rating_area", "band", "quotes", "min_premium", "max_premium",
                      spread.alias("spread"),
                      F.when(F.col("min_premium") != 0, F.lit(100.0) * spread.cast("double")
                             / F.col("min_premium").cast("double")).alias("spread_pct"))


PREMIUM_SPREAD_BY_RATING_AREA_SQL = f"""
WITH {CURRENT_QUOTES_SQL},
q AS (SELECT state_code, TRY_CAST(regexp_extract(rating_area, '[0-9]+') AS INTEGER) AS rating_area,
        tobacco_premium, {AGE_SQL} AS a FROM current_quotes
      WHERE contains(metal_level, 'Silver') AND tobacco_premium IS NOT NULL),
b AS (SELECT *, CASE WHEN a BETWEEN 20 AND 29 THEN '20-29' WHEN a BETWEEN 30 AND 39 THEN '30-39'
  WHEN a BETWEEN 40 AND 49 THEN '40-49' WHEN a BETWEEN 50 AND 59 THEN '50-59' WHEN a >= 60 THEN '60+' END AS band
  FROM q)
SELECT state_code, rating_area, band, count(*)::BIGINT AS quotes, min(tobacco_premium) AS min_premium,
  max(tobacco_premium) AS max_premium, max(tobacco_premium) - min(tobacco_premium) AS spread,
  CASE WHEN min(tobacco_premium) <> 0 THEN 100.0 * (max(tobacco_premium) - min(tobacco_premium))::DOUBLE
       / min(tobacco_premium)::DOUBLE END AS spread_pct
FROM b WHERE band IS NOT NULL GROUP BY ALL
"""


def premium_by_issuer(spark: SparkSession, root: str) -> DataFrame:
    """Mean current premium and quotes per issuer, state and metal tier, with the issuer's
    share of the state's quotes in that tier.

    Tiers match by case-sensitive substring. The share divides by the tier's quotes in
    the state over all issuers, a window over the aggregated rows of one state and tier.
    """
    cur = current_quotes(spark, root, ["issuer_id", "state_code", "metal_level", "tobacco_premium"])
    tiered = cur.select("issuer_id", "state_code", "tobacco_premium", F.explode(
        matched_categories("metal_level", METAL_TIERS, "substring", "tier_order", "metal")).alias("t"))
    agg = tiered.groupBy("issuer_id", "state_code", "t.metal").agg(
        F.count(F.lit(1)).alias("quotes"), mean_of("tobacco_premium").alias("avg_premium"))
    share = share_of_total(agg, "quotes", ["state_code", "metal"], "share_of_state", scale=1.0)
    return share.select("issuer_id", "state_code", "metal", "quotes", "avg_premium", "share_of_state")


PREMIUM_BY_ISSUER_SQL = f"""
WITH {CURRENT_QUOTES_SQL},
tiers(metal) AS (VALUES ('Bronze'), ('Silver'), ('Gold'), ('Platinum')),
a AS (SELECT q.issuer_id, q.state_code, t.metal, count(*) AS quotes,
        sum(q.tobacco_premium)::DOUBLE / nullif(count(q.tobacco_premium), 0) AS avg_premium
      FROM current_quotes q JOIN tiers t ON contains(q.metal_level, t.metal) GROUP BY ALL)
SELECT issuer_id, state_code, metal, quotes::BIGINT AS quotes, avg_premium,
  quotes::DOUBLE / (sum(quotes) OVER (PARTITION BY state_code, metal))::DOUBLE AS share_of_state
FROM a
"""


def issuer_market_concentration(spark: SparkSession, root: str) -> DataFrame:
    """Per state and metal tier, the number of issuers quoting and the Herfindahl index of
    their quote shares (1 means a single issuer): where consumers have little choice."""
    shares = premium_by_issuer(spark, root)
    return shares.groupBy("state_code", "metal").agg(
        F.count(F.lit(1)).alias("issuers"), F.sum("quotes").alias("quotes"),
        F.sum(F.col("share_of_state") * F.col("share_of_state")).alias("hhi"))


ISSUER_MARKET_CONCENTRATION_SQL = f"""
WITH s AS ({PREMIUM_BY_ISSUER_SQL})
SELECT state_code, metal, count(*)::BIGINT AS issuers, sum(quotes)::BIGINT AS quotes,
  sum(share_of_state * share_of_state) AS hhi
FROM s GROUP BY state_code, metal
"""


def premium_rate_gap_by_age(spark: SparkSession, root: str) -> DataFrame:
    """Tobacco surcharge per age band and metal tier over current quotes: mean tobacco
    premium against mean individual rate, over quotes that carry both.

    ``ratio`` is the tobacco mean over the individual mean, null when the latter is 0.
    """
    cur = current_quotes(spark, root, ["age", "metal_level", "tobacco_premium", "individual_rate"])
    both = cur.where(F.col("tobacco_premium").isNotNull() & F.col("individual_rate").isNotNull())
    rows = (both.select(age_band(whole_number("age")).alias("band"), "tobacco_premium", "individual_rate",
                        F.explode(matched_categories("metal_level", METAL_TIERS, "substring", "tier_order",
                                                     "metal")).alias("t"))
            .where(F.col("band").isNotNull()).select("band", "t.metal", "tobacco_premium", "individual_rate"))
    agg = rows.groupBy("band", "metal").agg(
        F.count(F.lit(1)).alias("quotes"), mean_of("tobacco_premium").alias("avg_tobacco"),
        mean_of("individual_rate").alias("avg_individual"))
    return agg.withColumn("ratio", F.when(F.col("avg_individual") != 0,
                                          F.col("avg_tobacco") / F.col("avg_individual")))


PREMIUM_RATE_GAP_BY_AGE_SQL = f"""
WITH {CURRENT_QUOTES_SQL},
tiers(metal) AS (VALUES ('Bronze'), ('Silver'), ('Gold'), ('Platinum')),
q AS (SELECT {AGE_SQL} AS a, metal_level, tobacco_premium, individual_rate FROM current_quotes
      WHERE tobacco_premium IS NOT NULL AND individual_rate IS NOT NULL),
b AS (SELECT CASE WHEN a BETWEEN 20 AND 29 THEN '20-29' WHEN a BETWEEN 30 AND 39 THEN '30-39'
  WHEN a BETWEEN 40 AND 49 THEN '40-49' WHEN a BETWEEN 50 AND 59 THEN '50-59' WHEN a >= 60 THEN '60+' END AS band,
  t.metal, tobacco_premium, individual_rate FROM q JOIN tiers t ON contains(q.metal_level, t.metal)),
g AS (SELECT band, metal, count(*) AS quotes, sum(tobacco_premium)::DOUBLE / count(*) AS avg_tobacco,
        sum(individual_rate)::DOUBLE / count(*) AS avg_individual FROM b WHERE band IS NOT NULL GROUP BY ALL)
SELECT band, metal, quotes::BIGINT AS quotes, avg_tobacco, avg_individual,
  CASE WHEN avg_individual <> 0 THEN avg_tobacco / avg_individual END AS ratio
FROM g
"""
