"""Coverage-share analyses over the state coverage export and survey answers.

The export is small and fixed in size (one row per place, cohort and year), so its
jobs are plain projections, per-year windows and small joins. The survey answers grow
with the data; they are reduced per person with one hash aggregate whose coverage
types travel as a bit mask, so no distinct-count expansion is needed.
"""

from __future__ import annotations

from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType, IntegerType, StringType, StructField, StructType

from carelens.functions.categories import SHARE_COLUMNS, coverage_name, coverage_rank
from carelens.functions.labels import with_label
from carelens.functions.text import strip_ws
from carelens.operators.filters import filter_range, in_states
from carelens.operators.reshape import unpivot_columns
from carelens.operators.windows import change_from_previous, scale_by_group
from carelens.session import job_dir
from carelens.sources.sinks import publish, stored
from carelens.sources.tables import read_table
from carelens.sources.text import clean_export

NATIONAL_NAMES = ["united states"]

# Data rows of the export in DuckDB: notes removed, location stripped.
DATA_ROWS_SQL = """
data_rows AS (
  SELECT * REPLACE (regexp_replace(location, '^\\s+|\\s+$', '', 'g') AS location)
  FROM coverage_shares WHERE footnote IS NULL AND total IS NOT NULL
)"""


def is_data_row() -> Column:
    """A data row of the export: no footnote and a total."""
    return F.col("footnote").isNull() & F.col("total").isNotNull()


def data_rows(shares: DataFrame) -> DataFrame:
    """Data rows with their location stripped."""
    return shares.where(is_data_row()).withColumn("location", strip_ws("location"))


def insured_pct(uninsured: Column | str = "uninsured") -> Column:
    """``100 * (1 - uninsured)`` as an exact decimal; null stays null."""
    u = F.col(uninsured) if isinstance(uninsured, str) else uninsured
    return ((F.lit(Decimal("1")) - u) * 100).cast("decimal(6,2)")


def insured_percent(shares: DataFrame) -> DataFrame:
    """Insured percentage of every data row."""
    return data_rows(shares).select("year", "cohort", "location", "state_code",
                                    insured_pct().alias("insured_pct"))


def insured_percent_by_state(spark: SparkSession, root: str) -> DataFrame:
    """Insured percentage of every place, cohort and year of the coverage export."""
    return insured_percent(read_table(spark, root, "coverage_shares"))


INSURED_PERCENT_BY_STATE_SQL = f"""
WITH {DATA_ROWS_SQL}
SELECT year, cohort, location, state_code, CAST(100 * (1 - uninsured) AS DECIMAL(6,2)) AS insured_pct
FROM data_rows
"""


def split_totals(df: DataFrame, location: str = "location",
                 national_names=NATIONAL_NAMES) -> DataFrame:
    """Tag each row ``national`` or ``state`` so a national total is never added to states."""
    is_national = F.lower(F.col(location)).isin(national_names)
    return df.withColumn("scope", F.when(is_national, "national").otherwise("state"))


def split_national_totals(spark: SparkSession, root: str) -> DataFrame:
    """Scope of each data row. The stored table is partitioned by scope, so national and
    state rows are written as separate outputs (``scope=national`` and ``scope=state``)."""
    tagged = split_totals(data_rows(read_table(spark, root, "coverage_shares"))).select(
        "year", "cohort", "location", "scope")
    return stored(tagged, job_dir(spark, "split_national_totals", root), partition_by=["scope"],
                  columns=["year", "cohort", "location", "scope"], mode="overwrite")


SPLIT_NATIONAL_TOTALS_SQL = f"""
WITH {DATA_ROWS_SQL}
SELECT year, cohort, location,
  CASE WHEN lower(location) = 'united states' THEN 'national' ELSE 'state' END AS scope
FROM data_rows
"""


def suppress_unreliable(df: DataFrame, estimate: str, std_err: str, max_rse: float = 0.30,
                        name: str | None = None) -> DataFrame:
    """Null estimates whose relative standard error exceeds ``max_rse``.

    A zero estimate with zero error is kept; a null error keeps the value.
    """
    rse_limit = F.lit(Decimal(str(max_rse))) * F.abs(F.col(estimate))
    suppressed = F.coalesce(F.col(std_err) > rse_limit, F.lit(False))
    return (df.withColumn("suppressed", suppressed)
            .withColumn(name or f"{estimate}_reliable",
                        F.when(~F.col("suppressed"), F.col(estimate))))


def suppress_unreliable_shares(spark: SparkSession, root: str, max_rse: float = 0.30) -> DataFrame:
    """Uninsured shares with estimates whose relative standard error exceeds ``max_rse`` nulled."""
    rows = data_rows(read_table(spark, root, "coverage_shares"))
    return suppress_unreliable(rows, "uninsured", "uninsured_se", max_rse).select(
        "year", "cohort", "location", "uninsured", "uninsured_se", "uninsured_reliable", "suppressed")


SUPPRESS_UNRELIABLE_SHARES_SQL = f"""
WITH {DATA_ROWS_SQL}
SELECT year, cohort, location, uninsured, uninsured_se,
  CASE WHEN uninsured IS NOT NULL AND uninsured_se IS NOT NULL AND uninsured_se > 0.30 * abs(uninsured)
       THEN NULL ELSE uninsured END AS uninsured_reliable,
  coalesce(uninsured IS NOT NULL AND uninsured_se IS NOT NULL AND uninsured_se > 0.30 * abs(uninsured), false)
    AS suppressed
FROM data_rows
"""


def coverage_columns_of(cohort: Column) -> list[tuple[str, Column]]:
    """The share columns a row's cohort reports: only the ``all`` cohort has Medicare."""
    cols = []
    for _label, col in SHARE_COLUMNS:
        present = (cohort == "all") if col == "medicare" else F.lit(True)
        cols.append((col, present))
    return cols


def reconcile_shares(df: DataFrame, tolerance: str = "0.01") -> DataFrame:
    """Check that a row's known shares add up to its total.

    With every share known, ``|total - sum| <= tolerance``; with suppressed shares only
    an excess over the total fails.
    """
    tol = F.lit(Decimal(tolerance))
    known = F.lit(Decimal("0.00"))
    missing = F.lit(0)
    for col, present in coverage_columns_of(F.col("cohort")):
        known = known + F.when(present, F.coalesce(F.col(col), F.lit(Decimal("0.00")))).otherwise(0)
        missing = missing + F.when(present & F.col(col).isNull(), 1).otherwise(0)
    out = df.select("year", "cohort", "location", "total",
                    known.cast("decimal(8,2)").alias("known_sum"), missing.cast("int").alias("n_suppressed"))
    out = out.withColumn("residual", (F.col("total") - F.col("known_sum")).cast("decimal(8,2)"))
    ok = F.when(F.col("n_suppressed") == 0, F.abs(F.col("residual")) <= tol).otherwise(
        F.col("known_sum") <= F.col("total") + tol)
    return out.withColumn("ok", ok).drop("total")


def reconcile_coverage_shares(spark: SparkSession, root: str) -> DataFrame:
    """Whether each export row's coverage shares add up to its total, allowing for rounding and suppressed cells."""
    return reconcile_shares(data_rows(read_table(spark, root, "coverage_shares")))


RECONCILE_COVERAGE_SHARES_SQL = f"""
WITH {DATA_ROWS_SQL},
s AS (
  SELECT year, cohort, location, total,
    CAST(coalesce(employer, 0) + coalesce(non_group, 0) + coalesce(medicaid, 0)
      + CASE WHEN cohort = 'all' THEN coalesce(medicare, 0) ELSE 0 END
      + coalesce(other_public, 0) + coalesce(uninsured, 0) AS DECIMAL(8,2)) AS known_sum,
    CAST((employer IS NULL)::INT + (non_group IS NULL)::INT + (medicaid IS NULL)::INT
      + CASE WHEN cohort = 'all' THEN (medicare IS NULL)::INT ELSE 0 END
      + (other_public IS NULL)::INT + (uninsured IS NULL)::INT AS INTEGER) AS n_suppressed
  FROM data_rows)
SELECT year, cohort, location, known_sum, n_suppressed,
  CAST(total - known_sum AS DECIMAL(8,2)) AS residual,
  CASE WHEN n_suppressed = 0 THEN abs(total - known_sum) <= 0.01 ELSE known_sum <= total + 0.01 END AS ok
FROM s
"""


def attach_state_code(df: DataFrame, states: DataFrame, name_col: str = "location") -> DataFrame:
    """Add the code of the state whose name equals ``name_col`` (stripped, any case).

    The state table has one row per state, a fixed and small size, so it is broadcast.
    """
    names = states.select(F.lower(strip_ws("state_name")).alias("_name"),
                          F.col("state_code").alias("_code"))
    joined = df.join(F.broadcast(names), F.lower(strip_ws(name_col)) == F.col("_name"), "left")
    return joined.withColumn("matched", F.col("_code").isNotNull()).drop("_name")


def attach_state_codes(spark: SparkSession, root: str) -> DataFrame:
    """Codes for coverage rows that carry only a state name; unmatched names are also
    written on their own."""
    rows = data_rows(read_table(spark, root, "coverage_shares")).where(F.col("state_code").isNull())
    coded = attach_state_code(rows.select("year", "cohort", "location"),
                              read_table(spark, root, "state_facts"))
    result = coded.select("year", "cohort", "location", F.col("_code").alias("state_code"), "matched")
    out = job_dir(spark, "attach_state_codes", root)
    stored_result = stored(result, f"{out}/coded", mode="overwrite")
    publish(stored_result.where(~F.col("matched")).select("year", "cohort", "location"),
            f"{out}/unmatched", mode="overwrite")
    return stored_result


ATTACH_STATE_CODES_SQL = f"""
WITH {DATA_ROWS_SQL}
SELECT d.year, d.cohort, d.location, s.state_code, s.state_code IS NOT NULL AS matched
FROM data_rows d LEFT JOIN state_facts s
  ON lower(regexp_replace(s.state_name, '^\\s+|\\s+$', '', 'g')) = lower(d.location)
WHERE d.state_code IS NULL
"""


def state_rows(shares: DataFrame, cohort: str = "all") -> DataFrame:
    """Rows of one cohort that belong to a coded state (the national row has no code)."""
    return shares.where((F.col("cohort") == cohort) & F.col("state_code").isNotNull()
                        & F.col("footnote").isNull())


def insured_trend(shares: DataFrame, states: DataFrame) -> DataFrame:
    """National insured percentage per year: plain mean over states and the mean
    weighted by state population."""
    rows = state_rows(shares).where(F.col("uninsured").isNotNull()).select(
        "year", "state_code", insured_pct().cast("double").alias("v"))
    pops = states.select("state_code", "population")
    joined = rows.join(F.broadcast(pops), "state_code", "left")
    weighted = F.when(F.col("population").isNotNull(), F.col("v") * F.col("population").cast("double"))
    pop = F.when(F.col("v").isNotNull(), F.col("population").cast("double"))
    return joined.groupBy("year").agg(
        F.count(F.lit(1)).alias("states"), F.avg("v").alias("insured_pct"),
        F.try_divide(F.sum(weighted), F.sum(pop)).alias("weighted_pct"))


def insured_trend_national(spark: SparkSession, root: str) -> DataFrame:
    """National insured percentage per year, as the plain mean of states and weighted by population."""
    return insured_trend(read_table(spark, root, "coverage_shares"),
                         read_table(spark, root, "state_facts"))


INSURED_TREND_NATIONAL_SQL = """
WITH r AS (
  SELECT c.year, (100 * (1 - c.uninsured))::DOUBLE AS v, s.population
  FROM coverage_shares c LEFT JOIN state_facts s ON s.state_code = c.state_code
  WHERE c.cohort = 'all' AND c.state_code IS NOT NULL AND c.footnote IS NULL AND c.uninsured IS NOT NULL)
SELECT year, count(*)::BIGINT AS states, avg(v) AS insured_pct,
  sum(CASE WHEN population IS NOT NULL THEN v * population::DOUBLE END)
    / nullif(sum(CASE WHEN population IS NOT NULL THEN population::DOUBLE END), 0) AS weighted_pct
FROM r GROUP BY year
"""


def state_trend(shares: DataFrame, states: Sequence[str] | None = None, first_year: int | None = None,
                last_year: int | None = None) -> DataFrame:
    """Insured percentage per state and year, and its change from the year before, for chosen
    ``states`` and years (all if None).

    The year before counts even if it is not chosen. The window is partitioned by state, so each
    task sees one state's few years.
    """
    rows = in_states(state_rows(shares), states).select("state_code", "year", insured_pct().alias("insured_pct"))
    change = change_from_previous(rows, ["state_code"], "year", "insured_pct")
    trend = rows.select("state_code", "year", "insured_pct", change.cast("decimal(7,2)").alias("change"))
    return filter_range(trend, "year", first_year, last_year)


def state_insured_trend(spark: SparkSession, root: str) -> DataFrame:
    """Each state's insured percentage per year with the change from the year before."""
    return state_trend(read_table(spark, root, "coverage_shares"))


STATE_INSURED_TREND_SQL = """
WITH r AS (
  SELECT state_code, year, CAST(100 * (1 - uninsured) AS DECIMAL(6,2)) AS insured_pct
  FROM coverage_shares WHERE cohort = 'all' AND state_code IS NOT NULL AND footnote IS NULL)
SELECT a.state_code, a.year, a.insured_pct, CAST(a.insured_pct - b.insured_pct AS DECIMAL(7,2)) AS change
FROM r a LEFT JOIN r b ON b.state_code = a.state_code AND b.year = a.year - 1
"""


def insured_map(shares: DataFrame, buckets: int = 5) -> DataFrame:
    """Insured percentage per state and year, min-max scaled within the year to colour
    buckets, with a ``'Name: 92.00'`` map label."""
    rows = state_rows(shares).select("year", "state_code", strip_ws("location").alias("location"),
                                     insured_pct().alias("insured_pct"))
    scaled = scale_by_group(rows, "insured_pct", ["year"], buckets)
    return scaled.select("year", "state_code", "location", "insured_pct", "scaled", "bucket",
                         with_label("location", "insured_pct").alias("label"))


def insured_state_map(spark: SparkSession, root: str) -> DataFrame:
    """Map layer of insured percentages, written partitioned by year."""
    result = insured_map(read_table(spark, root, "coverage_shares"))
    return stored(result, job_dir(spark, "insured_state_map", root), partition_by=["year"],
                  columns=result.columns, mode="overwrite")


INSURED_STATE_MAP_SQL = """
WITH r AS (
  SELECT year, state_code, regexp_replace(location, '^\\s+|\\s+$', '', 'g') AS location,
    CAST(100 * (1 - uninsured) AS DECIMAL(6,2)) AS insured_pct
  FROM coverage_shares WHERE cohort = 'all' AND state_code IS NOT NULL AND footnote IS NULL),
m AS (SELECT *, min(insured_pct::DOUBLE) OVER (PARTITION BY year) AS lo,
        max(insured_pct::DOUBLE) OVER (PARTITION BY year) AS hi FROM r),
s AS (SELECT *, CASE WHEN hi > lo THEN (insured_pct::DOUBLE - lo) / (hi - lo) END AS scaled FROM m)
SELECT year, state_code, location, insured_pct, scaled,
  CASE WHEN scaled IS NOT NULL THEN CAST(least(floor(5 * scaled), 4) AS INTEGER) END AS bucket,
  location || ': ' || CAST(insured_pct AS VARCHAR) AS label
FROM s
"""


def stack_shares(shares: DataFrame) -> DataFrame:
    """One long table of shares: one row per data row and coverage type.

    Only the ``all`` cohort reports Medicare, so other cohorts give five rows per data
    row; a suppressed share stays a row with a null share.
    """
    long = unpivot_columns(data_rows(shares), ["year", "cohort", "location", "state_code"],
                           SHARE_COLUMNS, label="coverage", value="share")
    return long.where((F.col("coverage") != "Medicare") | (F.col("cohort") == "all")).select(
        "year", "cohort", "location", "state_code", "coverage", "share")


def stack_cohort_shares(spark: SparkSession, root: str) -> DataFrame:
    """One long table of coverage shares over all cohorts and years."""
    return stack_shares(read_table(spark, root, "coverage_shares"))


STACK_COHORT_SHARES_SQL = f"""
WITH {DATA_ROWS_SQL}
SELECT year, cohort, location, state_code, 'Employer' AS coverage, employer AS share FROM data_rows
UNION ALL SELECT year, cohort, location, state_code, 'Non-Group', non_group FROM data_rows
UNION ALL SELECT year, cohort, location, state_code, 'Medicaid', medicaid FROM data_rows
UNION ALL SELECT year, cohort, location, state_code, 'Medicare', medicare FROM data_rows WHERE cohort = 'all'
UNION ALL SELECT year, cohort, location, state_code, 'Other Public', other_public FROM data_rows
UNION ALL SELECT year, cohort, location, state_code, 'Uninsured', uninsured FROM data_rows
"""


def gap_between_cohorts(shares: DataFrame, first: str = "men", second: str = "women") -> DataFrame:
    """Uninsured share of two cohorts side by side per state and year, and their gap."""
    rows = shares.where(F.col("cohort").isin(first, second) & F.col("state_code").isNotNull()
                        & F.col("footnote").isNull())
    out = rows.groupBy("year", "state_code").agg(
        F.max(F.when(F.col("cohort") == first, F.col("uninsured"))).alias(f"uninsured_{first}"),
        F.max(F.when(F.col("cohort") == second, F.col("uninsured"))).alias(f"uninsured_{second}"))
    return out.withColumn("gap", (F.col(f"uninsured_{second}") - F.col(f"uninsured_{first}"))
                          .cast("decimal(6,2)"))


def coverage_gap_by_cohort(spark: SparkSession, root: str) -> DataFrame:
    """Women's minus men's uninsured share per state and year."""
    return gap_between_cohorts(read_table(spark, root, "coverage_shares")).select(
        "year", "state_code", "uninsured_men", "uninsured_women", "gap")


COVERAGE_GAP_BY_COHORT_SQL = """
WITH r AS (SELECT * FROM coverage_shares
           WHERE cohort IN ('men', 'women') AND state_code IS NOT NULL AND footnote IS NULL)
SELECT year, state_code,
  max(CASE WHEN cohort = 'men' THEN uninsured END) AS uninsured_men,
  max(CASE WHEN cohort = 'women' THEN uninsured END) AS uninsured_women,
  CAST(max(CASE WHEN cohort = 'women' THEN uninsured END) - max(CASE WHEN cohort = 'men' THEN uninsured END)
       AS DECIMAL(6,2)) AS gap
FROM r GROUP BY year, state_code
"""


def load_shares(shares: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split the raw export into clean data rows and note rows with a reason."""
    share_cols = ["employer", "non_group", "medicaid", "medicare", "other_public", "uninsured", "total"]
    clean = data_rows(shares).select("year", "cohort", "location", "state_code", *share_cols)
    reason = (F.when(F.col("footnote").isNotNull(), F.lit("note row"))
              .otherwise(F.lit("missing total")))
    rejects = shares.where(~is_data_row()).select(
        "year", "cohort", "location", "footnote", reason.alias("reason"))
    return clean, rejects


def load_coverage_shares(spark: SparkSession, root: str) -> DataFrame:
    """Clean coverage export table; note rows are written aside with their reason."""
    clean, rejects = load_shares(read_table(spark, root, "coverage_shares"))
    out = job_dir(spark, "load_coverage_shares", root)
    publish(rejects, f"{out}/rejects", mode="overwrite")
    return stored(clean, f"{out}/clean", mode="overwrite")


LOAD_COVERAGE_SHARES_SQL = f"""
WITH {DATA_ROWS_SQL}
SELECT year, cohort, location, state_code, employer, non_group, medicaid, medicare, other_public,
  uninsured, total FROM data_rows
"""


def state_indicators(states: DataFrame) -> DataFrame:
    """State measures as one long table ``(state_code, state_name, indicator, value)``."""
    measures = [("expenditure_per_capita", "expenditure_per_capita"),
                ("avg_premium_2013", "avg_premium_2013"), ("median_income", "median_income"),
                ("population", "population")]
    named = states.withColumn("state_name", strip_ws("state_name"))
    long = unpivot_columns(named, ["state_code", "state_name"], measures, label="indicator",
                           value="value", value_type="decimal(20,3)")
    return long.where(F.col("value").isNotNull()).select("state_code", "state_name", "indicator", "value")


def load_state_indicators(spark: SparkSession, root: str) -> DataFrame:
    """The state measures as one long table tagged by indicator name."""
    return state_indicators(read_table(spark, root, "state_facts"))


LOAD_STATE_INDICATORS_SQL = """
WITH s AS (SELECT state_code, regexp_replace(state_name, '^\\s+|\\s+$', '', 'g') AS state_name,
  expenditure_per_capita, avg_premium_2013, median_income, population FROM state_facts)
SELECT state_code, state_name, 'expenditure_per_capita' AS indicator,
  CAST(expenditure_per_capita AS DECIMAL(20,3)) AS value FROM s WHERE expenditure_per_capita IS NOT NULL
UNION ALL SELECT state_code, state_name, 'avg_premium_2013', CAST(avg_premium_2013 AS DECIMAL(20,3))
  FROM s WHERE avg_premium_2013 IS NOT NULL
UNION ALL SELECT state_code, state_name, 'median_income', CAST(median_income AS DECIMAL(20,3))
  FROM s WHERE median_income IS NOT NULL
UNION ALL SELECT state_code, state_name, 'population', CAST(population AS DECIMAL(20,3))
  FROM s WHERE population IS NOT NULL
"""

AGE_GROUPS = [("0-18", "age_0_18"), ("19-25", "age_19_25"), ("26-34", "age_26_34"),
              ("35-54", "age_35_54"), ("55-64", "age_55_64"), ("65+", "age_65_plus")]


def age_distribution(ages: DataFrame, groups=AGE_GROUPS) -> DataFrame:
    """Population share per location and age group as percentages, in declared order,
    with each group's share of the location's six shares.

    The location's sum is taken across its own columns, so no window or shuffle is needed.
    """
    row_sum = sum((F.col(c) for _, c in groups[1:]), F.col(groups[0][1]))
    long = unpivot_columns(ages.withColumn("_sum", row_sum), ["location", "_sum"], groups,
                           label="age_group", value="share")
    return long.select(
        "location", "ordinal", "age_group", (F.col("share") * 100).cast("decimal(7,2)").alias("pct"),
        F.when(F.col("_sum") != 0, F.lit(100.0) * F.col("share").cast("double")
               / F.col("_sum").cast("double")).alias("pct_of_total"))


def age_distribution_pie(spark: SparkSession, root: str) -> DataFrame:
    """Population share per location and age group as percentages, in declared group order."""
    return age_distribution(read_table(spark, root, "age_shares"))


AGE_DISTRIBUTION_PIE_SQL = """
WITH a AS (SELECT *, age_0_18 + age_19_25 + age_26_34 + age_35_54 + age_55_64 + age_65_plus AS s
           FROM age_shares),
l AS (
  SELECT location, 1 AS ordinal, '0-18' AS age_group, age_0_18 AS share, s FROM a
  UNION ALL SELECT location, 2, '19-25', age_19_25, s FROM a
  UNION ALL SELECT location, 3, '26-34', age_26_34, s FROM a
  UNION ALL SELECT location, 4, '35-54', age_35_54, s FROM a
  UNION ALL SELECT location, 5, '55-64', age_55_64, s FROM a
  UNION ALL SELECT location, 6, '65+', age_65_plus, s FROM a)
SELECT location, ordinal::INT AS ordinal, age_group, CAST(share * 100 AS DECIMAL(7,2)) AS pct,
  CASE WHEN s <> 0 THEN 100.0::DOUBLE * share::DOUBLE / s::DOUBLE END AS pct_of_total
FROM l
"""


def state_profile(states: DataFrame, shares: DataFrame, year: int = 2016,
                  cohort: str = "low_income_adults") -> DataFrame:
    """One row per state with expenditure, 2013 premium, median income and the uninsured
    share of a cohort matched by state name."""
    named = states.withColumn("state_name", strip_ws("state_name"))
    cohort_rows = (shares.where((F.col("cohort") == cohort) & (F.col("year") == year))
                   .groupBy(F.lower(strip_ws("location")).alias("_name"))
                   .agg(F.max("uninsured").alias("low_income_uninsured")))
    joined = named.join(F.broadcast(cohort_rows), F.lower(F.col("state_name")) == F.col("_name"), "left")
    return joined.select("state_code", "state_name", "expenditure_per_capita", "avg_premium_2013",
                         "median_income", "low_income_uninsured")


def state_profile_page(spark: SparkSession, root: str, year: int = 2016) -> DataFrame:
    """One row per state with expenditure, 2013 premium, median income and low-income adults' uninsured share."""
    return state_profile(read_table(spark, root, "state_facts"),
                         read_table(spark, root, "coverage_shares"), year)


STATE_PROFILE_PAGE_SQL = """
WITH c AS (SELECT lower(regexp_replace(location, '^\\s+|\\s+$', '', 'g')) AS name, max(uninsured) AS u
           FROM coverage_shares WHERE cohort = 'low_income_adults' AND year = 2016 GROUP BY 1)
SELECT s.state_code, regexp_replace(s.state_name, '^\\s+|\\s+$', '', 'g') AS state_name,
  s.expenditure_per_capita, s.avg_premium_2013, s.median_income, c.u AS low_income_uninsured
FROM state_facts s LEFT JOIN c ON c.name = lower(regexp_replace(s.state_name, '^\\s+|\\s+$', '', 'g'))
"""


def coverage_mask(coverage: Column | str = "coverage") -> Column:
    """Bit ``rank - 1`` set for a known coverage type; 0 for unknown text."""
    rank = coverage_rank(coverage)
    return F.coalesce(F.pow(F.lit(2), rank - 1).cast("int"), F.lit(0))


def primary_from_mask(mask: Column | str) -> Column:
    """Highest-priority type in a coverage bit mask (its lowest set bit), null for 0."""
    m = F.col(mask) if isinstance(mask, str) else mask
    lowest = m.bitwiseAND(-m)
    rank = F.when(m != 0, F.log2(lowest.cast("double")).cast("int") + 1)
    return coverage_name(rank)


def primary_coverage(reports: DataFrame, person: str | list[str] = "person_id") -> DataFrame:
    """One primary coverage per person by fixed priority, and the number of distinct known
    types.

    One hash aggregate per person ORs the types into a bit mask, so repeated answers
    count once without a distinct aggregate; a person's many rows combine map-side.
    """
    keys = [person] if isinstance(person, str) else list(person)
    agg = reports.groupBy(*keys).agg(F.bit_or(coverage_mask("coverage")).alias("_mask"))
    return agg.select(*keys, primary_from_mask("_mask").alias("primary_coverage"),
                      F.bit_count("_mask").cast("int").alias("coverage_types"))


def primary_coverage_assignment(spark: SparkSession, root: str) -> DataFrame:
    """One primary coverage type per surveyed person, by fixed priority."""
    return primary_coverage(read_table(spark, root, "coverage_responses").select("person_id", "coverage"))


# Coverage priority rank in DuckDB.
COVERAGE_RANK_SQL = """CASE replace(lower(regexp_replace(coverage, '^\\s+|\\s+$', '', 'g')), ' ', '-')
  WHEN 'medicaid' THEN 1 WHEN 'medicare' THEN 2 WHEN 'employer' THEN 3 WHEN 'other-public' THEN 4
  WHEN 'non-group' THEN 5 WHEN 'uninsured' THEN 6 END"""
COVERAGE_NAME_SQL = """CASE {r} WHEN 1 THEN 'Medicaid' WHEN 2 THEN 'Medicare' WHEN 3 THEN 'Employer'
  WHEN 4 THEN 'Other Public' WHEN 5 THEN 'Non-Group' WHEN 6 THEN 'Uninsured' END"""

PRIMARY_COVERAGE_ASSIGNMENT_SQL = f"""
WITH r AS (SELECT person_id, {COVERAGE_RANK_SQL} AS rk FROM coverage_responses)
SELECT person_id, {COVERAGE_NAME_SQL.format(r="min(rk)")} AS primary_coverage,
  count(DISTINCT rk)::INT AS coverage_types
FROM r GROUP BY person_id
"""


def coverage_shares_from_answers(reports: DataFrame) -> DataFrame:
    """Weighted share of respondents by primary coverage per survey year and state.

    A respondent is a person in a survey year: smallest known state, largest weight and
    the primary coverage of its answers. Respondents missing any of these are left out.
    """
    respondents = reports.groupBy("person_id", "survey_year").agg(
        F.min("state_code").alias("state_code"), F.max("weight").alias("weight"),
        F.bit_or(coverage_mask("coverage")).alias("_mask"))
    kept = (respondents.withColumn("coverage", primary_from_mask("_mask"))
            .where(F.col("state_code").isNotNull() & F.col("weight").isNotNull()
                   & F.col("coverage").isNotNull()))
    cells = kept.groupBy("survey_year", "state_code", "coverage").agg(
        F.count(F.lit(1)).alias("respondents"), F.sum("weight").alias("_w"))
    share = share_within(cells, "_w", ["survey_year", "state_code"])
    return share.select("survey_year", "state_code", "coverage", "respondents", "share")


def share_within(cells: DataFrame, weight: str, within: list[str]) -> DataFrame:
    """``weight`` as a fraction of its group's total, over aggregated rows."""
    total = F.sum(F.col(weight)).over(Window.partitionBy(*within))
    return cells.withColumn("share", F.col(weight).cast("double") / total.cast("double"))


def coverage_shares_from_responses(spark: SparkSession, root: str) -> DataFrame:
    """Weighted share of respondents by primary coverage per state and survey year."""
    return coverage_shares_from_answers(read_table(spark, root, "coverage_responses").select(
        "person_id", "survey_year", "state_code", "weight", "coverage"))


COVERAGE_SHARES_FROM_RESPONSES_SQL = f"""
WITH r AS (SELECT person_id, survey_year, min(state_code) AS state_code, max(weight) AS weight,
             min({COVERAGE_RANK_SQL}) AS rk FROM coverage_responses GROUP BY person_id, survey_year),
k AS (SELECT survey_year, state_code, {COVERAGE_NAME_SQL.format(r="rk")} AS coverage, weight FROM r
      WHERE state_code IS NOT NULL AND weight IS NOT NULL AND rk IS NOT NULL),
c AS (SELECT survey_year, state_code, coverage, count(*) AS respondents, sum(weight) AS w
      FROM k GROUP BY ALL)
SELECT survey_year, state_code, coverage, respondents::BIGINT AS respondents,
  w::DOUBLE / (sum(w) OVER (PARTITION BY survey_year, state_code))::DOUBLE AS share
FROM c
"""



EXPORT_SCHEMA = StructType([StructField(name, dtype, True) for name, dtype in [
    ("location", StringType()), ("state_code", StringType()), ("year", IntegerType()),
    ("cohort", StringType()), ("employer", DecimalType(5, 2)), ("non_group", DecimalType(5, 2)),
    ("medicaid", DecimalType(5, 2)), ("medicare", DecimalType(5, 2)),
    ("other_public", DecimalType(5, 2)), ("uninsured", DecimalType(5, 2)), ("total", DecimalType(5, 2)),
    ("uninsured_se", DecimalType(5, 3)), ("footnote", StringType())]])


def clean_coverage_export(spark: SparkSession, path: str) -> DataFrame:
    """Read a publisher's raw coverage CSV (header line, ``N/A`` for suppressed cells,
    trailing note lines) into typed rows; lines without a year, cohort, place or total
    are rejects and are written aside with their reason."""
    rows, rejects = clean_export(spark, path, EXPORT_SCHEMA, ["location", "year", "cohort", "total"])
    target = job_dir(spark, "clean_coverage_export", path)
    publish(rejects, f"{target}/rejects", mode="overwrite")
    return stored(rows, f"{target}/clean", mode="overwrite")


CLEAN_COVERAGE_EXPORT_SQL = """
SELECT regexp_replace(location, '^\\s+|\\s+$', '', 'g') AS location, state_code, year, cohort, employer,
  non_group, medicaid, medicare, other_public, uninsured, total, uninsured_se, footnote
FROM coverage_shares WHERE total IS NOT NULL
"""


def coverage_change_by_income(spark: SparkSession, root: str) -> DataFrame:
    """Weighted uninsured share per state, income band and survey year from person-level
    answers, with its change from the survey year before.

    A respondent is a person in a survey year: smallest known state and income band,
    largest weight, and the primary coverage of its answers; respondents missing any of
    these are left out. ``change`` is null unless the previous year has a row.
    """
    answers = read_table(spark, root, "coverage_responses").select(
        "person_id", "survey_year", "state_code", "income_band", "weight", "coverage")
    respondents = answers.groupBy("person_id", "survey_year").agg(
        F.min("state_code").alias("state_code"), F.min("income_band").alias("income_band"),
        F.max("weight").alias("weight"), F.bit_or(coverage_mask("coverage")).alias("_mask"))
    kept = (respondents.withColumn("coverage", primary_from_mask("_mask"))
            .where(F.col("state_code").isNotNull() & F.col("income_band").isNotNull()
                   & F.col("weight").isNotNull() & F.col("coverage").isNotNull()))
    cells = kept.groupBy("state_code", "income_band", "survey_year").agg(
        F.count(F.lit(1)).alias("respondents"),
        F.sum(F.when(F.col("coverage") == "Uninsured", F.col("weight")).otherwise(0)).alias("_u"),
        F.sum("weight").alias("_w"))
    cells = cells.withColumn("uninsured_share", F.col("_u").cast("double") / F.col("_w").cast("double"))
    change = change_from_previous(cells, ["state_code", "income_band"], "survey_year", "uninsured_share")
    return cells.select("state_code", "income_band", "survey_year", "respondents", "uninsured_share", change)


COVERAGE_CHANGE_BY_INCOME_SQL = f"""
WITH r AS (SELECT person_id, survey_year, min(state_code) AS state_code, min(income_band) AS income_band,
             max(weight) AS weight, min({COVERAGE_RANK_SQL}) AS rk FROM coverage_responses GROUP BY ALL),
k AS (SELECT * FROM r WHERE state_code IS NOT NULL AND income_band IS NOT NULL AND weight IS NOT NULL
      AND rk IS NOT NULL),
c AS (SELECT state_code, income_band, survey_year, count(*)::BIGINT AS respondents,
  sum(CASE WHEN rk = 6 THEN weight ELSE 0 END)::DOUBLE / sum(weight)::DOUBLE AS uninsured_share
  FROM k GROUP BY ALL)
SELECT a.state_code, a.income_band, a.survey_year, a.respondents, a.uninsured_share,
  a.uninsured_share - b.uninsured_share AS change
FROM c a LEFT JOIN c b ON b.state_code = a.state_code AND b.income_band = a.income_band
  AND b.survey_year = a.survey_year - 1
"""


# The age groups of the published distribution: label, last age and column.
AGE_LIMITS = [("0-18", 18, "age_0_18"), ("19-25", 25, "age_19_25"), ("26-34", 34, "age_26_34"),
              ("35-54", 54, "age_35_54"), ("55-64", 64, "age_55_64"), ("65+", None, "age_65_plus")]


def coverage_by_age_group(spark: SparkSession, root: str) -> DataFrame:
    """Weighted primary-coverage shares per state and age group, beside the published share of that age group.

    A respondent is a person in a survey year, with the smallest known state and age, the
    largest weight and the primary coverage of its answers; without one of these it is left out.
    State and published tables have one row per place, so they are broadcast.
    """
    answers = read_table(spark, root, "coverage_responses").select(
        "person_id", "survey_year", "state_code", "age", "weight", "coverage")
    people = answers.groupBy("person_id", "survey_year").agg(
        F.min("state_code").alias("state_code"), F.min("age").alias("age"), F.max("weight").alias("weight"),
        F.bit_or(coverage_mask("coverage")).alias("_mask"))
    group = F.coalesce(*(F.when(F.col("age") <= last, label) if last is not None else F.lit(label) for label, last, _ in AGE_LIMITS))
    cells = (people.withColumn("coverage", primary_from_mask("_mask")).where("age >= 0").dropna()
             .groupBy("state_code", group.alias("age_group"), "coverage")
             .agg(F.count(F.lit(1)).alias("respondents"), F.sum("weight").cast("double").alias("_w")))
    of_group = F.sum("_w").over(Window.partitionBy("state_code", "age_group"))
    of_state = F.sum("_w").over(Window.partitionBy("state_code"))
    shares = cells.select("state_code", "age_group", "coverage", "respondents", F.try_divide("_w", of_group).alias("share"),
                          F.try_divide(of_group, of_state).alias("group_share"))
    published = unpivot_columns(read_table(spark, root, "age_shares"), ["location"], [(label, c) for label, _, c in AGE_LIMITS],
                                label="_group", value="published_share")
    named = (read_table(spark, root, "state_facts").select(F.col("state_code").alias("_code"), F.lower(strip_ws("state_name")).alias("_name"))
             .join(published, F.col("_name") == F.lower(strip_ws("location"))).select("_code", "_group", "published_share"))
    return (shares.join(F.broadcast(named), (F.col("state_code") == F.col("_code")) & (F.col("age_group") == F.col("_group")), "left")
            .drop("_code", "_group"))


COVERAGE_BY_AGE_GROUP_SQL = f"""
WITH r AS (SELECT person_id, survey_year, min(state_code) AS state_code, min(age) AS age, max(weight) AS weight,
    min({COVERAGE_RANK_SQL}) AS rk FROM coverage_responses GROUP BY ALL),
g AS (SELECT *, CASE WHEN age <= 18 THEN '0-18' WHEN age <= 25 THEN '19-25' WHEN age <= 34 THEN '26-34'
    WHEN age <= 54 THEN '35-54' WHEN age <= 64 THEN '55-64' ELSE '65+' END AS age_group, {COVERAGE_NAME_SQL.format(r="rk")} AS coverage
  FROM r WHERE state_code IS NOT NULL AND age >= 0 AND weight IS NOT NULL AND rk IS NOT NULL),
c AS (SELECT state_code, age_group, coverage, count(*)::BIGINT AS respondents, sum(weight)::DOUBLE AS w FROM g GROUP BY ALL),
t AS (SELECT *, sum(w) OVER (PARTITION BY state_code, age_group) AS gw, sum(w) OVER (PARTITION BY state_code) AS sw FROM c)
SELECT t.state_code, t.age_group, t.coverage, t.respondents, w / nullif(gw, 0) AS share, gw / nullif(sw, 0) AS group_share,
  CASE t.age_group WHEN '0-18' THEN a.age_0_18 WHEN '19-25' THEN a.age_19_25 WHEN '26-34' THEN a.age_26_34
    WHEN '35-54' THEN a.age_35_54 WHEN '55-64' THEN a.age_55_64 ELSE a.age_65_plus END AS published_share
FROM t LEFT JOIN state_facts f ON f.state_code = t.state_code
LEFT JOIN age_shares a ON lower(regexp_replace(a.location, '^\\s+|\\s+$', '', 'g')) = lower(regexp_replace(f.state_name, '^\\s+|\\s+$', '', 'g'))
"""
