"""Yearly and monthly totals: deaths, issuers and claims.

Redelivered death records and claim resubmissions are reduced on their key first
(a hash aggregate over the few columns needed), then summed per period. Declared
periods that have no data still get a row, taken from a small generated domain.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carelens.functions.labels import era
from carelens.operators.reshape import complete_domain, unpivot_columns
from carelens.operators.versions import distinct_rows, latest_rows
from carelens.operators.windows import change_from_previous
from carelens.plans.coverage import coverage_mask, primary_coverage, primary_from_mask
from carelens.session import job_dir
from carelens.sources.sinks import stored
from carelens.sources.tables import read_table


def year_domain(spark: SparkSession, first: int, last: int) -> DataFrame:
    """One row per year from ``first`` to ``last``."""
    return spark.range(first, last + 1).select(F.col("id").cast("int").alias("year"))


def deaths_by_year(records: DataFrame, first: int = 2006, last: int = 2016) -> DataFrame:
    """Total deaths per year ``first..last``; a year without known deaths is null."""
    spark = records.sparkSession
    per_year = (records.where(F.col("year").between(first, last))
                .groupBy("year").agg(F.sum("deaths").alias("deaths")))
    return complete_domain(per_year, year_domain(spark, first, last), ["year"])


def deaths_trend_report(spark: SparkSession, root: str) -> DataFrame:
    """Deaths per year 2006-2016 tagged with their era, stored as a table."""
    records = distinct_rows(read_table(spark, root, "mortality_records"), ["record_id", "year", "deaths"])
    report = deaths_by_year(records).select("year", era("year", [2010], 2006, 2016).alias("era"), "deaths")
    return stored(report, job_dir(spark, "deaths_trend_report", root), mode="overwrite")


DEATHS_TREND_REPORT_SQL = """
WITH d AS (SELECT DISTINCT * FROM mortality_records),
y AS (SELECT range::INT AS year FROM range(2006, 2017))
SELECT y.year, CASE WHEN y.year < 2010 THEN '2006-2009' ELSE '2010-2016' END AS era,
  (SELECT sum(deaths) FROM d WHERE d.year = y.year)::BIGINT AS deaths
FROM y
"""


def deaths_by_state_year(spark: SparkSession, root: str) -> DataFrame:
    """Deaths, distinct records and suppressed records per state and year."""
    records = distinct_rows(read_table(spark, root, "mortality_records"),
                            ["record_id", "state_code", "year", "deaths"])
    return (records.where(F.col("year").isNotNull()).groupBy("state_code", "year").agg(
        F.sum("deaths").alias("deaths"), F.count(F.lit(1)).alias("records"),
        F.count_if(F.col("deaths").isNull()).alias("suppressed")))


DEATHS_BY_STATE_YEAR_SQL = """
WITH d AS (SELECT DISTINCT * FROM mortality_records)
SELECT state_code, year, sum(deaths)::BIGINT AS deaths, count(*)::BIGINT AS records,
  count(*) FILTER (WHERE deaths IS NULL)::BIGINT AS suppressed
FROM d WHERE year IS NOT NULL GROUP BY state_code, year
"""


def dedupe_mortality_records(spark: SparkSession, root: str) -> DataFrame:
    """Death records with exact repeats removed, written as a table."""
    records = read_table(spark, root, "mortality_records")
    return stored(records.dropDuplicates(["record_id"]),
                  job_dir(spark, "dedupe_mortality_records", root), mode="overwrite")


DEDUPE_MORTALITY_RECORDS_SQL = "SELECT DISTINCT * FROM mortality_records"

ISSUER_COLUMNS = [(2014, "market_issuers_14"), (2015, "market_issuers_15"), (2016, "market_issuers_16")]


def issuers_by_year(filings: DataFrame, columns=ISSUER_COLUMNS, by: list[str] | None = None) -> DataFrame:
    """Sum of each yearly issuer column, unpivoted to ``(by, year, issuers)``.

    One aggregate sums every column at once; the unpivot is on aggregated rows.
    """
    by = by or []
    sums = filings.groupBy(*by).agg(*[F.sum(c).alias(c) for _, c in columns])
    long = unpivot_columns(sums, by, [(str(y), c) for y, c in columns], label="_year", value="issuers")
    return long.select(*by, F.col("_year").cast("int").alias("year"), "issuers")


def issuers_trend_report(spark: SparkSession, root: str) -> DataFrame:
    """Total market issuer count for each filing year 2014-2016."""
    return issuers_by_year(read_table(spark, root, "issuer_filings"))


ISSUERS_TREND_REPORT_SQL = """
SELECT 2014 AS year, sum(market_issuers_14)::BIGINT AS issuers FROM issuer_filings
UNION ALL SELECT 2015, sum(market_issuers_15)::BIGINT FROM issuer_filings
UNION ALL SELECT 2016, sum(market_issuers_16)::BIGINT FROM issuer_filings
"""


def issuers_by_state_year(spark: SparkSession, root: str) -> DataFrame:
    """Market issuer totals per state, market (case and padding ignored) and year."""
    filings = read_table(spark, root, "issuer_filings").withColumn(
        "market", F.lower(F.regexp_replace("market", r"^\s+|\s+$", "")))
    return issuers_by_year(filings, by=["state_code", "market"])


ISSUERS_BY_STATE_YEAR_SQL = """
WITH f AS (SELECT state_code, lower(regexp_replace(market, '^\\s+|\\s+$', '', 'g')) AS market,
  market_issuers_14, market_issuers_15, market_issuers_16 FROM issuer_filings),
s AS (SELECT state_code, market, sum(market_issuers_14) AS a, sum(market_issuers_15) AS b,
  sum(market_issuers_16) AS c FROM f GROUP BY ALL)
SELECT state_code, market, 2014 AS year, a::BIGINT AS issuers FROM s
UNION ALL SELECT state_code, market, 2015, b::BIGINT FROM s
UNION ALL SELECT state_code, market, 2016, c::BIGINT FROM s
"""

# Latest submission per claim in DuckDB.
LATEST_CLAIMS_SQL = """
latest_claims AS (
  SELECT * FROM (SELECT DISTINCT * FROM claims)
  QUALIFY submitted_at = max(submitted_at) OVER (PARTITION BY claim_id)
)"""


def latest_claims(spark: SparkSession, root: str, columns: list[str]) -> DataFrame:
    """Each claim at its latest submission, carrying ``columns``."""
    return latest_rows(read_table(spark, root, "claims"), "claim_id", "submitted_at", columns)


def claims_by_year(spark: SparkSession, root: str, first: int = 2013, last: int = 2015) -> DataFrame:
    """Claims, amount and paid claims per service year."""
    claims = latest_claims(spark, root, ["service_date", "amount", "status"])
    per_year = (claims.withColumn("year", F.year("service_date"))
                .where(F.col("year").between(first, last))
                .groupBy("year").agg(
                    F.count(F.lit(1)).alias("claims"),
                    F.sum("amount").cast("decimal(22,2)").alias("amount"),
                    F.count_if(F.lower("status") == "paid").alias("paid_claims")))
    out = complete_domain(per_year, year_domain(spark, first, last), ["year"],
                          {"claims": 0, "paid_claims": 0})
    return out.select("year", "claims", "amount", "paid_claims")


CLAIMS_BY_YEAR_SQL = f"""
WITH {LATEST_CLAIMS_SQL},
y AS (SELECT range::INT AS year FROM range(2013, 2016))
SELECT y.year, count(c.claim_id)::BIGINT AS claims, CAST(sum(c.amount) AS DECIMAL(22,2)) AS amount,
  count(c.claim_id) FILTER (WHERE lower(c.status) = 'paid')::BIGINT AS paid_claims
FROM y LEFT JOIN latest_claims c ON year(c.service_date) = y.year
GROUP BY y.year
"""


def claims_monthly_series(spark: SparkSession, root: str, start: str = "2013-01-01",
                          end: str = "2015-12-01") -> DataFrame:
    """Claims and amount per service month, every month of the range present."""
    claims = latest_claims(spark, root, ["service_date", "amount"])
    lo, hi = date.fromisoformat(start), date.fromisoformat(end)
    per_month = (claims.withColumn("month", F.trunc("service_date", "month"))
                 .where(F.col("month").between(F.lit(lo), F.lit(hi)))
                 .groupBy("month").agg(F.count(F.lit(1)).alias("claims"),
                                       F.sum("amount").cast("decimal(22,2)").alias("amount")))
    months = spark.range(1).select(F.explode(F.sequence(F.lit(lo), F.lit(hi), F.expr("INTERVAL 1 MONTH")))
                                   .alias("month"))
    out = complete_domain(per_month, months, ["month"], {"claims": 0})
    return out.select("month", "claims", "amount")


CLAIMS_MONTHLY_SERIES_SQL = f"""
WITH {LATEST_CLAIMS_SQL},
m AS (SELECT CAST(range AS DATE) AS month FROM range(DATE '2013-01-01', DATE '2016-01-01', INTERVAL 1 MONTH))
SELECT m.month, count(c.claim_id)::BIGINT AS claims, CAST(sum(c.amount) AS DECIMAL(22,2)) AS amount
FROM m LEFT JOIN latest_claims c ON date_trunc('month', c.service_date) = m.month
GROUP BY m.month
"""


def claims_cost_by_primary_coverage(spark: SparkSession, root: str) -> DataFrame:
    """Claimants, claims and spending per primary coverage of the claimant.

    Claims are first reduced to one row per person (count and amount), so a person with
    a huge number of claims is a single row before the join with the per-person
    coverage; both sides of the join are then one row per person.
    """
    claims = latest_claims(spark, root, ["person_id", "amount"])
    per_person = claims.groupBy("person_id").agg(F.count(F.lit(1)).alias("claims"),
                                                 F.sum("amount").alias("amount"))
    primary = primary_coverage(read_table(spark, root, "coverage_responses")
                               .select("person_id", "coverage")).select("person_id", "primary_coverage")
    joined = per_person.join(primary, "person_id", "left").withColumn(
        "primary_coverage", F.coalesce("primary_coverage", F.lit("Unknown")))
    out = joined.groupBy("primary_coverage").agg(
        F.count(F.lit(1)).alias("persons"), F.sum("claims").alias("claims"),
        F.sum("amount").cast("decimal(22,2)").alias("amount"))
    return out.withColumn("amount_per_person",
                          F.col("amount").cast("double") / F.col("persons").cast("double"))


CLAIMS_COST_BY_PRIMARY_COVERAGE_SQL = f"""
WITH {LATEST_CLAIMS_SQL},
p AS (SELECT person_id, min(CASE replace(lower(regexp_replace(coverage, '^\\s+|\\s+$', '', 'g')), ' ', '-')
  WHEN 'medicaid' THEN 1 WHEN 'medicare' THEN 2 WHEN 'employer' THEN 3 WHEN 'other-public' THEN 4
  WHEN 'non-group' THEN 5 WHEN 'uninsured' THEN 6 END) AS rk FROM coverage_responses GROUP BY person_id),
j AS (SELECT c.*, coalesce(CASE p.rk WHEN 1 THEN 'Medicaid' WHEN 2 THEN 'Medicare' WHEN 3 THEN 'Employer'
  WHEN 4 THEN 'Other Public' WHEN 5 THEN 'Non-Group' WHEN 6 THEN 'Uninsured' END, 'Unknown') AS primary_coverage
  FROM latest_claims c LEFT JOIN p ON p.person_id = c.person_id)
SELECT primary_coverage, count(DISTINCT person_id)::BIGINT AS persons, count(*)::BIGINT AS claims,
  CAST(sum(amount) AS DECIMAL(22,2)) AS amount,
  sum(amount)::DOUBLE / count(DISTINCT person_id)::DOUBLE AS amount_per_person
FROM j GROUP BY primary_coverage
"""



def claims_denial_rate(spark: SparkSession, root: str) -> DataFrame:
    """Share of claims denied per state and service year, each claim at its latest
    submission. Claims without a service date are left out; a null state is its own
    group."""
    claims = latest_claims(spark, root, ["state_code", "service_date", "status"])
    rows = claims.where(F.col("service_date").isNotNull()).select(
        "state_code", F.year("service_date").alias("year"), F.lower(F.col("status")).alias("status"))
    agg = rows.groupBy("state_code", "year").agg(F.count(F.lit(1)).alias("claims"),
                                                 F.count_if(F.col("status") == "denied").alias("denied"))
    return agg.withColumn("denial_rate", F.col("denied").cast("double") / F.col("claims").cast("double"))


CLAIMS_DENIAL_RATE_SQL = f"""
WITH {LATEST_CLAIMS_SQL}
SELECT state_code, year(service_date)::INT AS year, count(*)::BIGINT AS claims,
  count(*) FILTER (WHERE lower(status) = 'denied')::BIGINT AS denied,
  (count(*) FILTER (WHERE lower(status) = 'denied'))::DOUBLE / count(*)::DOUBLE AS denial_rate
FROM latest_claims WHERE service_date IS NOT NULL GROUP BY ALL
"""


def mortality_rate_by_state(spark: SparkSession, root: str, per: int = 100_000) -> DataFrame:
    """Deaths per ``per`` residents for each state and year, repeated records counted once.

    Population comes from the state table (one row per state, so it is broadcast);
    states without a population or without known deaths get a null rate.
    """
    per_state = deaths_by_state_year(spark, root).select("state_code", "year", "deaths")
    pops = read_table(spark, root, "state_facts").select("state_code", "population")
    joined = per_state.join(F.broadcast(pops), "state_code", "left")
    rate = F.when(F.col("population") > 0,
                  F.col("deaths").cast("double") * F.lit(float(per)) / F.col("population").cast("double"))
    return joined.select("state_code", "year", "deaths", "population", rate.alias("deaths_per_100k"))


MORTALITY_RATE_BY_STATE_SQL = """
WITH d AS (SELECT DISTINCT * FROM mortality_records),
s AS (SELECT state_code, year, sum(deaths)::BIGINT AS deaths FROM d WHERE year IS NOT NULL GROUP BY ALL)
SELECT s.state_code, s.year, s.deaths, f.population,
  CASE WHEN f.population > 0 THEN s.deaths::DOUBLE * 100000.0 / f.population::DOUBLE END AS deaths_per_100k
FROM s LEFT JOIN state_facts f ON f.state_code = s.state_code
"""


def issuer_entry_exit(spark: SparkSession, root: str) -> DataFrame:
    """States and markets whose issuer total rose or fell from one filing year to the next.

    ``change`` is this year's total minus last year's; rows with no earlier year, a null
    total or no change are left out. ``direction`` is ``entry`` for a rise, ``exit`` for
    a fall.
    """
    totals = issuers_by_state_year(spark, root)
    change = change_from_previous(totals, ["state_code", "market"], "year", "issuers")
    moved = totals.select("state_code", "market", "year", "issuers", change).where(
        F.col("change").isNotNull() & (F.col("change") != 0))
    return moved.withColumn("direction", F.when(F.col("change") > 0, "entry").otherwise("exit"))


ISSUER_ENTRY_EXIT_SQL = f"""
WITH t AS ({ISSUERS_BY_STATE_YEAR_SQL}),
c AS (SELECT a.state_code, a.market, a.year, a.issuers, a.issuers - b.issuers AS change
      FROM t a JOIN t b ON b.state_code = a.state_code AND b.market = a.market AND b.year = a.year - 1)
SELECT state_code, market, year, issuers, change,
  CASE WHEN change > 0 THEN 'entry' ELSE 'exit' END AS direction
FROM c WHERE change IS NOT NULL AND change <> 0
"""


def claims_per_insured_person(spark: SparkSession, root: str) -> DataFrame:
    """Claims and spending per insured respondent by state, survey year and coverage type.

    A respondent is a person in a survey year (smallest known state, primary coverage by
    priority); insured means a known primary coverage other than Uninsured. Claims, each
    at its latest submission, belong to the respondent of the same person and the
    calendar year of their service date. Claims are reduced to one row per person and
    year before the join, so a person with very many claims is one row.
    """
    claims = latest_claims(spark, root, ["person_id", "service_date", "amount"])
    per_person_year = (claims.where(F.col("service_date").isNotNull())
                       .groupBy("person_id", F.year("service_date").alias("survey_year"))
                       .agg(F.count(F.lit(1)).alias("claims"), F.sum("amount").alias("amount")))
    answers = read_table(spark, root, "coverage_responses").select(
        "person_id", "survey_year", "state_code", "coverage")
    respondents = answers.groupBy("person_id", "survey_year").agg(
        F.min("state_code").alias("state_code"), F.bit_or(coverage_mask("coverage")).alias("_mask"))
    insured = (respondents.withColumn("coverage", primary_from_mask("_mask"))
               .where(F.col("state_code").isNotNull() & F.col("coverage").isNotNull()
                      & (F.col("coverage") != "Uninsured")))
    joined = insured.join(per_person_year, ["person_id", "survey_year"], "left")
    out = joined.groupBy("state_code", "survey_year", "coverage").agg(
        F.count(F.lit(1)).alias("respondents"), F.count("claims").alias("claimants"),
        F.coalesce(F.sum("claims"), F.lit(0)).alias("claims"),
        F.sum("amount").cast("decimal(22,2)").alias("amount"))
    people = F.col("respondents").cast("double")
    return (out.withColumn("claims_per_respondent", F.col("claims").cast("double") / people)
            .withColumn("amount_per_respondent", F.col("amount").cast("double") / people))


CLAIMS_PER_INSURED_PERSON_SQL = f"""
WITH {LATEST_CLAIMS_SQL},
c AS (SELECT person_id, year(service_date) AS survey_year, count(*) AS claims, sum(amount) AS amount
      FROM latest_claims WHERE service_date IS NOT NULL GROUP BY ALL),
r AS (SELECT person_id, survey_year, min(state_code) AS state_code,
        min(CASE replace(lower(regexp_replace(coverage, '^\\s+|\\s+$', '', 'g')), ' ', '-')
          WHEN 'medicaid' THEN 1 WHEN 'medicare' THEN 2 WHEN 'employer' THEN 3 WHEN 'other-public' THEN 4
          WHEN 'non-group' THEN 5 WHEN 'uninsured' THEN 6 END) AS rk
      FROM coverage_responses GROUP BY ALL),
i AS (SELECT person_id, survey_year, state_code, CASE rk WHEN 1 THEN 'Medicaid' WHEN 2 THEN 'Medicare'
        WHEN 3 THEN 'Employer' WHEN 4 THEN 'Other Public' WHEN 5 THEN 'Non-Group' END AS coverage
      FROM r WHERE state_code IS NOT NULL AND rk BETWEEN 1 AND 5)
SELECT i.state_code, i.survey_year, i.coverage, count(*)::BIGINT AS respondents,
  count(c.claims)::BIGINT AS claimants, coalesce(sum(c.claims), 0)::BIGINT AS claims,
  CAST(sum(c.amount) AS DECIMAL(22,2)) AS amount,
  coalesce(sum(c.claims), 0)::DOUBLE / count(*)::DOUBLE AS claims_per_respondent,
  sum(c.amount)::DOUBLE / count(*)::DOUBLE AS amount_per_respondent
FROM i LEFT JOIN c ON c.person_id = i.person_id AND c.survey_year = i.survey_year
GROUP BY ALL
"""
