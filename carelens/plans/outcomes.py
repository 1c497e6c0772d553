"""Coverage, issuers, claims, deaths and premiums of states side by side."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carelens.functions.util import mean_of
from carelens.operators.filters import filter_range, in_states
from carelens.operators.versions import distinct_rows
from carelens.plans.coverage import state_trend
from carelens.plans.premiums import CURRENT_QUOTES_SQL, current_quotes
from carelens.plans.trends import LATEST_CLAIMS_SQL, issuers_by_year, latest_claims, year_domain
from carelens.sources.tables import read_table


def state_outcomes_report(spark: SparkSession, root: str, states: Sequence[str] | None = None, first_year: int = 2013,
                          last_year: int = 2016) -> DataFrame:
    """For officials: what happened in chosen states and years, one row for each, all present.

    Every measure is summed per state and year in its own table before it is joined, so the joins
    are between a few rows per state. A measure without values is null, but claims are 0.
    """
    def chosen(df: DataFrame, year: str = "year") -> DataFrame:
        return filter_range(in_states(df, states), year, first_year, last_year)

    places = in_states(read_table(spark, root, "state_facts"), states).select("state_code")
    insured = state_trend(read_table(spark, root, "coverage_shares"), states, first_year, last_year)
    issuers = chosen(issuers_by_year(in_states(read_table(spark, root, "issuer_filings"), states), by=["state_code"]))
    claims = chosen(latest_claims(spark, root, ["state_code", "service_date", "amount"]).withColumn("year", F.year("service_date")))
    claims = claims.groupBy("state_code", "year").agg(F.count(F.lit(1)).alias("claims"),
                                                      F.sum("amount").cast("decimal(22,2)").alias("claims_amount"))
    records = distinct_rows(read_table(spark, root, "mortality_records"), ["record_id", "state_code", "year", "deaths"])
    deaths = chosen(records).groupBy("state_code", "year").agg(F.sum("deaths").alias("deaths"))
    quotes = chosen(current_quotes(spark, root, ["state_code", "plan_year", "tobacco_premium"]), "plan_year")
    premiums = (quotes.groupBy("state_code", F.col("plan_year").alias("year"))
                .agg(mean_of("tobacco_premium").alias("avg_premium")))
    out = places.crossJoin(F.broadcast(year_domain(spark, first_year, last_year)))
    for measured in (insured.withColumnRenamed("change", "insured_change"), issuers, claims, deaths, premiums):
        out = out.join(measured, ["state_code", "year"], "left")
    return out.fillna({"claims": 0})


STATE_OUTCOMES_REPORT_SQL = f"""
WITH {CURRENT_QUOTES_SQL}, {LATEST_CLAIMS_SQL},
i AS (SELECT state_code, year, CAST(100 * (1 - uninsured) AS DECIMAL(6,2)) AS pct FROM coverage_shares
      WHERE cohort = 'all' AND footnote IS NULL AND state_code IS NOT NULL),
n AS (SELECT state_code, unnest([{{y: 2014, n: sum(market_issuers_14)}}, {{y: 2015, n: sum(market_issuers_15)}},
        {{y: 2016, n: sum(market_issuers_16)}}]) AS x FROM issuer_filings GROUP BY state_code),
c AS (SELECT state_code, year(service_date) AS year, count(*) AS claims, sum(amount) AS amount FROM latest_claims GROUP BY ALL),
d AS (SELECT state_code, year, sum(deaths) AS deaths FROM (SELECT DISTINCT * FROM mortality_records) GROUP BY ALL),
q AS (SELECT state_code, plan_year, avg(tobacco_premium) AS premium FROM current_quotes GROUP BY ALL)
SELECT s.state_code, y.year, i.pct AS insured_pct, i.pct - b.pct AS insured_change, n.x.n::BIGINT AS issuers,
  coalesce(c.claims, 0) AS claims, c.amount AS claims_amount, d.deaths::BIGINT AS deaths, q.premium AS avg_premium
FROM state_facts s CROSS JOIN (SELECT range::INT AS year FROM range(2013, 2017)) y
LEFT JOIN i ON i.state_code = s.state_code AND i.year = y.year LEFT JOIN i b ON b.state_code = s.state_code AND b.year = y.year - 1
LEFT JOIN n ON n.state_code = s.state_code AND n.x.y = y.year LEFT JOIN c ON c.state_code = s.state_code AND c.year = y.year
LEFT JOIN d ON d.state_code = s.state_code AND d.year = y.year LEFT JOIN q ON q.state_code = s.state_code AND q.plan_year = y.year
"""
