"""What earlier figures lead to expect: claims still to come, and deaths along an earlier trend."""

from __future__ import annotations

from datetime import date, datetime, timezone

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from carelens.functions.text import strip_ws
from carelens.operators.versions import distinct_rows
from carelens.sources.tables import read_table

MONEY_SUM = "decimal(22,2)"


def _months(moment: Column) -> Column:
    """Calendar months since year 0, to subtract."""
    return 12 * F.year(moment) + F.month(moment)


def runoff_forecast(claims: DataFrame, first: date = date(2013, 1, 1), last: date = date(2015, 12, 1)) -> DataFrame:
    """Forecast the final cost of each service month from what was known at the end of ``last``.

    Claims arrive late. How much a month's cost still grows from one lag to the next is learned
    from all months old enough to show it, and carried over to the younger ones (chain ladder).
    A claim counts at its latest submission unless that is denied, with the lag of its first.
    ``final_cost`` is what the month came to with all submissions.

    Claims are reduced to one row each, then to sums per month and lag; all later steps work on
    that small triangle.
    """
    end = datetime(last.year + last.month // 12, last.month % 12 + 1, 1, tzinfo=timezone.utc)
    now, details = F.when(F.col("submitted_at") < F.lit(end), F.col("submitted_at")), F.struct("service_date", "amount", "status")
    per_claim = claims.groupBy("claim_id").agg(F.max_by(details, now).alias("known"), F.min(now).alias("_first"),
                                               F.max_by(details, "submitted_at").alias("final"))
    lag = F.greatest(F.lit(0), _months(F.to_utc_timestamp("_first", F.current_timezone())) - _months(F.col("known.service_date")))
    both = F.array(F.struct(F.col("known").alias("claim"), lag.alias("lag")),
                   F.struct(F.col("final").alias("claim"), F.lit(None).cast("int").alias("lag")))
    cells = (per_claim.select(F.explode(both).alias("c")).select("c.claim.*", "c.lag").where(F.lower("status") != "denied")
             .groupBy(F.trunc("service_date", "month").alias("month"), "lag").agg(F.sum("amount").cast(MONEY_SUM).alias("cost")))

    months = (claims.sparkSession.range(1).select(F.explode(F.sequence(F.lit(first), F.lit(last), F.expr("INTERVAL 1 MONTH"))).alias("month"))
              .withColumn("age", _months(F.lit(last)) - _months(F.col("month"))))
    oldest = _months(F.lit(last)) - _months(F.lit(first))
    by_lag = Window.partitionBy("month").orderBy("lag")
    known = cells.where("lag is not null")
    triangle = (months.withColumn("lag", F.explode(F.sequence(F.lit(0), oldest))).where("lag <= age").join(known, ["month", "lag"], "left")
                .withColumn("cost", F.coalesce(F.sum("cost").over(by_lag), F.lit(0)).cast(MONEY_SUM))
                .withColumn("next", F.lead("cost").over(by_lag)))
    growth = F.coalesce(F.try_divide(F.sum("next").cast("double"), F.sum("cost").cast("double")), F.lit(1.0))
    factors = triangle.where("next is not null").groupBy("lag").agg(growth.alias("factor"))  # one row per lag
    ahead = factors.select(F.col("lag").alias("age"), F.product("factor").over(Window.orderBy(F.desc("lag"))).alias("growth"))

    reached = triangle.where("lag = age").select("month", "age", F.col("cost").alias("known_cost"))
    final = cells.where("lag is null").select("month", F.col("cost").alias("final_cost"))
    return (reached.join(ahead, "age", "left").join(final, "month", "left")
            .select("month", "known_cost", (F.col("known_cost").cast("double") * F.coalesce("growth", F.lit(1.0))).alias("expected_cost"),
                    F.coalesce("final_cost", F.lit(0)).cast(MONEY_SUM).alias("final_cost")))


def claims_runoff_forecast(spark: SparkSession, root: str) -> DataFrame:
    """What each service month of 2013 to 2015 will finally cost, beside what then arrived."""
    return runoff_forecast(read_table(spark, root, "claims"))


CLAIMS_RUNOFF_FORECAST_SQL = """
WITH k AS (SELECT claim_id, arg_max({'d': service_date, 'a': amount, 's': status}, submitted_at) AS c, min(submitted_at) AS f
           FROM claims WHERE submitted_at < TIMESTAMPTZ '2016-01-01 00:00:00+00' GROUP BY ALL),
l AS (SELECT date_trunc('month', c.d)::DATE AS month, c.a AS amount, greatest(0, date_diff('month', c.d, timezone('UTC', f)::DATE)) AS lag
      FROM k WHERE lower(c.s) <> 'denied'),
m AS (SELECT range::DATE AS month, date_diff('month', range::DATE, DATE '2015-12-01') AS age
      FROM range(DATE '2013-01-01', DATE '2016-01-01', INTERVAL 1 MONTH)),
t AS (SELECT month, age, g.range AS lag, (SELECT coalesce(sum(amount), 0) FROM l WHERE l.month = m.month AND l.lag <= g.range) AS cost
      FROM m, range(0, 36) g),
f AS (SELECT a.lag, CASE WHEN sum(a.cost) = 0 THEN 1 ELSE sum(b.cost)::DOUBLE / sum(a.cost)::DOUBLE END AS factor
      FROM t a JOIN t b ON a.month = b.month AND b.lag = a.lag + 1 WHERE a.age > a.lag GROUP BY a.lag),
e AS (SELECT arg_max({'d': service_date, 'a': amount, 's': status}, submitted_at) AS c FROM claims GROUP BY claim_id)
SELECT month, cost AS known_cost, cost::DOUBLE * coalesce((SELECT product(factor) FROM f WHERE f.lag >= t.age), 1) AS expected_cost,
  (SELECT coalesce(sum(c.a), 0) FROM e WHERE lower(c.s) <> 'denied' AND date_trunc('month', c.d) = t.month) AS final_cost
FROM t WHERE lag = age
"""


def deaths_against_trend(records: DataFrame, first: int = 2006, change: int = 2010, last: int = 2016) -> DataFrame:
    """Deaths per state, cause and year from ``change`` on, against the straight line through the years before.

    Repeated records count once and causes are compared stripped and in lower case. Years with
    only suppressed deaths have none to fit or compare; how many records are suppressed is
    returned, since they make a year look better than it was.
    """
    unique = distinct_rows(records.where(F.col("year").between(first, last)), ["record_id", "state_code", "cause", "year", "deaths"])
    yearly = (unique.groupBy("state_code", F.lower(strip_ws("cause")).alias("cause"), "year")
              .agg(F.sum("deaths").alias("deaths"), F.count_if(F.col("deaths").isNull()).alias("suppressed")))
    early, since = F.col("year") < change, (F.col("year") - first).cast("double")
    fitted = F.when(early, F.col("deaths").cast("double"))
    per_cause = yearly.groupBy("state_code", "cause").agg(
        F.regr_slope(fitted, since).alias("slope"), F.regr_intercept(fitted, since).alias("start"),
        F.sum(F.when(early, F.col("suppressed")).otherwise(0)).alias("early_suppressed"),
        F.map_from_entries(F.collect_list(F.struct("year", F.struct("deaths", "suppressed")))).alias("years"))  # one entry a year
    found = F.try_element_at("years", F.col("year"))
    return (per_cause.withColumn("year", F.explode(F.sequence(F.lit(change), F.lit(last))))
            .select("state_code", "cause", "year", found["deaths"].alias("deaths"), F.coalesce(found["suppressed"], F.lit(0)).alias("suppressed"),
                    "early_suppressed", (F.col("start") + F.col("slope") * since).alias("expected"))
            .withColumn("excess", F.col("deaths") - F.col("expected")))


def deaths_against_earlier_trend(spark: SparkSession, root: str) -> DataFrame:
    """Deaths from 2010 on against the trend of 2006 to 2009, to judge what changed with the reform."""
    return deaths_against_trend(read_table(spark, root, "mortality_records"))


DEATHS_AGAINST_EARLIER_TREND_SQL = """
WITH y AS (SELECT state_code, lower(regexp_replace(cause, '^\\s+|\\s+$', '', 'g')) AS cause, year, sum(deaths)::BIGINT AS deaths,
             count(*) FILTER (WHERE deaths IS NULL) AS suppressed
           FROM (SELECT DISTINCT * FROM mortality_records) WHERE year BETWEEN 2006 AND 2016 GROUP BY ALL),
e AS (SELECT state_code, cause, coalesce(sum(suppressed) FILTER (WHERE year < 2010), 0)::BIGINT AS early_suppressed,
        count(deaths) FILTER (WHERE year < 2010) AS n, avg(year) FILTER (WHERE year < 2010 AND deaths IS NOT NULL) AS mx,
        avg(deaths) FILTER (WHERE year < 2010) AS my, regr_slope(deaths, year) FILTER (WHERE year < 2010) AS slope
      FROM y GROUP BY ALL),
g AS (SELECT e.*, range::INT AS year, CASE WHEN n > 1 THEN my + slope * (range - mx) END AS expected FROM e, range(2010, 2017))
SELECT g.state_code, g.cause, g.year, deaths, coalesce(suppressed, 0) AS suppressed, early_suppressed, expected, deaths - expected AS excess
FROM g LEFT JOIN y ON y.state_code = g.state_code AND y.cause = g.cause AND y.year = g.year
"""
