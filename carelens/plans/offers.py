"""Which plans are open to people without insurance, and what the cheapest takes of their income."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carelens.functions.text import strip_ws
from carelens.plans.premiums import CURRENT_QUOTES_SQL, current_quotes
from carelens.sources.tables import read_table


def uninsured_persons(responses: DataFrame, year: int = 2016) -> DataFrame:
    """People whose answers of ``year`` on coverage all say uninsured, with their state and age."""
    insured = F.lower(strip_ws("coverage")) != "uninsured"
    return (responses.where(F.col("survey_year") == year).groupBy("person_id")
            .agg(F.min("state_code").alias("state_code"), F.min("age").alias("age"), F.bool_or(insured).alias("_insured"))
            .where("not _insured").drop("_insured"))


def with_ages(rates: DataFrame) -> DataFrame:
    """Quotes with the ages they are for, ``youngest`` to ``oldest``, from text such as 30, 0-14 or 65 and over."""
    parts = [F.regexp_extract(strip_ws("age"), "^([0-9]+)(?:-([0-9]+)|( and over))?$", i) for i in (1, 2, 3)]
    youngest, oldest = parts[0].try_cast("long"), parts[1].try_cast("long")
    oldest = F.when(parts[2] != "", F.lit((1 << 63) - 1)).when(parts[1] != "", oldest).otherwise(youngest)
    return rates.withColumn("youngest", youngest).withColumn("oldest", oldest).where("youngest <= oldest")


def cheapest_offers(people: DataFrame, rates: DataFrame) -> DataFrame:
    """Number of plans open to each person and the cheapest of them, ties by plan_id.

    Prices are reduced to one per state, plan and age range, and compared once for each state and
    age that occurs among the people, not once per person.
    """
    ranges = (with_ages(rates.where(F.col("individual_rate") > 0)).groupBy("state_code", "plan_id", "youngest", "oldest")
              .agg(F.min("individual_rate").alias("rate")))
    wanted = people.select("state_code", "age").where("state_code is not null and age is not null").distinct()
    plans = (ranges.join(wanted, "state_code").where(F.col("age").between(F.col("youngest"), F.col("oldest")))
             .groupBy("state_code", "age", "plan_id").agg(F.min("rate").alias("rate")))
    best = plans.groupBy("state_code", "age").agg(F.count(F.lit(1)).alias("plans"), F.min(F.struct("rate", "plan_id")).alias("best"))
    return (people.join(best, ["state_code", "age"], "left")
            .select("person_id", "state_code", "age", F.coalesce("plans", F.lit(0)).alias("plans"), F.col("best.plan_id").alias("plan_id"),
                    F.col("best.rate").alias("monthly_rate")))


def cheapest_offer_for_uninsured(spark: SparkSession, root: str) -> DataFrame:
    """Each uninsured person's cheapest plan and its share of the state's median income, to see whom premiums keep out."""
    people = uninsured_persons(read_table(spark, root, "coverage_responses"))
    rates = current_quotes(spark, root, ["state_code", "plan_id", "plan_year", "age", "individual_rate"]).where("plan_year = 2017")
    incomes = read_table(spark, root, "state_facts").select("state_code", "median_income")
    share = F.try_divide(12 * F.col("monthly_rate").cast("double"), F.col("median_income").cast("double"))
    return (cheapest_offers(people, rates).join(F.broadcast(incomes), "state_code", "left")  # one row per state
            .select("person_id", "state_code", "age", "plans", "plan_id", "monthly_rate", share.alias("income_share")))


CHEAPEST_OFFER_FOR_UNINSURED_SQL = f"""
WITH {CURRENT_QUOTES_SQL},
p AS (SELECT person_id, min(state_code) AS state_code, min(age) AS age FROM coverage_responses WHERE survey_year = 2016 GROUP BY person_id
      HAVING count(coverage) > 0 AND bool_and(lower(regexp_replace(coverage, '^\\s+|\\s+$', '', 'g')) = 'uninsured')),
a AS (SELECT state_code, plan_id, individual_rate AS rate, regexp_replace(age, '^\\s+|\\s+$', '', 'g') AS t
      FROM current_quotes WHERE plan_year = 2017 AND individual_rate > 0),
q AS (SELECT state_code, plan_id, rate, CASE WHEN regexp_full_match(t, '[0-9]+(-[0-9]+| and over)?') THEN regexp_extract(t, '^[0-9]+')::BIGINT END AS low,
        CASE WHEN contains(t, 'over') THEN 1000000 ELSE TRY_CAST(regexp_extract(t, '[0-9]+$') AS BIGINT) END AS high FROM a),
o AS (SELECT person_id, count(DISTINCT plan_id) AS plans, min((rate, plan_id)) AS best
      FROM p JOIN q ON p.state_code = q.state_code AND p.age BETWEEN q.low AND q.high GROUP BY person_id)
SELECT p.person_id, p.state_code, p.age, coalesce(plans, 0) AS plans, best[2] AS plan_id, best[1] AS monthly_rate,
  12 * best[1]::DOUBLE / nullif(median_income, 0) AS income_share
FROM p LEFT JOIN o ON o.person_id = p.person_id LEFT JOIN state_facts s ON s.state_code = p.state_code
"""
