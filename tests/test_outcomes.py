import os

import pytest
from pyspark.sql import functions as F

from carelens.plans import coverage, indicators, outcomes, premiums
from carelens.sources.tables import read_table
from tests.support import assert_same_rows, duck, rows_of_duck, rows_of_spark


@pytest.mark.parametrize("which", ["sf0.01", "odd"])
def test_state_outcomes_match_reference_sql(spark, sf001, odd, which):
    root = sf001 if which == "sf0.01" else odd
    got = outcomes.state_outcomes_report(spark, root)
    assert_same_rows(rows_of_spark(got), rows_of_duck(duck(root), outcomes.STATE_OUTCOMES_REPORT_SQL), got.columns)


def test_chosen_states_and_years(spark, sf001):
    everything = outcomes.state_outcomes_report(spark, sf001)
    states = [r[0] for r in everything.select("state_code").distinct().orderBy("state_code").limit(3).collect()]
    got = outcomes.state_outcomes_report(spark, sf001, states, 2015, 2015)
    want = everything.where(F.col("state_code").isin(states) & (F.col("year") == 2015))
    assert_same_rows(rows_of_spark(got), rows_of_spark(want))
    assert got.count() == 3 and got.where("insured_change is not null").count() > 0
    shares = read_table(spark, sf001, "coverage_shares")
    assert coverage.state_trend(shares, states, 2014).select("state_code", "year").distinct().count() == 9
    rates = premiums.current_quotes(spark, sf001, ["state_code", "plan_year", "metal_level", "tobacco_premium"])
    trend = premiums.premium_trend_by_policy(rates, ["Gold"], states, last_year=2016)
    assert {(r["metal"], r["plan_year"]) for r in trend.collect()} == {("Gold", 2016)} and trend.count() == 3


def test_indicator_files_with_differing_headers(spark, scratch_dir):
    # Made-up files: another header order, a byte-order mark, a missing measure, an empty cell and notes.
    def write(name, text):
        path = os.path.join(scratch_dir, name)
        with open(path, "w", encoding="utf-8") as f:
            f.write(text)
        return path

    files = {"median_income": write("a.csv", "﻿st_code,state_name,median_income\nZI,\"Zañ, \"\"Ro\"\"\",51000\nIA,Ist ,N/A\n"),
             "coverage_men_2014": write("b.csv", "total,uninsured,location,footnote\n1.00,0.10,Zañ,N/A\n0.99,N/A,Ist,N/A\nN/A,N/A,Notes,see text\n")}
    out = os.path.join(scratch_dir, "out")
    got = {(r["file"], r["year"], r["cohort"], r["state_code"], r["location"], r["measure"], r["value"] and float(r["value"]))
           for r in indicators.load_indicator_files(spark, files, out).collect()}
    assert got == {("median_income", None, None, "ZI", 'Zañ, "Ro"', "median_income", 51000.0),
                   ("median_income", None, None, "IA", "Ist", "median_income", None),
                   ("coverage_men_2014", 2014, "men", None, "Zañ", "uninsured", 0.1),
                   ("coverage_men_2014", 2014, "men", None, "Ist", "uninsured", None)}
    assert [r["footnote"] for r in spark.read.parquet(f"{out}/rejects").collect()] == ["see text"]
