import datetime

import pytest
from pyspark.sql import functions as F

from carelens.plans import forecasts, history, offers
from carelens.sources.tables import read_table
from tests.support import assert_same_rows, duck, rows_of_duck, rows_of_spark

CASES = [
    (forecasts.claims_runoff_forecast, forecasts.CLAIMS_RUNOFF_FORECAST_SQL),
    (forecasts.deaths_against_earlier_trend, forecasts.DEATHS_AGAINST_EARLIER_TREND_SQL),
    (offers.cheapest_offer_for_uninsured, offers.CHEAPEST_OFFER_FOR_UNINSURED_SQL),
    (history.rate_quote_history, history.RATE_QUOTE_HISTORY_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf0.01", "odd"])
def test_matches_reference_sql(spark, sf001, odd, job, sql, which):
    root = sf001 if which == "sf0.01" else odd
    got = job(spark, root)
    want = rows_of_duck(duck(root), sql)
    assert want
    assert_same_rows(rows_of_spark(got), want, got.columns)


def test_history_is_the_same_in_any_order_of_loads(spark, odd, scratch_dir):
    quotes = read_table(spark, odd, "rate_quotes")
    late = F.xxhash64("loaded_at") > 0
    for load in (quotes.where(late), quotes.where(~late), quotes.where(late)):
        got = history.merge_loads(spark, f"{scratch_dir}/history", load)
    assert_same_rows(rows_of_spark(got), rows_of_spark(history.with_validity(quotes)), got.columns)


def test_quotes_as_they_stood_at_a_moment(spark):
    """Quotes made up for the test."""
    day = [datetime.datetime(2016, 1, d) for d in range(1, 6)]
    rows = [(1, day[0], "Gold"), (1, day[2], "Gold"), (1, day[3], None), (2, day[1], "Silver"), (2, day[1], "Silver")]
    quotes = spark.createDataFrame(rows, "quote_id long, loaded_at timestamp, metal_level string")
    missing = [F.lit(None).cast("string").alias(c) for c in history.QUOTE_COLUMNS if c not in quotes.columns]
    kept = history.with_validity(quotes.select("*", *missing))
    changes = {(r.quote_id, r.version): r.changed for r in kept.collect()}
    assert changes == {(1, 1): [], (1, 2): [], (1, 3): ["metal_level"], (2, 1): []}
    levels = [sorted((r.quote_id, r.metal_level) for r in history.quotes_at(kept, d).collect()) for d in day[:4]]
    assert levels == [[(1, "Gold")], [(1, "Gold"), (2, "Silver")], [(1, "Gold"), (2, "Silver")], [(1, None), (2, "Silver")]]


def test_forecast_carries_the_growth_of_older_months(spark):
    """Claims made up for the test: January's cost doubled a month later, so February's is expected to."""
    def at(text):
        return datetime.datetime.fromisoformat(text)

    rows = [(1, at("2015-01-05").date(), 10, "paid", at("2015-01-20")), (2, at("2015-01-05").date(), 10, "Paid", at("2015-02-20")),
            (3, at("2015-02-05").date(), 7, "paid", at("2015-02-20")), (4, at("2015-02-05").date(), 5, "paid", at("2015-03-01")),
            (5, at("2015-02-05").date(), 90, "paid", at("2015-02-20")), (5, at("2015-02-05").date(), 90, "DENIED", at("2015-02-21"))]
    claims = spark.createDataFrame(rows, "claim_id long, service_date date, amount int, status string, submitted_at timestamp")
    got = forecasts.runoff_forecast(claims, datetime.date(2015, 1, 1), datetime.date(2015, 2, 1)).orderBy("month").collect()
    assert [tuple(map(float, r[1:])) for r in got] == [(20, 20, 20), (7, 14, 12)]


def test_ages_named_by_quotes(spark):
    texts = [" 30 ", "0-14", "65 and over", "14-0", "30.5", "", None, "old"]
    got = offers.with_ages(spark.createDataFrame([(t,) for t in texts], "age string")).collect()
    assert [(r.youngest, r.oldest) for r in got] == [(30, 30), (0, 14), (65, (1 << 63) - 1)]


def test_empty_tables(spark, odd):
    def none(name):
        return read_table(spark, odd, name).limit(0)

    assert forecasts.deaths_against_trend(none("mortality_records")).count() == 0
    assert {tuple(map(float, r[1:])) for r in forecasts.runoff_forecast(none("claims")).collect()} == {(0, 0, 0)}
    assert history.with_validity(none("rate_quotes")).count() == 0
    assert offers.cheapest_offers(offers.uninsured_persons(none("coverage_responses")), none("rate_quotes")).count() == 0
