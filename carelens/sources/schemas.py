"""Declared schemas of the input tables. Jobs read with these; nothing is inferred."""

from pyspark.sql.types import (
    ArrayType, DateType, DecimalType, DoubleType, IntegerType, LongType,
    StringType, StructField, StructType, TimestampType,
)


def _schema(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


MONEY = DecimalType(12, 2)
SHARE = DecimalType(5, 2)

RATE_QUOTES = _schema(
    ("quote_id", LongType()), ("plan_year", IntegerType()), ("state_code", StringType()),
    ("plan_id", StringType()), ("issuer_id", LongType()), ("rating_area", StringType()),
    ("counties", StringType()), ("market_place", StringType()), ("metal_level", StringType()),
    ("age", StringType()), ("tobacco_premium", MONEY), ("individual_rate", MONEY),
    ("source_file", StringType()), ("loaded_at", TimestampType()),
)

EVENT_USER = _schema(
    ("id", LongType()), ("age", IntegerType()), ("device_family", StringType()),
    ("browser_family", StringType()), ("country", StringType()),
)

APP_EVENTS = _schema(
    ("event_id", LongType()), ("collection", StringType()), ("ts", TimestampType()),
    ("received_at", TimestampType()), ("user", EVENT_USER), ("ad_advertiser", StringType()),
    ("coords", ArrayType(DoubleType(), True)), ("value", DoubleType()), ("props", StringType()),
)

COVERAGE_RESPONSES = _schema(
    ("response_id", LongType()), ("person_id", LongType()), ("survey_year", IntegerType()),
    ("state_code", StringType()), ("sex", StringType()), ("income_band", StringType()),
    ("age", IntegerType()), ("coverage", StringType()), ("weight", DecimalType(10, 2)),
    ("reported_at", TimestampType()),
)

CLAIMS = _schema(
    ("claim_id", LongType()), ("person_id", LongType()), ("state_code", StringType()),
    ("service_date", DateType()), ("coverage", StringType()), ("amount", MONEY),
    ("status", StringType()), ("submitted_at", TimestampType()),
)

MORTALITY_RECORDS = _schema(
    ("record_id", LongType()), ("year", IntegerType()), ("state_code", StringType()),
    ("county", StringType()), ("age_group", StringType()), ("cause", StringType()),
    ("deaths", LongType()), ("reported_at", TimestampType()),
)

ISSUER_FILINGS = _schema(
    ("filing_id", LongType()), ("state_code", StringType()), ("county", StringType()),
    ("market", StringType()), ("market_issuers_14", LongType()), ("market_issuers_15", LongType()),
    ("market_issuers_16", LongType()), ("filed_at", TimestampType()),
)

PLAN_REVIEWS = _schema(
    ("review_id", LongType()), ("full_name", StringType()), ("email", StringType()),
    ("metal_level", StringType()), ("premium_text", StringType()), ("comment", StringType()),
    ("submitted_at", TimestampType()),
)

COVERAGE_SHARES = _schema(
    ("location", StringType()), ("state_code", StringType()), ("year", IntegerType()),
    ("cohort", StringType()), ("employer", SHARE), ("non_group", SHARE), ("medicaid", SHARE),
    ("medicare", SHARE), ("other_public", SHARE), ("uninsured", SHARE), ("total", SHARE),
    ("uninsured_se", DecimalType(5, 3)), ("footnote", StringType()),
)

STATE_FACTS = _schema(
    ("state_code", StringType()), ("state_name", StringType()),
    ("expenditure_per_capita", DecimalType(12, 3)), ("avg_premium_2013", MONEY),
    ("median_income", IntegerType()), ("population", LongType()),
)

AGE_SHARES = _schema(
    ("location", StringType()), ("age_0_18", SHARE), ("age_19_25", SHARE), ("age_26_34", SHARE),
    ("age_35_54", SHARE), ("age_55_64", SHARE), ("age_65_plus", SHARE), ("total", SHARE),
)

TABLES: dict[str, StructType] = {
    "rate_quotes": RATE_QUOTES,
    "app_events": APP_EVENTS,
    "coverage_responses": COVERAGE_RESPONSES,
    "claims": CLAIMS,
    "mortality_records": MORTALITY_RECORDS,
    "issuer_filings": ISSUER_FILINGS,
    "plan_reviews": PLAN_REVIEWS,
    "coverage_shares": COVERAGE_SHARES,
    "state_facts": STATE_FACTS,
    "age_shares": AGE_SHARES,
}

__all__ = ["TABLES", "RATE_QUOTES", "APP_EVENTS", "EVENT_USER", "COVERAGE_RESPONSES", "CLAIMS",
           "MORTALITY_RECORDS", "ISSUER_FILINGS", "PLAN_REVIEWS", "COVERAGE_SHARES",
           "STATE_FACTS", "AGE_SHARES"]
