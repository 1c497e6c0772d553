"""Loading published indicator files, whose headers and gaps differ, into one long table."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType, StringType, StructType

from carelens.functions.text import strip_ws
from carelens.sources.sinks import publish, stored
from carelens.sources.text import read_indicators

STATE_MEASURES = ["expenditure_per_capita", "avg_premium_2013", "median_income"]
MEASURES = [*STATE_MEASURES, "employer", "non_group", "medicaid", "medicare", "other_public", "uninsured",
            "age_0_18", "age_19_25", "age_26_34", "age_35_54", "age_55_64", "age_65_plus"]

# What publishers call the columns that tell places apart.
HEADERS = {"st_code": "state_code", "code": "state_code", "state": "state_code", "state_name": "location"}

INDICATOR_SCHEMA = StructType()
for _name in ["state_code", "location", "footnote"]:
    INDICATOR_SCHEMA.add(_name, StringType())
for _name in ["total", *MEASURES]:
    INDICATOR_SCHEMA.add(_name, DecimalType(20, 3))


def load_indicator_files(spark: SparkSession, files: Mapping[str, str], out: str) -> DataFrame:
    """Load indicator files, given as name and path, into one row per place and measure under ``out``.

    Columns bind by header, in any order. A measure that a file has gives a row for each of its
    places, with a null value where the cell is ``N/A``; one that it lacks gives none. Files named
    ``coverage_COHORT_YEAR`` are tagged with both. Rows with a footnote, or without the total that
    their file reports, are publishers' notes and go to the rejects beside the table.
    """
    rows = read_indicators(spark, files, INDICATOR_SCHEMA, tag_column="file", aliases=HEADERS, found_column="_found")
    note = F.col("footnote").isNotNull() | (F.array_contains("_found", "total") & F.col("total").isNull())
    publish(rows.where(note).select("file", "location", "footnote"), f"{out}/rejects", mode="overwrite")
    cohort, year = (F.nullif(F.regexp_extract("file", r"^coverage_(.+)_([0-9]{4})$", k), F.lit("")) for k in (1, 2))
    cells = F.array(*[F.struct(F.lit(m).alias("measure"), F.col(m).alias("value")) for m in MEASURES])
    long = rows.where(~note).select("file", year.cast("int").alias("year"), cohort.alias("cohort"), "state_code",
                                    strip_ws("location").alias("location"), "_found", F.inline(cells))
    return stored(long.where(F.array_contains("_found", F.col("measure"))).drop("_found"), f"{out}/indicators", mode="overwrite")
