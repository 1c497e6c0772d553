"""Round trips through the text readers and sinks, with the quirks of real exports."""

import os

from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType, IntegerType, StringType, StructField, StructType

from carelens.operators.reshape import conform_columns, stack_cohorts, stack_years
from carelens.sources.sinks import publish, stored
from carelens.sources.sql import query_tables
from carelens.sources.text import clean_export, infer_columns, read_csv, read_indicators

SCHEMA = StructType([StructField("code", StringType()), StructField("location", StringType()),
                     StructField("uninsured", DecimalType(5, 2)), StructField("total", DecimalType(5, 2))])


def write(path, text, encoding="utf-8"):
    with open(path, "w", encoding=encoding, newline="") as f:
        f.write(text)
    return path


def test_clean_export_drops_notes_bom_and_reads_na(spark, scratch_dir):
    # Made-up export: a BOM, CRLF data rows, an N/A cell, a zero and trailing notes.
    text = ("﻿code,location,uninsured,total\r\n"
            "ZI,Zanrosshire,0.08,1.00\r\n"
            "IA,Istmaron,N/A,1.00\r\n"
            "BA,Britorland,0.00,0.99\r\n"
            "\n"
            "\"Notes: estimates may not sum to totals, \"\"processed\"\" extract.\",,,\n"
            "Source: invented survey,,,\n")
    path = write(os.path.join(scratch_dir, "export.csv"), text)
    rows, rejects = clean_export(spark, path, SCHEMA, ["code", "total"])
    got = sorted(tuple(r) for r in rows.select("code", "location", F.col("uninsured").cast("double"),
                                               F.col("total").cast("double")).collect())
    assert got == [("BA", "Britorland", 0.0, 0.99), ("IA", "Istmaron", None, 1.0), ("ZI", "Zanrosshire", 0.08, 1.0)]
    assert rows.columns == ["code", "location", "uninsured", "total"]
    assert rejects.count() == 2
    assert all(r["reason"] == "missing: total" for r in rejects.collect())


def test_read_csv_tabs_and_padded_headers(spark, scratch_dir):
    # Made-up tab-separated file with padded headers and values.
    text = " code \t location\tuninsured \ttotal\nZI\t Zanrosshire \t0.08\t1.00\n"
    path = write(os.path.join(scratch_dir, "tabs.csv"), text)
    df = read_csv(spark, path, SCHEMA, sep="\t")
    row = df.collect()[0]
    assert (row["code"], row["location"], float(row["uninsured"])) == ("ZI", "Zanrosshire", 0.08)


def test_read_indicators_tags_each_file(spark, scratch_dir):
    a = write(os.path.join(scratch_dir, "2014.csv"), "code,location,uninsured,total\nZI,Z,0.10,1.00\n")
    b = write(os.path.join(scratch_dir, "2015.csv"), "location,code,total,uninsured\nZ,ZI,1.00,N/A\n")
    df = read_indicators(spark, {"2014": a, "2015": b}, SCHEMA, tag_column="year")
    got = sorted((r["year"], r["code"], None if r["uninsured"] is None else float(r["uninsured"]))
                 for r in df.collect())
    assert got == [("2014", "ZI", 0.1), ("2015", "ZI", None)]


def test_infer_columns_reports_positions_and_types(spark, scratch_dir):
    path = write(os.path.join(scratch_dir, "infer.csv"),
                 "Code,Insured,Total,Note\nZI,92,0.93,x\nIA,88,1.01,\n")
    got = [tuple(r) for r in infer_columns(spark, path).orderBy("position").collect()]
    assert got == [(1, "Code", "string"), (2, "Insured", "int"), (3, "Total", "double"), (4, "Note", "string")]


def test_conform_and_stack_years(spark):
    target = StructType([StructField("premium", DecimalType(12, 2)), StructField("market_place", StringType()),
                         StructField("age", IntegerType())])
    y16 = spark.createDataFrame([("300.50", "On", "40")], [" Tobacco Premium ", "Marketplace", "Age"])
    y17 = spark.createDataFrame([("Off", "410.00")], ["Market Place", "Tobacco Premium"])
    aliases = {"Tobacco Premium": "premium", "Marketplace": "market_place", "Market Place": "market_place",
               "Age": "age"}
    stacked = stack_years({2016: conform_columns(y16, aliases, target), 2017: conform_columns(y17, aliases, target)})
    got = sorted((r["plan_year"], float(r["premium"]), r["market_place"], r["age"]) for r in stacked.collect())
    assert got == [(2016, 300.5, "On", 40), (2017, 410.0, "Off", None)]


def test_stack_cohorts_keeps_suppressed_and_skips_absent(spark):
    everyone = spark.createDataFrame([("ZI", 0.5, 0.1, None)], "state string, employer double, medicare double, uninsured double")
    men = spark.createDataFrame([("ZI", 0.6, 0.2)], "state string, employer double, uninsured double")
    cols = [("Employer", "employer"), ("Medicare", "medicare"), ("Uninsured", "uninsured")]
    long = stack_cohorts({"all": everyone, "men": men}, ["state"], cols)
    got = sorted((r["cohort"], r["coverage"], r["share"]) for r in long.collect())
    assert got == [("all", "Employer", 0.5), ("all", "Medicare", 0.1), ("all", "Uninsured", None),
                   ("men", "Employer", 0.6), ("men", "Uninsured", 0.2)]


def test_stored_replaces_on_rerun(spark, scratch_dir):
    path = os.path.join(scratch_dir, "table")
    stored(spark.range(5).withColumn("p", F.col("id") % 2), path, partition_by=["p"], mode="overwrite")
    again = stored(spark.range(3).withColumn("p", F.col("id") % 2), path, partition_by=["p"], mode="overwrite")
    assert sorted(r["id"] for r in again.collect()) == [0, 1, 2]


def test_publish_formats(spark, scratch_dir):
    df = spark.range(3).withColumn("label", F.concat(F.lit("n"), F.col("id").cast("string")))
    for fmt in ("parquet", "csv", "json"):
        path = os.path.join(scratch_dir, fmt)
        publish(df, path, fmt, mode="overwrite")
        reader = spark.read.option("header", True) if fmt == "csv" else spark.read
        assert reader.format(fmt).load(path).count() == 3


def test_query_tables_reregistering_replaces(spark):
    first = query_tables(spark, {"t": spark.range(3)}, "SELECT count(*) AS n FROM t").collect()[0]["n"]
    second = query_tables(spark, {"t": spark.range(7)}, "SELECT count(*) AS n FROM t WHERE id >= :lo",
                          {"lo": 2}).collect()[0]["n"]
    assert (first, second) == (3, 5)


def test_publish_never_replaces_by_default(spark, scratch_dir):
    import pytest
    from pyspark.errors import AnalysisException

    path = os.path.join(scratch_dir, "kept")
    publish(spark.range(2), path)
    with pytest.raises(AnalysisException):
        publish(spark.range(3), path)
    assert spark.read.parquet(path).count() == 2


def test_readers_bind_by_header_and_keep_doubled_quotes(spark, scratch_dir):
    # Made-up export with reordered headers and a quoted field that holds quotes and a comma.
    text = "Location,CODE,total,uninsured\n\"Zan \"\"A\"\", B\",ZI,1.00,0.08\n"
    path = write(os.path.join(scratch_dir, "reordered.csv"), text)
    rows, rejects = clean_export(spark, path, SCHEMA, ["code", "total"])
    for row in (rows.collect()[0], read_csv(spark, path, SCHEMA.__class__(SCHEMA.fields),
                                            aliases={"Location": "location", "CODE": "code"}).collect()[0]):
        assert (row["code"], row["location"], float(row["uninsured"])) == ("ZI", 'Zan "A", B', 0.08)
    assert rejects.count() == 0
