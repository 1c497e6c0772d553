"""Readers for raw text exports (CSV and tab-separated files from publishers)."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from carelens.functions.text import strip_ws
from carelens.operators.reshape import clean_header, conform_columns, domain_frame


def read_csv(spark: SparkSession, paths: str | Sequence[str], schema: StructType,
             sep: str = ",", null_value: str | None = None,
             aliases: Mapping[str, str] | None = None) -> DataFrame:
    """Read delimited text with a header line into a declared schema.

    Columns bind by header name (stripped of white space and a byte-order mark, or
    renamed through ``aliases``), never by position, and values convert with
    ``try_cast``; a schema column the file lacks is null. All ``paths`` must share one
    layout; read differing layouts separately (see ``read_indicators``).
    """
    reader = (spark.read.option("header", True)
              .option("inferSchema", False)
              .option("sep", sep)
              .option("escape", '"')
              .option("ignoreLeadingWhiteSpace", True)
              .option("ignoreTrailingWhiteSpace", True)
              .option("mode", "PERMISSIVE"))
    if null_value is not None:
        reader = reader.option("nullValue", null_value)
    raw = reader.csv(list(paths) if not isinstance(paths, str) else paths)
    return conform_columns(raw, aliases or {}, schema)


def infer_columns(spark: SparkSession, path: str, sep: str = ",",
                  sampling_ratio: float = 1.0) -> DataFrame:
    """Report ``(position, name, type)`` of every column of a text export.

    Types come from Spark's CSV inference over the file (or a sample of it), so the
    scan is distributed; only the resulting schema, one entry per column, reaches
    the driver.
    """
    inferred = (spark.read.option("header", True).option("inferSchema", True)
                .option("sep", sep).option("escape", '"').option("samplingRatio", sampling_ratio)
                .option("ignoreLeadingWhiteSpace", True).option("ignoreTrailingWhiteSpace", True)
                .csv(path)).schema
    rows = [(i + 1, f.name.strip().lstrip("﻿"), f.dataType.simpleString())
            for i, f in enumerate(inferred.fields)]
    return domain_frame(spark, rows, "position int, name string, type string")


def read_indicators(spark: SparkSession, sources: Mapping[str, str], schema: StructType,
                    tag_column: str = "tag", sep: str = ",", null_value: str = "N/A",
                    aliases: Mapping[str, str] | None = None, found_column: str | None = None) -> DataFrame:
    """Read several indicator files, each tagged with its file, year or cohort.

    ``sources`` maps a tag to a path. Each file is read on its own and the results are
    stacked by name, so files never bind columns by position and may lack some; ``aliases``
    maps other headers to columns of ``schema``. With ``found_column``, each row also lists the
    schema columns that its file has, which tells a gap in the data from a missing column.
    """
    frames = []
    for tag, path in sources.items():
        frame = read_csv(spark, path, schema, sep=sep, null_value=null_value, aliases=aliases).withColumn(tag_column, F.lit(tag))
        if found_column is not None:
            header = (spark.read.option("header", True).option("sep", sep).option("escape", '"').csv(path)).columns
            names = {clean_header(c) for c in header}
            names |= {(aliases or {}).get(n, n) for n in names}
            frame = frame.withColumn(found_column, F.array(*[F.lit(c) for c in schema.names if c in names]))
        frames.append(frame)
    out = frames[0]
    for frame in frames[1:]:
        out = out.unionByName(frame)
    return out


def clean_export(spark: SparkSession, path: str, schema: StructType, required: Iterable[str],
                 sep: str = ",", null_value: str = "N/A") -> tuple[DataFrame, DataFrame]:
    """Turn a publisher's export into ``(rows, rejects)``.

    Columns bind by header name, whatever its case, padding or byte-order mark; one that the
    file lacks is null. Every field is read as text, stripped of white space, and converted
    with ``try_cast``. A row is kept when all ``required`` columns convert to
    non-null values; trailing notes, blank lines and prose land in ``rejects`` with the
    raw text and a reason.
    """
    raw = (spark.read.option("header", True).option("inferSchema", False).option("escape", '"')
           .option("sep", sep).option("mode", "PERMISSIVE").csv(path))
    fields = [f"_{i}" for i in range(len(raw.columns))]
    by_name = {name.strip("\ufeff \t\r\n").lower(): field for name, field in zip(raw.columns, fields)}
    raw = raw.toDF(*fields)
    typed_cols: list[Column] = []
    for field in schema.fields:
        own = by_name.get(field.name.lower())
        text = strip_ws(F.regexp_replace(own, "^\ufeff", "")) if own else F.lit(None).cast("string")
        text = F.when(text == F.lit(null_value), None).otherwise(text)
        typed_cols.append(text.try_cast(field.dataType).alias(field.name))
    typed = raw.select(*typed_cols, F.concat_ws(sep, *fields)
                       .alias("_raw"))
    missing = [F.when(F.col(c).isNull(), F.lit(c)) for c in required]
    typed = typed.withColumn("_missing", F.array_compact(F.array(*missing)))
    rows = typed.where(F.size("_missing") == 0).drop("_missing", "_raw")
    rejects = (typed.where(F.size("_missing") > 0)
               .select(F.col("_raw").alias("raw"),
                       F.concat(F.lit("missing: "), F.array_join("_missing", ", ")).alias("reason")))
    return rows, rejects
