"""Stored input tables: one Parquet file or folder per table under a root folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from carelens.sources.schemas import TABLES


def table_path(root: str, name: str) -> str:
    """Location of table ``name`` under ``root``."""
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one input table with its declared schema (no inference, no schema merging).

    Column selection and filters applied later are pushed into the Parquet scan.
    """
    reader = spark.read
    if name in TABLES:
        reader = reader.schema(TABLES[name])
    return reader.parquet(table_path(root, name))
