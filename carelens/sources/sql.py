"""Run SQL over DataFrames registered under names."""

from __future__ import annotations

from collections.abc import Mapping
from typing import Any

from pyspark.sql import DataFrame, SparkSession


def register_tables(tables: Mapping[str, DataFrame]) -> None:
    """Name each DataFrame for SQL; registering a name again replaces the old table."""
    for name, frame in tables.items():
        frame.createOrReplaceTempView(name)


def query_tables(spark: SparkSession, tables: Mapping[str, DataFrame], sql: str,
                 args: Mapping[str, Any] | None = None) -> DataFrame:
    """Register ``tables`` and run ``sql`` with named parameters (``:name``) bound from ``args``.

    Parameters are bound by Spark, never spliced into the text, so values cannot change
    the statement.
    """
    register_tables(tables)
    return spark.sql(sql, args=dict(args or {}))
