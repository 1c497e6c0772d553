"""Stored intermediate tables and global row numbers.

Intermediate tables go to new folders under the cluster's ``spark.checkpoint.dir``, which
every executor can read, and expire with that folder's other checkpoints.
"""

from __future__ import annotations

from collections.abc import Sequence
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from carelens.session import checkpoint_root


def new_folder(spark: SparkSession, name: str) -> str:
    """A path in the shared folder that nothing else uses."""
    return f"{checkpoint_root(spark)}/{name}-{uuid4().hex}"


def kept(df: DataFrame, name: str) -> DataFrame:
    """Store ``df`` and return the stored table, so that later jobs don't compute it again."""
    path = new_folder(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def numbered(df: DataFrame, order: Sequence[Column | str], name: str) -> DataFrame:
    """Add ``name``: each row's place from 0 in the order of all rows.

    Rows are range-partitioned and sorted, each task counts its own, and only one count per
    task is summed in one place.
    """
    ordered = df.repartitionByRange(*order).sortWithinPartitions(*order)
    ordered = kept(ordered.withColumn("_row", F.monotonically_increasing_id()), "numbered")
    part = F.shiftright("_row", 33)
    before = F.sum("_n").over(Window.orderBy("_part")) - F.col("_n")
    starts = (ordered.groupBy(part.alias("_part")).agg(F.count("*").alias("_n"))
              .select("_part", before.alias("_before")))
    place = F.col("_before") + F.col("_row").bitwiseAND((1 << 33) - 1)
    return (ordered.withColumn("_part", part).join(F.broadcast(starts), "_part")
            .withColumn(name, place).drop("_part", "_row", "_before"))
