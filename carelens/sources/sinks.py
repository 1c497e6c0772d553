"""Writing results: published tables and write-then-read-back."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession



def publish(df: DataFrame, path: str, fmt: str = "parquet",
            partition_by: Sequence[str] | None = None, mode: str = "errorifexists") -> None:
    """Save a result as files.

    By default an existing folder is an error, so nothing a caller owns is deleted;
    jobs pass ``mode="overwrite"`` only for their own output folders, which reruns
    replace.
    """
    writer = df.write.mode(mode).format(fmt)
    if fmt == "csv":
        writer = writer.option("header", True)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.save(path)


def stored(df: DataFrame, path: str, partition_by: Sequence[str] | None = None,
           columns: Sequence[str] | None = None, mode: str = "errorifexists") -> DataFrame:
    """Write ``df`` as Parquet at ``path`` and return the stored table (``mode`` as in
    ``publish``).

    Reading the written files back cuts the lineage: later actions scan the table
    instead of recomputing the job.
    """
    publish(df, path, "parquet", partition_by, mode)
    out = df.sparkSession.read.parquet(path)
    return out.select(*(columns or df.columns))


def read_if_exists(spark: SparkSession, path: str) -> DataFrame | None:
    """The Parquet table at ``path``, or None when nothing is stored there yet."""
    try:
        return spark.read.parquet(path)
    except AnalysisException as err:
        if "PATH_NOT_FOUND" in str(err) or "UNABLE_TO_INFER_SCHEMA" in str(err):
            return None
        raise
