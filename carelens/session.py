"""Session settings and shared storage locations.

Jobs never invent machine-local scratch space. Results go under the output root
(``carelens.output.dir`` when set, else the session's warehouse directory) and
lineage cuts go to the checkpoint directory the cluster names in ``spark.checkpoint.dir``.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import SparkSession

OUTPUT_DIR_CONF = "carelens.output.dir"

DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.ui.enabled": "false",
}


def build_session(master: str = "local[*]", app_name: str = "carelens",
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs assume: UTC and AQE on."""
    builder = SparkSession.builder.master(master).appName(app_name)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def output_root(spark: SparkSession) -> str:
    """Folder under which jobs store their tables."""
    root = spark.conf.get(OUTPUT_DIR_CONF, None) or spark.conf.get("spark.sql.warehouse.dir")
    return root.rstrip("/")


def job_dir(spark: SparkSession, job: str, source: str) -> str:
    """Stable output folder of one job over one input root.

    Different input roots get different folders, so reruns over the same input
    replace their own output and never mix with another input's.
    """
    tag = hashlib.sha1(source.rstrip("/").encode()).hexdigest()[:12]
    return f"{output_root(spark)}/carelens/{job}/{tag}"


def checkpoint_root(spark: SparkSession) -> str:
    """The session's checkpoint folder, made known to the SparkContext.

    Uses ``spark.checkpoint.dir`` or a directory already set on the context; only
    when neither exists does it fall back to a folder under the output root.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    configured = spark.conf.get("spark.checkpoint.dir", None)
    folder = configured or f"{output_root(spark)}/_checkpoints"
    sc.setCheckpointDir(folder)
    return (sc.getCheckpointDir() or folder).rstrip("/")
