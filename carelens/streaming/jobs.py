"""The streaming jobs: event ingestion, live hourly series, sensor means, approximate
daily users and the current-quotes table kept from rate loads."""

from __future__ import annotations

from datetime import date
from functools import reduce
from operator import or_

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from carelens.functions.time import utc_date
from carelens.operators.events import approx_distinct
from carelens.plans.events import sensor_hour_aggregate, sensor_readings
from carelens.plans.loads import QUOTE_COLUMNS, merge_into_table, merged_table
from carelens.session import job_dir
from carelens.sources.sinks import read_if_exists
from carelens.streaming.sources import stream_table

EVENT_COLUMNS = ["event_id", "collection", "ts", "received_at", "user", "ad_advertiser", "coords",
                 "value", "props", "date"]


def stream_paths(spark: SparkSession, job: str, root: str) -> tuple[str, str]:
    """Table and checkpoint folders of one streaming job over one input.

    The checkpoint sits beside the table it feeds, so the two are kept or removed
    together and a restart always resumes against the table it wrote.
    """
    base = job_dir(spark, job, root)
    return f"{base}/table", f"{base}/_checkpoint"


def ids_in_folders(stored: DataFrame, folders: list[tuple[str, date]]) -> DataFrame:
    """Event ids stored under the given collections and dates; no other folder is read."""
    dates: dict[str, list[date]] = {}
    for collection, day in folders:
        dates.setdefault(collection, []).append(day)
    touched = [(F.col("collection") == c) & F.col("date").isin(days) for c, days in dates.items()]
    return stored.where(reduce(or_, touched, F.lit(False))).select("event_id")


def append_new_events(batch: DataFrame, path: str) -> None:
    """Append the events of a micro-batch that the table at ``path`` does not hold yet.

    Copies share their event time, so only the collection and date folders that the batch
    touches are searched. However late an event comes it is kept, and a batch that is replayed
    after a failure adds only what is missing. Range partitioning writes about one file per
    folder and spreads a large collection-day over several tasks.
    """
    arrived = batch.dropDuplicates(["event_id"]).withColumn("date", utc_date("ts")).persist()
    stored, new = read_if_exists(batch.sparkSession, path), arrived
    if stored is not None:
        folders = [(r["collection"], r["date"]) for r in arrived.select("collection", "date").distinct().collect()]
        new = arrived.join(ids_in_folders(stored, folders), "event_id", "left_anti")
    (new.repartitionByRange("collection", "date", "event_id").write.mode("append")
     .partitionBy("collection", "date").parquet(path))
    arrived.unpersist()


def ingest_events(stream: DataFrame, path: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Append the event stream, copies removed, to Parquet partitioned by collection and
    UTC date. Neither late events nor files that land out of order lose anything."""
    return (stream.writeStream.option("checkpointLocation", checkpoint)
            .foreachBatch(lambda batch, _: append_new_events(batch, path))
            .trigger(**(trigger or {"availableNow": True})).start())


def ingest_app_events(spark: SparkSession, root: str) -> DataFrame:
    """Run the ingestion over what is available and return the stored collection table."""
    path, checkpoint = stream_paths(spark, "ingest_app_events", root)
    q = ingest_events(stream_table(spark, root, "app_events"), path, checkpoint)
    q.awaitTermination()
    return spark.read.parquet(path).select(*EVENT_COLUMNS)


INGEST_APP_EVENTS_SQL = """
SELECT DISTINCT event_id, collection, ts, received_at, "user", ad_advertiser, coords, value, props,
  CAST(timezone('UTC', ts) AS DATE) AS date FROM app_events
"""


def _series_measures(target: str | None) -> list:
    measures = [F.count(F.lit(1)).alias("events")]
    if target is not None:
        value = F.col(target).cast("double")
        measures += [F.sum(value).alias("total_value"), F.count(value).alias("valued_events")]
    return measures


def _series_columns(df: DataFrame, by: list[str], target: str | None) -> DataFrame:
    cols = [F.col("window_start"), *[F.col(b) for b in by], F.col("events")]
    if target is not None:
        cols += [F.col("total_value"), F.col("valued_events"),
                 F.try_divide(F.col("total_value"), F.col("valued_events").cast("double")).alias("avg_value")]
    return df.select(*cols)


def live_series(stream: DataFrame, path: str, checkpoint: str, interval: str = "1 hour",
                delay: str = "1 hour", by: list[str] | tuple = ("collection",), target: str | None = None,
                trigger: dict | None = None) -> StreamingQuery:
    """Event counts (and the sum and mean of ``target``) per event-time window and group,
    each window emitted once final.

    The watermark on event time lets an event up to ``delay`` late still count; later
    ones may be dropped. Copies are removed within the same watermark. A window is
    appended to the sink once the watermark passes its end.
    """
    by = list(by)
    counted = (stream.withWatermark("ts", delay).dropDuplicates(["event_id", "ts"])
               .groupBy(F.window("ts", interval).alias("w"), *by)
               .agg(*_series_measures(target)))
    out = _series_columns(counted.withColumn("window_start", F.col("w.start")), by, target)
    writer = (out.writeStream.format("parquet").option("path", path)
              .option("checkpointLocation", checkpoint).outputMode("append"))
    return writer.trigger(**(trigger or {"availableNow": True})).start()


def open_windows(spark: SparkSession, checkpoint: str, by: list[str] | tuple = ("collection",),
                 target: str | None = None) -> DataFrame | None:
    """Windows still held in the aggregation state (not yet final), read from the
    checkpoint with Spark's state data source. Aggregation buffers are stored in the
    order of the measures, so they are named by a positional struct cast."""
    meta = spark.read.format("state-metadata").load(checkpoint)
    ops = [r["operatorId"] for r in meta.where(F.col("operatorName") == "stateStoreSave")
           .select("operatorId").collect()]
    if not ops:
        return None
    by = list(by)
    state = spark.read.format("statestore").option("operatorId", ops[0]).load(checkpoint)
    names = "events:bigint" + (",total_value:double,valued_events:bigint" if target is not None else "")
    flat = state.select(F.col("key.window.start").alias("window_start"),
                        *[F.col(f"key.{b}").alias(b) for b in by],
                        F.col("value").cast(f"struct<{names}>").alias("v")).select("*", "v.*").drop("v")
    return _series_columns(flat, by, target)


def live_event_series(spark: SparkSession, root: str) -> DataFrame:
    """Hourly counts per collection: the windows the stream has emitted as final plus
    those still open at the end of the available input."""
    path, checkpoint = stream_paths(spark, "live_event_series", root)
    q = live_series(stream_table(spark, root, "app_events"), path, checkpoint)
    q.awaitTermination()
    emitted = read_if_exists(spark, path)
    pending = open_windows(spark, checkpoint)
    parts = [p.select("window_start", "collection", "events") for p in (emitted, pending) if p is not None]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


BATCH_COLUMN = "micro_batch"


def upsert_groups(batch: DataFrame, batch_id: int, path: str, keys: list[str]) -> None:
    """Merge the groups a micro-batch changed into the keyed result table at ``path``.

    Rows carry their micro-batch id and the latest one wins, so a batch replayed after a
    failure rewrites the same values; only the buckets holding changed groups are
    rewritten.
    """
    stamped = batch.withColumn(BATCH_COLUMN, F.lit(batch_id).cast("long")).persist()
    merge_into_table(batch.sparkSession, path, stamped, keys, BATCH_COLUMN)
    stamped.unpersist()


def live_sensor_means(stream: DataFrame, path: str, checkpoint: str,
                      trigger: dict | None = None) -> StreamingQuery:
    """Hourly sensor means kept current, all arrivals included.

    State is one running aggregate per hour and the ids of readings seen, which are kept for
    good so that no arrival is too late; each micro-batch merges only the hours it
    changed into the table (update output).
    """
    readings = sensor_readings(stream.where(F.col("collection") == "sensor_readings")).dropDuplicates(["event_id"])
    agg = sensor_hour_aggregate(readings)
    return (agg.writeStream.outputMode("update").option("checkpointLocation", checkpoint)
            .foreachBatch(lambda df, batch_id: upsert_groups(df, batch_id, path, ["hour"]))
            .trigger(**(trigger or {"availableNow": True})).start())


def sensor_hourly_means(spark: SparkSession, root: str) -> DataFrame:
    """Run the sensor-means stream over what is available and return its table."""
    path, checkpoint = stream_paths(spark, "sensor_hourly_means", root)
    q = live_sensor_means(stream_table(spark, root, "app_events"), path, checkpoint)
    q.awaitTermination()
    return merged_table(spark, path).select("hour", "readings", "avg_temp", "avg_humidity", "avg_light",
                                           "avg_sound")


def live_user_counts(stream: DataFrame, path: str, checkpoint: str, lg_k: int = 14,
                     trigger: dict | None = None) -> StreamingQuery:
    """Approximate distinct users per collection and UTC day, kept current.

    Each group keeps one HyperLogLog sketch, so state is bounded and redeliveries
    change nothing; no event is dropped for lateness. Each micro-batch merges only the
    groups it changed into the table (update output).
    """
    agg = (stream.groupBy("collection", utc_date("ts").alias("day"))
           .agg(approx_distinct("user.id", lg_k).alias("users_approx")))
    return (agg.writeStream.outputMode("update").option("checkpointLocation", checkpoint)
            .foreachBatch(lambda df, batch_id: upsert_groups(df, batch_id, path, ["collection", "day"]))
            .trigger(**(trigger or {"availableNow": True})).start())


def live_user_counts_approx(spark: SparkSession, root: str) -> DataFrame:
    """Run the daily-users stream over what is available and return its table."""
    path, checkpoint = stream_paths(spark, "live_user_counts_approx", root)
    q = live_user_counts(stream_table(spark, root, "app_events"), path, checkpoint)
    q.awaitTermination()
    return merged_table(spark, path).select("collection", "day", "users_approx")


def apply_rate_loads(stream: DataFrame, path: str, checkpoint: str,
                     trigger: dict | None = None) -> StreamingQuery:
    """Merge every micro-batch of rate loads into the current-quotes table at ``path``.

    The merge keeps the latest version per quote and is idempotent, so a batch replayed
    after a failure leaves the table unchanged.
    """
    def merge(batch: DataFrame, _batch_id: int) -> None:
        quotes = batch.select(*QUOTE_COLUMNS).persist()
        merge_into_table(batch.sparkSession, path, quotes)
        quotes.unpersist()

    return (stream.writeStream.option("checkpointLocation", checkpoint).foreachBatch(merge)
            .trigger(**(trigger or {"availableNow": True})).start())


def stream_rate_corrections(spark: SparkSession, root: str) -> DataFrame:
    """Run the rate-load stream into the current-quotes table and return it."""
    path, checkpoint = stream_paths(spark, "stream_rate_corrections", root)
    q = apply_rate_loads(stream_table(spark, root, "rate_quotes"), path, checkpoint)
    q.awaitTermination()
    return merged_table(spark, path).select(*QUOTE_COLUMNS)


STREAM_RATE_CORRECTIONS_SQL = """
SELECT * FROM (SELECT DISTINCT * FROM rate_quotes)
QUALIFY loaded_at = max(loaded_at) OVER (PARTITION BY quote_id)
"""
