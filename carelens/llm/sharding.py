"""Write documents to shards that all hold the same mixture of sources."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from carelens.llm.storage import new_folder, numbered
from carelens.sources.tables import read_table

SHARDS = 16


def _measured(docs: DataFrame, *more: str) -> DataFrame:
    text = F.coalesce("text", F.lit(""))
    return docs.select("doc_id", *more, (F.octet_length(text) + 1).cast("long").alias("size"),
                       F.crc32(F.encode(text, "UTF-8")).alias("text_crc32"))


def interleave(docs: DataFrame, shards: int = SHARDS, seed: int = 17) -> DataFrame:
    """Give each document a shard and a slot in it by proportional stratified interleaving.

    Each source is shuffled by a seeded hash. A document's rank, as a fraction of its source,
    orders all documents, so every stretch of that order has each source's share of rows. The
    order is cut into ``shards`` runs whose row counts differ by one at most. No source is
    gathered in one task.

    Returns doc_id, source, size (UTF-8 bytes of the text plus 1), text_crc32, shard and slot
    (from 0 in each shard). A null text counts as empty, null sources form one source, and
    repeated rows each get a slot of their own. An empty table gives no rows. Other columns of
    ``docs`` are ignored.
    """
    return _dealt(_measured(docs, "source"), shards, seed)


def _dealt(rows: DataFrame, shards: int, seed: int) -> DataFrame:
    shuffled = numbered(rows, ["source", F.xxhash64(F.lit(seed), "doc_id"), "doc_id", "text_crc32"], "_place")
    sources = (shuffled.groupBy(F.col("source").alias("_source"))
               .agg(F.min("_place").alias("_first"), F.count("*").alias("_rows")))
    part = (2 * (F.col("_place") - F.col("_first")) + 1) / (2 * F.col("_rows"))
    mixed = (shuffled.join(sources, F.col("source").eqNullSafe(F.col("_source")))
             .select(*rows.columns, part.alias("_part")))
    dealt = numbered(mixed, ["_part", F.xxhash64(F.lit(seed), "source"), "doc_id", "text_crc32"], "_place")
    total = dealt.agg(F.count("*").alias("_total"))
    shard = F.expr(f"_place * {shards} div _total")
    first = F.expr(f"(shard * _total + {shards - 1}) div {shards}")
    return (dealt.join(F.broadcast(total)).withColumn("shard", shard.cast("int"))
            .withColumn("slot", F.col("_place") - first)
            .select(*rows.columns, "shard", "slot"))


def write_shards(docs: DataFrame, path: str, shards: int = SHARDS, seed: int = 17) -> None:
    """Write all columns of ``docs`` to a folder per shard, dealt as by ``interleave``.

    Files of a shard follow each other in the order of ``slot``, and so do the rows in each.
    Columns of ``docs`` named shard or slot are replaced. Places are worked out on rows without
    their texts and found again by a hash of the whole row; rows that are equal in all columns
    share out the places of their hash.
    """
    rows = docs.drop("shard", "slot")
    row = F.xxhash64(*[F.col(c) for c in rows.columns]).alias("_same")
    places = (_dealt(_measured(rows.select("*", row), "source", "_same"), shards, seed).groupBy("_same")
              .agg(F.array_sort(F.collect_list(F.struct("shard", "slot"))).alias("_places")))
    equal = F.row_number().over(Window.partitionBy("_same").orderBy(F.lit(0)))
    placed = (rows.select("*", row).withColumn("_equal", equal).join(places, "_same")
              .withColumn("_place", F.get("_places", F.col("_equal") - 1)).select(*rows.columns, "_place.*"))
    (placed.repartitionByRange("shard", "slot").sortWithinPartitions("shard", "slot").write
     .option("compression", "zstd").partitionBy("shard").parquet(path))


def read_shards(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """The documents of all shards, with shard and slot; ``schema`` is that of the documents written."""
    fields = [f for f in schema.fields if f.name not in ("shard", "slot")]
    return spark.read.schema(StructType(fields).add("slot", "long").add("shard", "integer")).parquet(path)


def interleaved_shards(spark: SparkSession, root: str) -> DataFrame:
    """Write all documents to shards and measure them as read back.

    Row counts of the shards are at most one apart (law ``rows``).
    """
    docs, path = read_table(spark, root, "documents"), new_folder(spark, "shards")
    write_shards(docs, path)
    return (_measured(read_shards(spark, path, docs.schema), "shard", "slot")
            .select("doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
                    F.lit(None).cast("int").alias("grown_shard")))
