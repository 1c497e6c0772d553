"""Web archives (WARC 1.1) written and read as tables of record chunks."""

from __future__ import annotations

import hashlib
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from carelens.llm.storage import new_folder
from carelens.sources.tables import read_table

CHUNK_BYTES = 1 << 16
RECORDS_PER_FILE = 4096
REVISIT_BYTES = 100
END = "\r\n"

CHUNKS = ("row long, chunk int, chunks int, record_type string, page_id long, refers_to long, "
          "payload_bytes long, payload_digest string, bytes binary")
RECORDS = ("page_id long, payload_bytes long, payload_digest string, record_type string, refers_to long")


def write_archives(pages: DataFrame, path: str, chunk_bytes: int = CHUNK_BYTES) -> None:
    """Write one record per page as gzipped WARC files in the new folder ``path``.

    A payload over ``chunk_bytes`` becomes a record and numbered continuation records, as the
    format provides, so no file holds more than ``RECORDS_PER_FILE`` chunks. Of pages with equal
    payloads of at least 100 bytes, the one with the smallest page_id is stored and the others
    are revisit records without payload. A null html is an empty payload. Rows that repeat a
    page_id with the same payload are all stored if their page is. Rows without a page_id are
    stored and never referred to. Other columns than page_id, url and html are ignored.
    """
    html = F.coalesce("html", F.lit(""))
    pages = pages.select("page_id", "url", html.cast("binary").alias("payload"), F.sha2(html, 256).alias("digest"),
                         F.octet_length(html).alias("size"))
    known = pages.where(F.col("page_id").isNotNull() & (F.col("size") >= REVISIT_BYTES)).select("page_id", "digest")
    stored = known.groupBy("digest").agg(F.min("page_id").alias("stored_id"), F.count("*").alias("n")).where("n > 1")
    revisits = (known.distinct().join(stored, "digest").where("page_id > stored_id")
                .select("page_id", "digest", "stored_id"))
    rows = (pages.join(revisits, ["page_id", "digest"], "left").withColumn("row", F.monotonically_increasing_id())
            .withColumn("chunks", F.when(F.col("stored_id").isNotNull(), 1)
                        .otherwise(F.greatest(F.lit(1), F.ceil(F.col("size") / chunk_bytes)))))
    rows = rows.withColumn("chunk", F.explode(F.sequence(F.lit(1), F.col("chunks").cast("int"))))
    body = F.when(F.col("stored_id").isNull(),
                  F.expr(f"substring(payload, (chunk - 1) * {chunk_bytes} + 1, {chunk_bytes})")).otherwise(F.lit(b""))
    kind = (F.when(F.col("stored_id").isNotNull(), "revisit").when(F.col("chunk") > 1, "continuation")
            .otherwise("response"))

    def uri(page: str) -> Column:
        return F.concat(F.lit("<urn:page:"), F.coalesce(F.col(page).cast("string"), F.lit("none")),
                        F.lit(":"), F.col("digest"), F.lit(">"))

    def field(name: str, value: Column) -> Column:
        return F.coalesce(F.concat(F.lit(f"{name}: "), value.cast("string"), F.lit(END)), F.lit(""))

    header = F.concat(
        F.lit("WARC/1.1" + END), field("WARC-Type", F.col("kind")), field("WARC-Record-ID", uri("page_id")),
        field("WARC-Target-URI", F.regexp_replace("url", r"\s", "%20")),
        field("WARC-Date", F.date_format(F.current_timestamp(), "yyyy-MM-dd'T'HH:mm:ss'Z'")),
        field("WARC-Payload-Digest", F.concat(F.lit("sha256:"), F.col("digest"))),
        field("WARC-Refers-To", F.when(F.col("stored_id").isNotNull(), uri("stored_id"))),
        field("WARC-Segment-Number", F.col("chunk")), field("Segment-Count", F.col("chunks")),
        field("Page-ID", F.col("page_id")), field("Page-Row", F.col("row")), field("Refers-To-Page", F.col("stored_id")),
        field("Payload-Length", F.col("size")), field("Content-Length", F.octet_length("body")), F.lit(END))
    record = F.concat(header.cast("binary"), F.col("body"), F.lit(END.encode())).cast("string")
    (rows.withColumn("body", body).withColumn("kind", kind).select(record.alias("value"))
     .write.option("lineSep", END).option("compression", "gzip").option("maxRecordsPerFile", RECORDS_PER_FILE)
     .text(path))


def _inflated(data: memoryview) -> Iterator[bytes]:
    """Contents of a gzip file piece by piece, whether it has one member or one per record."""
    piece, unzip = 1 << 18, zlib.decompressobj(31)
    for at in range(0, len(data), piece):
        rest = data[at : at + piece]
        while rest:
            yield unzip.decompress(rest)
            rest = unzip.unused_data
            if unzip.eof:
                unzip = zlib.decompressobj(31)


def records(pieces: Iterator[bytes]) -> Iterator[tuple[dict[str, str], bytes]]:
    """Header fields and block of each record. Blocks are cut by their stated length."""
    held = bytearray()

    def more() -> bool:
        piece = next(pieces, None)
        held.extend(piece or b"")
        return piece is not None

    while True:
        while (end := held.find(b"\r\n\r\n")) < 0:
            if not more():
                if held.strip():
                    raise ValueError("the archive ends within a record header")
                return
        lines = held[:end].decode("utf-8", "replace").split(END)
        fields = dict(line.split(": ", 1) for line in lines[1:] if ": " in line)
        to = end + 4 + int(fields["Content-Length"])
        while len(held) < to + 4:
            if not more():
                raise ValueError("the archive ends within a record")
        yield fields, bytes(held[end + 4 : to])
        del held[: to + 4]


def _chunk_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    names = [c.split()[0] for c in CHUNKS.split(", ")]
    types = [pa.int64(), pa.int32(), pa.int32(), pa.string(), pa.int64(), pa.int64(), pa.int64(), pa.string(), pa.binary()]
    schema = pa.schema(list(zip(names, types)))

    def number(fields: dict[str, str], name: str) -> int | None:
        return int(fields[name]) if name in fields else None

    for batch in batches:
        for content in batch.column(0):
            rows, size = [], 0
            for f, block in records(_inflated(memoryview(content.as_buffer()))):
                kind = "revisit" if f["WARC-Type"] == "revisit" else "response"
                rows.append((number(f, "Page-Row"), number(f, "WARC-Segment-Number"), number(f, "Segment-Count"), kind,
                             number(f, "Page-ID"), number(f, "Refers-To-Page"), number(f, "Payload-Length"),
                             f["WARC-Payload-Digest"].removeprefix("sha256:"), block))
                size += len(block)
                if size > 1 << 22:
                    yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], schema=schema)
                    rows, size = [], 0
            if rows:
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], schema=schema)


def read_chunks(spark: SparkSession, path: str) -> DataFrame:
    """The archives' record chunks: one row per record and chunk number."""
    files = spark.read.format("binaryFile").load(path).select("content")
    return files.mapInArrow(_chunk_rows, CHUNKS)


def _digested(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Digest each record from its chunks in turn; only the running digest is held."""
    digest, size = hashlib.sha256(), 0
    types = [pa.int64(), pa.int64(), pa.string(), pa.string(), pa.int64()]
    names = [c.split()[0] for c in RECORDS.split(", ")]
    for batch in batches:
        rows, data = [], batch.column("bytes")
        for i, r in enumerate(batch.drop_columns(["bytes"]).to_pylist()):
            if r["record_type"] == "revisit":
                rows.append((r["page_id"], r["payload_bytes"], r["payload_digest"], "revisit", r["refers_to"]))
                continue
            if r["chunk"] == 1:
                digest, size = hashlib.sha256(), 0
            block = data[i].as_buffer()
            digest.update(block)
            size += block.size
            if r["chunk"] == r["chunks"]:
                if digest.hexdigest() != r["payload_digest"]:
                    raise ValueError(f"payload of page {r['page_id']} does not match its digest")
                rows.append((r["page_id"], size, digest.hexdigest(), "response", None))
        columns = zip(*rows) if rows else [[]] * len(types)
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], names=names)


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """One row per archived record, with length and SHA-256 digest of the full payload.

    Chunks are sorted by record and number, and their digest is carried from one to the next,
    so no task holds a whole payload. A payload that does not match its stated digest is an
    error. A revisit's length and digest are those stated for the payload it refers to.
    """
    chunks = read_chunks(spark, path)
    return (chunks.repartition("row").sortWithinPartitions("row", "chunk").mapInArrow(_digested, RECORDS))


def archive_pages(spark: SparkSession, root: str) -> DataFrame:
    """Archive every page and list the records as read back from the archives."""
    path = new_folder(spark, "archives")
    write_archives(read_table(spark, root, "pages"), path)
    return read_archives(spark, path)
