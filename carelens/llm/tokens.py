"""Token ids of whole texts: encoding, a Parquet token store, and mixture-controlled packing.

A vocabulary file is read by every executor from the same path, which defaults to
``word_bpe_49k.json`` in the folder that the environment variable TOKENIZER_DIR names.
"""

from __future__ import annotations

import os
import re
import zlib
from collections.abc import Callable, Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from carelens.llm.hashing import text_slices
from carelens.llm.storage import new_folder
from carelens.sources.tables import read_table

END_ID = 1
CACHED_WORDS = 1_000_000
# Marks between a letter and white space. The pattern begins with a mark, which is quick to look for.
CLOSING_MARKS = re.compile(rb"([.,;:!?#$%&*)](?<=[A-Za-z].)[.,;:!?#$%&*)]*)(?=\s|\Z)")


def vocabulary_path() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


class WordEncoder:
    """Encodes texts with a tokenizer that drops white space, remembering the ids of words.

    With such a tokenizer no token spans white space, so a text's ids are those of its
    space-separated pieces in turn, and each distinct piece is encoded once. Marks that close a
    word are pieces of their own, as the tokenizer parts them from letters too. New pieces are
    encoded many at a time, parted by a mark that none of them holds.
    """

    MARK = "|"

    def __init__(self, path: str):
        self.tokenizer = Tokenizer.from_file(path)
        self.known: dict[bytes, bytes] = {}
        mark = self._ids(self.MARK)
        if len(mark) != 1 or self._ids("a b.") != self._ids("a") + self._ids("b") + self._ids(".") or self._ids(" \n"):
            raise ValueError(f"{path} does not encode words and the marks between them independently")
        self.mark = mark[0]

    def _ids(self, text: str) -> list[int]:
        return self.tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids

    def _learn(self, pieces: list[bytes]) -> None:
        plain = [p for p in pieces if self.MARK.encode() not in p]
        for p in pieces:
            if self.MARK.encode() in p:
                self.known[p] = np.array(self._ids(p.decode()), "<u4").tobytes()
        for at in range(0, len(plain), 50):
            some = plain[at : at + 50]
            ids = np.array(self._ids(f" {self.MARK} ".join(p.decode() for p in some)), "<u4")
            cuts = np.flatnonzero(ids == self.mark)
            if len(cuts) != len(some) - 1:
                raise ValueError("the tokenizer merged a mark with a word")
            data, last = ids.tobytes(), 0
            for p, cut in zip(some, [*cuts.tolist(), len(ids)]):
                self.known[p] = data[4 * last : 4 * cut]
                last = cut + 1

    def encode(self, texts: list[bytes]) -> list[bytes]:
        """Ids of each UTF-8 text as little-endian unsigned 32-bit integers."""
        pieces = [CLOSING_MARKS.sub(rb" \1", t).split() for t in texts]
        new = set().union(*pieces).difference(self.known)
        if len(self.known) + len(new) > CACHED_WORDS:
            seen = set().union(*pieces)  # what these texts use again is what most texts use
            self.known = {p: self.known[p] for p in seen - new}
        self._learn(list(new))
        find = self.known.__getitem__
        return [b"".join(map(find, p)) for p in pieces]


@cache
def encoder(path: str) -> WordEncoder:
    return WordEncoder(path)


def id_lists(encoded: list[bytes]) -> pa.Array:
    """Encoded texts as an Arrow list column of int32, the end id appended to each."""
    end = np.array([END_ID], "<u4").tobytes()
    values = np.frombuffer(b"".join([x + end for x in encoded]), np.int32)
    bounds = np.concatenate([[0], np.cumsum([len(x) // 4 + 1 for x in encoded])]).astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(bounds), pa.array(values))


def id_bytes(lists: pa.Array) -> pa.Array:
    """Lists of int32 ids as binary values, which Spark stores without looking at each id."""
    bounds, ids = lists.offsets.to_numpy(), lists.values.to_numpy()
    return pa.BinaryArray.from_buffers(pa.binary(), len(lists), [None, pa.py_buffer(4 * bounds), pa.py_buffer(ids)])


def encoding(path: str, keys: list[str], packed: bool = False) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """A task that turns (keys, text) rows into (keys, before, n_tokens, tokens) rows.

    ``before`` counts the ids of earlier rows of the same task, or of the same queue where a
    column ``queue`` is among the keys. Tokens are lists, or binary values if ``packed``.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[object, int] = {}
        for batch in text_slices(batches, "text"):
            tokens = id_lists(encoder(path).encode(batch.column("text").cast(pa.binary()).fill_null(b"").to_pylist()))
            counts = np.diff(tokens.offsets.to_numpy()).astype(np.int64)
            queues = batch.column("queue").to_pylist() if "queue" in keys else [None] * len(batch)
            before = []
            for queue, n in zip(queues, counts.tolist()):
                before.append(totals.get(queue, 0))
                totals[queue] = before[-1] + n
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(k) for k in keys), pa.array(before, pa.int64()), pa.array(counts),
                 id_bytes(tokens) if packed else tokens],
                names=[*keys, "before", "n_tokens", "tokens"])

    return run


def write_token_store(docs: DataFrame, path: str, vocabulary: str) -> None:
    """Encode every text and store ids and metadata as Parquet in ascending doc_id order.

    Ids are a list column with dictionary encoding; row groups hold about 16 MB and pages 64 kB,
    with page indexes, so a reader fetches metadata columns or a range of documents alone.
    Each file holds one range of doc_id; ``part`` and ``before`` place a document's ids in the
    whole. A null text is empty and has the end id alone; a null doc_id sorts first; repeated
    rows are each stored. Other columns are ignored.
    """
    order = ["doc_id", F.xxhash64("text")]
    rows = (docs.select("doc_id", "text").repartitionByRange(*order).sortWithinPartitions(*order)
            .mapInArrow(encoding(vocabulary, ["doc_id"]), "doc_id long, before long, n_tokens long, tokens array<int>"))
    (rows.withColumn("part", F.spark_partition_id()).write
     .option("parquet.block.size", 16 << 20).option("parquet.page.size", 1 << 16)
     .option("parquet.enable.dictionary", "true").option("compression", "zstd").parquet(path))


def read_token_store(spark: SparkSession, path: str) -> DataFrame:
    """Stored documents with ``start``, the number of ids of all documents before each.

    Totals per part come from the metadata columns; their sums are one row per stored part.
    """
    rows = spark.read.parquet(path)
    ahead = F.sum("_n").over(Window.orderBy("part")) - F.col("_n")
    parts = rows.groupBy("part").agg(F.sum("n_tokens").alias("_n")).select("part", ahead.alias("_ahead"))
    return (rows.join(F.broadcast(parts), "part").withColumn("start", F.col("_ahead") + F.col("before"))
            .select("doc_id", "start", "n_tokens", "tokens"))


def _checksums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        tokens = batch.column("tokens")
        ids, bounds = tokens.values.to_numpy().astype("<u4", copy=False), tokens.offsets.to_numpy()
        sums = [zlib.crc32(ids[a:b]) for a, b in zip(bounds[:-1], bounds[1:])]
        counts = pa.array(np.diff(bounds).astype(np.int64))
        yield pa.RecordBatch.from_arrays([batch.column("doc_id"), batch.column("start"), counts, pa.array(sums, pa.int64())],
                                         names=["doc_id", "start", "n_tokens", "ids_crc32"])


def token_store_digest(spark: SparkSession, root: str) -> DataFrame:
    """Store the ids of every document and return place, length and checksum as read back."""
    path = new_folder(spark, "tokens")
    write_token_store(read_table(spark, root, "documents"), path, vocabulary_path())
    return read_token_store(spark, path).mapInArrow(
        _checksums, "doc_id long, start long, n_tokens long, ids_crc32 long")
