"""Pack token sequences so that every window holds the target mixture of sources."""

from __future__ import annotations

import zlib
from collections.abc import Callable, Iterator, Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from carelens.llm.hashing import value_bytes
from carelens.llm.storage import kept
from carelens.llm.tokens import encoding, vocabulary_path
from carelens.sources.tables import read_table

WINDOW = 2048
SHARE_UNITS = 1 << 20
BLOCK_COUNTS = 1 << 20

PIECES = ("doc_id long, start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, offset long, "
          "ids array<int>")


class Mixture:
    """The order in which queues of ids are served, and what each window holds of every queue.

    At each tick a queue earns its share of an id, and serves one when its deficit reaches half
    an id; within a tick, queues go by number. So each window gets every queue's share to within
    an id or two, and remainders carry over windows and partitions. A window holds its ids
    sorted by queue. All counts follow from the shares, at any point of the output.
    """

    def __init__(self, totals: np.ndarray, shares: np.ndarray, window: int) -> None:
        self.totals, self.shares, self.window = totals, shares, window
        self.last = totals * SHARE_UNITS // shares + 1

    def _served(self, ticks: np.ndarray) -> np.ndarray:
        """Ids that each queue has served after each of ``ticks``."""
        earned = 2 * np.minimum(np.maximum(ticks, 0)[:, None], self.last) * self.shares
        return np.minimum(self.totals, (earned + SHARE_UNITS) // (2 * SHARE_UNITS))

    def _blocks(self, n: int) -> Iterator[slice]:
        step = max(1, BLOCK_COUNTS // len(self.shares))
        return (slice(at, at + step) for at in range(0, n, step))

    def windows_of(self, queues: np.ndarray, ids: np.ndarray) -> np.ndarray:
        """The window of the id with each given number in its queue."""
        ticks, out = -(-(2 * ids + 1) * SHARE_UNITS // (2 * self.shares[queues])), np.empty(len(ids), np.int64)
        for own in self._blocks(len(ids)):
            before = self._served(ticks[own] - 1)
            earlier = np.arange(len(self.shares)) < queues[own, None]
            out[own] = (before.sum(axis=1) + ((self._served(ticks[own]) - before) * earlier).sum(axis=1)) // self.window
        return out

    def before(self, windows: np.ndarray, queues: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Ids served before each window by its given queue, and by all queues of lower number."""
        known, row = np.unique(windows, return_inverse=True)
        by_row = np.argsort(row, kind="stable")
        own_ids, lower_ids = np.empty(len(row), np.int64), np.empty(len(row), np.int64)
        for block in self._blocks(len(known)):
            goal = np.minimum(known[block] * self.window, self.totals.sum())
            low, high = np.zeros(len(goal), np.int64), np.full(len(goal), self.last.max())
            while (low < high).any():
                middle = (low + high) // 2
                enough = self._served(middle).sum(axis=1) >= goal
                low, high = np.where(enough, low, np.minimum(middle + 1, high)), np.where(enough, middle, high)
            served = self._served(low - 1)
            more = self._served(low) - served
            served += more * (np.cumsum(more, axis=1) <= (goal - served.sum(axis=1))[:, None])
            lower = np.cumsum(served, axis=1) - served
            a, b = np.searchsorted(row[by_row], [block.start, block.stop])
            at = by_row[a:b]
            own_ids[at], lower_ids[at] = served[row[at] - block.start, queues[at]], lower[row[at] - block.start, queues[at]]
        return own_ids, lower_ids

    def pieces(self, queues: np.ndarray, first: np.ndarray, sizes: np.ndarray) -> np.ndarray:
        """Text number, start in the text, length, window and offset of each piece.

        Text i has the ids from ``first[i]`` on of its queue.
        """
        low, high = self.windows_of(queues, first), self.windows_of(queues, first + sizes - 1)
        counts = high - low + 1
        text = np.repeat(np.arange(len(first)), counts)
        window = np.arange(len(text)) - np.repeat(np.cumsum(counts) - counts, counts) + low[text]
        own, lower = self.before(np.concatenate([window, window + 1]), np.tile(queues[text], 2))
        (begin, end), (lower, lower_end) = np.split(own, 2), np.split(lower, 2)
        start, stop = np.maximum(first[text], begin), np.minimum((first + sizes)[text], end)
        found = np.stack([text, start - first[text], stop - start, window, lower_end - lower + start - begin])
        return found[:, stop > start]


def _packed(mixture: Mixture, with_ids: bool) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    names = [c.split()[0] for c in PIECES.split(", ")]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, bounds = value_bytes(batch.column("tokens"))
            ids, bounds = data.view("<i4"), bounds // 4
            sizes = np.diff(bounds)
            text, start, size, window, offset = mixture.pieces(
                batch.column("queue").to_numpy().astype(np.int64), batch.column("first").to_numpy(), sizes)
            begin = bounds[text] + start
            parts = [ids[a:b] for a, b in zip(begin.tolist(), (begin + size).tolist())]
            columns = [batch.column("doc_id").take(pa.array(text)), start, size, [zlib.crc32(p) for p in parts], sizes[text],
                       window, offset]
            columns = [c if isinstance(c, pa.Array) else pa.array(c, pa.int64()) for c in columns]
            if with_ids:
                columns.append(pa.array(parts, pa.list_(pa.int32())))
            yield pa.RecordBatch.from_arrays(columns, names=names[: len(columns)])

    return run


def pack(docs: DataFrame, vocabulary: str, window: int = WINDOW,
         mixture: Mapping[str | None, float] | None = None, with_ids: bool = True) -> DataFrame:
    """Cut all documents into pieces that fill sequences of ``window`` ids, mixed by source.

    Each source is a queue of its documents' ids and has its share of every window, with
    remainders carried on as deficits. ``mixture`` gives target proportions by source; without it
    they are the sources' own shares of all ids. Queues that run dry leave the rest to the
    others. Only the last sequence can be short. Every task knows the total of each source.

    Returns one row per piece: doc_id, start in the document, length, ids_crc32, doc_tokens,
    sequence_id, offset and, if asked for, ids. A null text is empty and has the end id alone;
    null sources are one source; repeated rows are each packed; other columns are ignored.
    """
    spark = docs.sparkSession
    sources = [r[0] for r in docs.groupBy("source").count().orderBy(F.desc("count"), "source").collect()]
    if not sources:
        return spark.createDataFrame([], PIECES)
    names = spark.createDataFrame([(i, s) for i, s in enumerate(sources)], "queue int, _source string")
    rows = (docs.select("doc_id", "source", "text")
            .join(F.broadcast(names), F.col("source").eqNullSafe(F.col("_source")))
            .select("doc_id", "queue", "text"))
    encoded = rows.mapInArrow(encoding(vocabulary, ["doc_id", "queue"], packed=True),
                              "doc_id long, queue int, before long, n_tokens long, tokens binary")
    stored = kept(encoded.withColumn("part", F.spark_partition_id()), "encoded")

    ahead = F.sum("_n").over(Window.partitionBy("queue").orderBy("part")) - F.col("_n")
    sums = kept(stored.groupBy("part", "queue").agg(F.sum("n_tokens").alias("_n")).withColumn("_ahead", ahead), "sums")
    totals = np.zeros(len(sources), np.int64)
    for r in sums.groupBy("queue").agg(F.sum("_n").alias("n")).collect():
        totals[r.queue] = r.n
    weights = totals / totals.sum()
    if mixture is not None:
        weights = np.array([mixture.get(s, 0.0) for s in sources])
    shares = np.maximum(1, np.round(weights / weights.sum() * SHARE_UNITS)).astype(np.int64)
    placed = (stored.join(sums.drop("_n"), ["part", "queue"])
              .select("doc_id", "queue", (F.col("_ahead") + F.col("before")).alias("first"), "tokens"))
    columns = PIECES if with_ids else PIECES.removesuffix(", ids array<int>")
    return placed.mapInArrow(_packed(Mixture(totals, shares, window), with_ids), columns)


def packed_sequences(spark: SparkSession, root: str) -> DataFrame:
    """Place and checksum of every piece when all documents are packed into 2,048-id sequences."""
    return pack(read_table(spark, root, "documents"), vocabulary_path(), with_ids=False)
