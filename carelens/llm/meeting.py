"""Let equal keys from all texts meet, and send what was found back to each text.

Keys travel packed: a task turns its texts into one binary record per part of the key space,
so a key costs its own bytes and no row. Each part is sized by ``spark.sql.shuffle.partitions``
like any shuffle, and handled with numpy in one task.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carelens.llm.hashing import text_slices

SENT = "part int, rows binary, ids binary, sizes binary, route binary, keys binary, places binary"
RETURNED = "bucket int, rows binary, places binary, marks binary"
FOUND = "row long, places binary, marks binary"


class Keys(NamedTuple):
    """Keys of some texts, ordered by text: ``route`` picks the part where equal keys meet."""

    text_of: np.ndarray
    route: np.ndarray
    keys: np.ndarray
    places: np.ndarray


def with_row(docs: DataFrame) -> DataFrame:
    """doc_id and text with ``row``, a hash of both; equal rows share it and get equal answers."""
    return docs.select("doc_id", "text", F.xxhash64("doc_id", "text").alias("row"))


def _pack(keys: Keys, rows: np.ndarray, ids: np.ndarray, parts: int) -> pa.RecordBatch:
    part = ((keys.route >> np.uint64(20)) % np.uint64(parts)).astype(np.int32)
    order = np.argsort(part, kind="stable")
    cuts = np.searchsorted(part[order], np.arange(parts + 1))
    columns: list[list] = [[] for _ in range(7)]
    for p in np.flatnonzero(np.diff(cuts)).tolist():
        own = order[cuts[p] : cuts[p + 1]]
        texts = keys.text_of[own]
        first = np.flatnonzero(np.diff(texts, prepend=-1))
        values = (rows[texts[first]], ids[texts[first]], np.diff(first, append=len(texts)).astype(np.int32),
                  keys.route[own] if keys.route is not keys.keys else np.zeros(0, np.uint64), keys.keys[own],
                  keys.places[own].astype(np.int32))
        columns[0].append(p)
        for column, value in zip(columns[1:], values):
            column.append(value.tobytes())
    types = [pa.int32()] + [pa.binary()] * 6
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)],
                                      names=[c.split()[0] for c in SENT.split(", ")])


def joined(column: pa.ChunkedArray | pa.Array, dtype: type) -> np.ndarray:
    """All values of a column of packed numbers."""
    return np.frombuffer(b"".join(column.to_pylist()), dtype)


def _by_text(table: pa.Table) -> pa.Table:
    """One row per text from all that the parts returned for a bucket of texts."""
    rows, places, marks = joined(table["rows"], np.int64), joined(table["places"], np.int32), joined(table["marks"], np.uint8)
    order = np.lexsort((places, rows))
    rows, places, marks = rows[order], places[order], marks[order]
    if len(rows):  # equal rows of the table sent the same places
        new = np.flatnonzero(np.concatenate([[True], (rows[1:] != rows[:-1]) | (places[1:] != places[:-1])]))
        rows, places, marks = rows[new], places[new], np.bitwise_or.reduceat(marks, new)
    first = np.flatnonzero(np.concatenate([[True], rows[1:] != rows[:-1]])) if len(rows) else np.zeros(0, np.int64)
    ends = np.append(first, len(rows))

    def packed(values: np.ndarray) -> pa.Array:
        bounds = pa.py_buffer((ends * values.itemsize).astype(np.int32))
        return pa.Array.from_buffers(pa.binary(), len(first), [None, bounds, pa.py_buffer(values)])

    return pa.table({"row": rows[first], "places": packed(places), "marks": packed(marks)})


def meet(texts: DataFrame, keys_of: Callable[[pa.RecordBatch], Keys],
         judge: Callable[[np.ndarray, np.ndarray, np.ndarray, np.ndarray], np.ndarray]) -> DataFrame:
    """Send every text's keys to where equal ones meet and return what ``judge`` marks.

    ``judge(ids, route, keys, places)`` sees a whole part and gives each key a mark from 0 to
    255. Returns a row per text with a mark above 0 and its packed ``places`` and ``marks``. What
    was found travels back packed by bucket of texts. A missing doc_id counts as the largest id.
    """
    parts = int(texts.sparkSession.conf.get("spark.sql.shuffle.partitions"))

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, "text"):
            ids = batch.column("doc_id").fill_null(np.iinfo(np.int64).max).to_numpy(zero_copy_only=False)
            yield _pack(keys_of(batch), batch.column("row").to_numpy(), ids, parts)

    def part(table: pa.Table) -> pa.Table:
        sizes = joined(table["sizes"], np.int32)
        keys, places = joined(table["keys"], np.uint64), joined(table["places"], np.int32)
        route = joined(table["route"], np.uint64)
        marks = judge(np.repeat(joined(table["ids"], np.int64), sizes), route if len(route) else keys, keys, places)
        found = np.flatnonzero(marks)
        rows = np.repeat(joined(table["rows"], np.int64), sizes)[found]
        bucket = rows % parts
        order = np.argsort(bucket, kind="stable")
        cuts = np.searchsorted(bucket[order], np.arange(parts + 1))
        own = [(p, order[cuts[p] : cuts[p + 1]]) for p in np.flatnonzero(np.diff(cuts)).tolist()]
        places, marks = places[found], marks[found].astype(np.uint8)
        return pa.table({"bucket": pa.array([p for p, _ in own], pa.int32()),
                         **{name: pa.array([values[o].tobytes() for _, o in own], pa.binary())
                            for name, values in (("rows", rows), ("places", places), ("marks", marks))}})

    returned = texts.mapInArrow(send, SENT).groupBy("part").applyInArrow(part, RETURNED)
    return returned.groupBy("bucket").applyInArrow(_by_text, FOUND)


def answered(texts: DataFrame, found: DataFrame, how: str = "inner") -> DataFrame:
    """``texts`` with the packed ``places`` and ``marks`` found for each."""
    return texts.join(found, "row", how).select("doc_id", "row", "text", "places", "marks")


def places_of(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Text number, place and mark of everything found for the texts of a batch, by text."""
    places = batch.column("places").fill_null(b"")
    counts = pc.binary_length(places).to_numpy(zero_copy_only=False).astype(np.int64) // 4
    return (np.repeat(np.arange(len(batch)), counts), joined(places, np.int32).astype(np.int64),
            joined(batch.column("marks").fill_null(b""), np.uint8))
