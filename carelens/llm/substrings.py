"""Remove byte strings that occur more than once, by comparing hashes of growing length."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from carelens.llm.hashing import mix, prefix_hashes, text_buffer, text_slices
from carelens.llm.meeting import Keys, answered, meet, places_of, with_row
from carelens.sources.tables import read_table

LENGTH = 400
REACH = 64
GRAM = 16
WHOLE, OPEN = 1, 2

KEPT = "doc_id long, n_bytes long, n_removed long, n_spans long, kept_sha256 string, kept_bytes binary"


class Bytes(NamedTuple):
    """Texts as one byte array, with what names any of its strings."""

    data: np.ndarray
    bounds: np.ndarray
    sums: np.ndarray
    unshift: np.ndarray

    def names(self, at: np.ndarray, length: int) -> np.ndarray:
        """Equal for equal strings of ``length`` bytes."""
        return mix((self.sums[at + length] - self.sums[at]) * self.unshift[at])


def _bytes(column: pa.Array) -> Bytes:
    data, bounds = text_buffer(column)
    return Bytes(data, bounds, *prefix_hashes(data))


def _anchors(texts: Bytes, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For each byte: the name of its ``GRAM``, the least such name in the ``REACH`` bytes from it
    on (0 where no string of ``length`` fits), and the largest of those that reach it."""
    n = len(texts.data)
    grams = np.full(n, np.iinfo(np.uint64).max, np.uint64)
    if n >= GRAM:
        grams[: n - GRAM + 1] = texts.names(np.arange(n - GRAM + 1), GRAM)
    least = grams.copy()
    for step in (1 << np.arange(REACH.bit_length() - 1)).tolist():
        np.minimum(least[:-step], least[step:], out=least[:-step])
    least[np.arange(n) + length > np.repeat(texts.bounds[1:], np.diff(texts.bounds))] = 0
    most = least.copy()
    for step in (1 << np.arange(REACH.bit_length() - 1)).tolist():
        np.maximum(most[step:], most[:-step], out=most[step:])
    return grams, least, most


def _groups(*keys: np.ndarray) -> np.ndarray:
    """Where a new combination of sorted keys begins."""
    new = np.zeros(len(keys[0]), bool)
    new[:1] = True
    for k in keys:
        new[1:] |= k[1:] != k[:-1]
    return np.flatnonzero(new)


def drop_repeated_strings(docs: DataFrame, length: int = LENGTH) -> DataFrame:
    """Remove each byte that lies in a ``length``-byte string which also starts anywhere else.

    Only positions that content picks are compared, about one in 32: the least 16-byte gram among
    the first 64 of a string stands for it, and equal strings choose alike. A position is named by
    a hash of the bytes that follow it, and drops out if its name is unique. Those left are named
    again by about twice as many bytes, which is what every ``length``-byte string around the
    position has in common.

    An exact step settles the edges: if the whole surroundings of a position recur, so do all
    strings it stands for; where they differ, its strings are compared one by one, against one
    representative of each set of equal surroundings.

    Returns doc_id, n_bytes, n_removed, n_spans (maximal removed runs), kept_sha256 and
    kept_bytes, which may hold parts of characters. A null text is empty. Repeated rows repeat
    each other's text, with or without doc_id. Other columns are ignored.
    """
    if length < 4 * REACH:
        raise ValueError(f"length must be at least {4 * REACH}")
    core = length - REACH + 1
    half = core // 2

    def first_ranks(batch: pa.RecordBatch) -> Keys:
        texts = _bytes(batch.column("text"))
        grams, _, most = _anchors(texts, length)
        at = np.flatnonzero(grams == most)
        text_of = np.searchsorted(texts.bounds, at, side="right") - 1
        names = texts.names(at, half)
        return Keys(text_of, names, names, at - texts.bounds[text_of])

    def repeated(_: np.ndarray, __: np.ndarray, keys: np.ndarray, ___: np.ndarray) -> np.ndarray:
        order = np.argsort(keys)
        first = _groups(keys[order])
        sizes = np.diff(first, append=len(keys))
        marks = np.empty(len(keys), np.uint8)
        marks[order] = np.repeat(sizes > 1, sizes)
        return marks

    def doubled_ranks(batch: pa.RecordBatch) -> Keys:
        texts = _bytes(batch.column("text"))
        text_of, places, _ = places_of(batch)
        at = texts.bounds[text_of] + places
        pairs = mix(texts.names(at, half) + np.uint64(3) * texts.names(at + half, core - half))
        around = np.zeros(len(at), np.uint64)  # 0 where the text ends within the surroundings
        fits = (places >= REACH - 1) & (at + length <= texts.bounds[text_of + 1])
        around[fits] = texts.names(at[fits] - REACH + 1, length + REACH - 1)
        return Keys(text_of, pairs, around, places)

    def compare(_: np.ndarray, pairs: np.ndarray, around: np.ndarray, __: np.ndarray) -> np.ndarray:
        order = np.lexsort((around, pairs))
        pairs, around = pairs[order], around[order]
        same = _groups(pairs, around)
        sizes = np.diff(same, append=len(pairs))
        cut_off = around == 0
        marked = np.where(np.repeat(sizes > 1, sizes) & ~cut_off, WHOLE, 0)
        ranks = _groups(pairs[same])
        kinds = np.diff(ranks, append=len(same))
        differ = np.repeat(kinds > 1, kinds) | cut_off[same] & (sizes > 1)
        marked[same[differ]] |= OPEN
        marked[cut_off & np.repeat(differ, sizes)] |= OPEN
        marks = np.empty(len(pairs), np.uint8)
        marks[order] = marked
        return marks

    def strings(batch: pa.RecordBatch) -> Keys:
        texts = _bytes(batch.column("text"))
        text_of, places, marks = places_of(batch)
        grams, least, _ = _anchors(texts, length)
        at = (texts.bounds[text_of] + places)[marks & OPEN > 0]
        starts = (at[:, None] - np.arange(REACH)).ravel()
        owner = np.repeat(at, REACH)
        inside = starts >= np.repeat(texts.bounds[text_of[marks & OPEN > 0]], REACH)
        starts = np.unique(starts[inside & (least[starts] == grams[owner])])
        owners = np.searchsorted(texts.bounds, starts, side="right") - 1
        whole = marks & WHOLE > 0
        names = np.concatenate([np.zeros(whole.sum(), np.uint64), texts.names(starts, length)])
        route = np.concatenate([mix(places[whole].astype(np.uint64)), names[whole.sum() :]])
        text = np.concatenate([text_of[whole], owners])
        place = np.concatenate([places[whole], starts - texts.bounds[owners]])
        order = np.argsort(text, kind="stable")
        return Keys(text[order], route[order], names[order], place[order])

    def settle(ids: np.ndarray, route: np.ndarray, keys: np.ndarray, places: np.ndarray) -> np.ndarray:
        return np.where(keys == 0, WHOLE, OPEN * repeated(ids, route, keys, places))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, "text"):
            data, bounds = text_buffer(batch.column("text"))
            text_of, places, marks = places_of(batch)
            at, edge = bounds[text_of] + places, np.zeros(len(data) + 1, np.int64)
            np.add.at(edge, at - np.where(marks & WHOLE, REACH - 1, 0), 1)
            np.add.at(edge, at + length, -1)
            gone, rows = np.cumsum(edge[:-1]) > 0, []
            for a, b in zip(bounds[:-1].tolist(), bounds[1:].tolist()):
                own = gone[a:b]
                left = data[a:b][~own].tobytes()
                spans = int(own[:1].sum() + (own[1:] & ~own[:-1]).sum())
                rows.append((b - a, b - a - len(left), spans, hashlib.sha256(left).hexdigest(), left))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *(pa.array(c) for c in zip(*rows))],
                                             names=[c.split()[0] for c in KEPT.split(", ")])

    texts = with_row(docs)
    ranked = meet(texts, first_ranks, repeated)
    doubled = meet(answered(texts, ranked), doubled_ranks, compare)
    found = meet(answered(texts, doubled), strings, settle)
    return answered(texts, found, "left").mapInArrow(cut, KEPT)


def unrepeated_bytes(spark: SparkSession, root: str) -> DataFrame:
    """What is left of every document once 400-byte strings that recur are removed."""
    return drop_repeated_strings(read_table(spark, root, "documents")).drop("kept_bytes")
