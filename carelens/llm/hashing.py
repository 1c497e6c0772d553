"""64-bit hashes of words and word runs, computed with numpy over whole Arrow columns.

A word is a maximal run of bytes other than space and the control characters 9 to 13. The
functions work on the UTF-8 buffer of a column, so no Python string is made per word, and in
blocks, so memory follows the batch and not the longest text. Two different runs share a hash
with a chance of about 2^-64.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BLOCK = 1 << 20
_BASE = 0x9E3779B97F4A7C15
_UNBASE = pow(_BASE, -1, 1 << 64)
_BYTE_VALUE = np.random.default_rng(7).integers(1, 1 << 63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_SPACE = np.zeros(256, bool)
_SPACE[[32, *range(9, 14)]] = True


class Words(NamedTuple):
    """Words of a text column: byte bounds in ``data``, hashes, and each text's first word."""

    data: np.ndarray
    start: np.ndarray
    end: np.ndarray
    hash: np.ndarray
    first: np.ndarray  # one more entry than texts: text i has words first[i]:first[i + 1]


def text_slices(batches: Iterator[pa.RecordBatch], column: str, most: int = 1 << 21) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of about ``most`` bytes of text, or one longer text."""
    for batch in batches:
        sizes = pc.binary_length(batch.column(column)).fill_null(0).to_numpy(zero_copy_only=False)
        ends, at = np.cumsum(sizes), 0
        while at < len(batch):
            to = max(at + 1, int(np.searchsorted(ends, (ends[at - 1] if at else 0) + most, side="right")))
            yield batch.slice(at, to - at)
            at = to


def text_buffer(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes of a string column and the bounds of its texts; a null text is empty."""
    return value_bytes(column.cast(pa.large_string()).fill_null(""))


def value_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a string or binary column without nulls, and the bounds of its values."""
    if len(column) == 0:
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    column = column.cast(pa.large_binary())
    _, offsets, data = column.buffers()
    bounds = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1]
    values = np.frombuffer(data, np.uint8)[bounds[0] : bounds[-1]] if data else np.zeros(0, np.uint8)
    return values, bounds - bounds[0]


def mix(values: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits."""
    values = values ^ (values >> np.uint64(31))
    values = values * np.uint64(0xBF58476D1CE4E5B9)
    values ^= values >> np.uint64(29)
    values *= np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(32))


def powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, np.uint64)
    out[:1] = 1
    return np.multiply.accumulate(out)


def prefix_hashes(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Arrays p and u such that (p[e] - p[s]) * u[s] identifies the bytes s:e."""
    p = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_BYTE_VALUE[data] * powers(_BASE, len(data)), out=p[1:])
    return p, powers(_UNBASE, len(data) + 1)


def words_of(column: pa.Array, fold_case: bool = False, gaps: np.ndarray = _SPACE) -> Words:
    """Words of every text. ``fold_case`` lower-cases the letters A to Z first.

    ``gaps`` marks which of the 256 byte values part words.
    """
    data, bounds = text_buffer(column)
    if fold_case:
        data = np.where((data >= 65) & (data <= 90), data + 32, data).astype(np.uint8)
    gap = gaps[data]
    begins = ~gap
    begins[1:] &= gap[:-1]
    inner = bounds[:-1][bounds[:-1] < bounds[1:]]
    begins[inner] = ~gap[inner]
    ends = ~gap
    ends[:-1] &= gap[1:]
    ends[inner[1:] - 1] = ~gap[inner[1:] - 1]
    start, end = np.flatnonzero(begins), np.flatnonzero(ends) + 1
    out = np.empty(len(start), np.uint64)
    at = 0
    while at < len(start):
        to = max(at + 1, int(np.searchsorted(end, start[at] + BLOCK, side="right")))
        low = start[at]
        p, unshift = prefix_hashes(data[low : end[to - 1]])
        s, e = start[at:to] - low, end[at:to] - low
        out[at:to] = mix((p[e] - p[s]) * unshift[s])
        at = to
    return Words(data, start, end, out, np.searchsorted(start, bounds))


def run_hashes(hashes: np.ndarray, length: int) -> np.ndarray:
    """Hash of the ``length`` consecutive words from each word on, where that many follow."""
    n = len(hashes) - length + 1
    if n <= 0:
        return np.zeros(0, np.uint64)
    out = np.zeros(n, np.uint64)
    for k in range(length):
        out *= np.uint64(_BASE)
        out += hashes[k : k + n]
    return mix(out)


def run_starts(first: np.ndarray, length: int) -> np.ndarray:
    """For each text, how many word runs of ``length`` start in it."""
    return np.maximum(np.diff(first) - length + 1, 0)
