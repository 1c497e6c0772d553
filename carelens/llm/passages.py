"""Remove word passages that an earlier document holds, by sorting hashed passages in groups."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from carelens.llm.hashing import Words, run_hashes, text_slices, words_of
from carelens.llm.meeting import Keys, answered, meet, places_of, with_row
from carelens.sources.tables import read_table

LENGTH = 13
PREFIX = 7
GROUP = 50_000

KEPT = "doc_id long, n_words long, n_removed long, kept_sha256 string, kept_text string"


def _suffixes(words: Words, length: int, prefix: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Of each word's suffix: its text, whether it is long enough, its prefix, and the least
    prefix among the suffixes that begin in its first ``length - prefix + 1`` words."""
    n, steps = len(words.hash), length - prefix + 1
    text_of = np.repeat(np.arange(len(words.first) - 1), np.diff(words.first))
    long_enough = np.arange(n) + length <= words.first[1:][text_of]
    heads = np.zeros(n + steps, np.uint64)
    heads[: max(0, n - prefix + 1)] = run_hashes(words.hash, prefix)
    least = heads[:n].copy()
    for k in range(1, steps):
        np.minimum(least, heads[k : k + n], out=least)
    return text_of, long_enough, heads, least


def drop_seen_passages(docs: DataFrame, length: int = LENGTH, prefix: int = PREFIX, group: int = GROUP) -> DataFrame:
    """Remove each word that lies in a ``length``-word passage which starts in a smaller doc_id.

    First runs of ``prefix`` words are counted, at one place in four or so: of the runs that begin
    in the first words of a passage, the one with the least hash stands for it, and equal passages
    choose alike. Passages whose run is in one document only can't recur and are dropped. The
    others are hashed whole and meet by their run, or by their own hash if over ``group`` places
    share the run. Each part is sorted, and of equal passages those outside the smallest doc_id
    are marked.

    Returns doc_id, n_words, n_removed, kept_sha256 and kept_text (words joined by one space).
    A null text has no words. Rows that share a doc_id never take words from each other; a
    missing doc_id counts as the largest. Other columns are ignored.
    """
    steps = length - prefix + 1

    def heads_of(batch: pa.RecordBatch) -> Keys:
        words = words_of(batch.column("text"))
        text_of, long_enough, heads, least = _suffixes(words, length, prefix)
        chosen, n = np.zeros(len(heads), bool), len(least)
        for k in range(steps):
            chosen[k : k + n] |= long_enough & (heads[k : k + n] == least)
        at = np.flatnonzero(chosen)
        return Keys(text_of[at], heads[at], heads[at], at - words.first[text_of[at]])

    def count_prefixes(ids: np.ndarray, _: np.ndarray, keys: np.ndarray, __: np.ndarray) -> np.ndarray:
        order = np.lexsort((ids, keys))
        keys, ids = keys[order], ids[order]
        first = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]])) if len(keys) else np.zeros(0, np.int64)
        sizes = np.diff(first, append=len(keys))
        shared = ids[first] != ids[first + sizes - 1]
        marks = np.empty(len(keys), np.uint8)
        marks[order] = np.repeat(np.where(shared, np.where(sizes > group, 2, 1), 0), sizes)
        return marks

    def passages_of(batch: pa.RecordBatch) -> Keys:
        words = words_of(batch.column("text"))
        text_of, long_enough, heads, least = _suffixes(words, length, prefix)
        texts, places, marks = places_of(batch)
        state, n = np.zeros(len(heads), np.uint8), len(least)
        state[words.first[texts] + places] = marks
        own = np.zeros(n, np.uint8)
        for k in range(steps):
            np.maximum(own, np.where(heads[k : k + n] == least, state[k : k + n], 0), out=own)
        at = np.flatnonzero(long_enough & (own > 0))
        whole = run_hashes(words.hash, length)[at]
        return Keys(text_of[at], np.where(own[at] == 2, whole, least[at]), whole, at - words.first[text_of[at]])

    def repeats(ids: np.ndarray, route: np.ndarray, keys: np.ndarray, _: np.ndarray) -> np.ndarray:
        order = np.lexsort((ids, keys, route))
        keys, ids = keys[order], ids[order]
        first = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]])) if len(keys) else np.zeros(0, np.int64)
        marks = np.empty(len(keys), np.uint8)
        marks[order] = ids > np.repeat(ids[first], np.diff(first, append=len(keys)))
        return marks

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, "text"):
            texts, places, _ = places_of(batch)
            bounds, rows = np.searchsorted(texts, np.arange(len(batch) + 1)), []
            for i, text in enumerate(batch.column("text").cast(pa.binary()).fill_null(b"").to_pylist()):
                words, own = text.split(), places[bounds[i] : bounds[i + 1]]
                kept = words
                if len(own):
                    edge = np.zeros(len(words) + 1, np.int64)
                    np.add.at(edge, own, 1)
                    np.add.at(edge, own + length, -1)
                    kept = list(compress(words, (np.cumsum(edge[:-1]) == 0).tolist()))
                left = b" ".join(kept)
                rows.append((len(words), len(words) - len(kept), hashlib.sha256(left).hexdigest(), left))
            n, removed, digest, left = zip(*rows)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(n), pa.array(removed), pa.array(digest),
                                              pa.array(left, pa.binary()).cast(pa.string())],
                                             names=[c.split()[0] for c in KEPT.split(", ")])

    texts = with_row(docs)
    prefixes = meet(texts, heads_of, count_prefixes)
    seen = meet(answered(texts, prefixes), passages_of, repeats)
    return answered(texts, seen, "left").mapInArrow(cut, KEPT)


def unseen_words(spark: SparkSession, root: str) -> DataFrame:
    """What is left of every document once passages of earlier documents are removed."""
    return drop_seen_passages(read_table(spark, root, "documents")).drop("kept_text")
