"""Phrases whose words stand together more often than chance, counted with broadcast tries.

A phrase can only be frequent if every shorter phrase in it is. So phrases are counted by length:
candidates are runs of words in the corpus whose parts are all frequent, and a double-array trie
of them is broadcast, with which every task walks all its text positions at once. Texts are read
twice; after that the tasks read frequent words as numbers.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import reduce
from hashlib import blake2b

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from carelens.llm.hashing import Words, mix, text_slices, value_bytes, words_of
from carelens.llm.storage import kept
from carelens.llm.trie import DoubleArrayTrie
from carelens.sources.tables import read_table

Batches = Iterator[pa.RecordBatch]

MARKS = np.zeros(256, bool)
MARKS[list(b".,;:!?\n\v\f\r")] = True
GAPS = MARKS.copy()
GAPS[list(b" \t")] = True
SLICE = 1 << 22
BUCKETS = 1 << 24
PART_BITS = 24  # the texts are stored in fewer parts than 2 to this power
COUNT_BLOCK = 1 << 12
MOST_RUNS = 400_000  # phrases in one trie
MOST_WORDS = 20_000_000  # frequent words that every task holds, 8 bytes each


def _words_by_lang(batch: pa.RecordBatch) -> tuple[Words, np.ndarray, np.ndarray]:
    """Words of a batch, the text each is in, and codes that differ between languages too."""
    words = words_of(batch.column("text"), fold_case=True, gaps=GAPS)
    text = np.repeat(np.arange(len(batch)), np.diff(words.first))
    langs = batch.column("lang").dictionary_encode()
    salts = np.array([int.from_bytes(blake2b(x.encode(), digest_size=8).digest(), "little")
                      for x in langs.dictionary.to_pylist()], np.uint64)
    return words, text, mix(words.hash ^ salts[langs.indices.to_numpy()[text]]) if len(text) else words.hash


def _spellings(words: Words, which: np.ndarray) -> pa.Array:
    start, sizes = words.start[which], words.end[which] - words.start[which]
    bounds = np.concatenate([[0], np.cumsum(sizes)])
    data = words.data[np.repeat(start - bounds[:-1], sizes) + np.arange(bounds[-1])]
    return pa.LargeStringArray.from_buffers(len(which), pa.py_buffer(bounds.astype(np.int64)), pa.py_buffer(data)).cast(pa.string())


def _count_words(batches: Batches) -> Batches:
    for batch in text_slices(batches, "text", SLICE):
        words, text, codes = _words_by_lang(batch)
        codes, first, n = np.unique(codes, return_index=True, return_counts=True)
        yield pa.RecordBatch.from_arrays(
            [batch.column("lang").take(pa.array(text[first])), _spellings(words, first), pa.array(codes.view(np.int64)), pa.array(n)],
            names=["lang", "word", "code", "n"])


def _number_words(codes) -> Callable[[Batches], Batches]:
    """A task that turns each text into the numbers of its frequent words, with 0 where a phrase ends."""

    def run(batches: Batches) -> Batches:
        known = codes.value
        for batch in text_slices(batches, "text", SLICE):
            words, text, own = _words_by_lang(batch)
            at = np.minimum(np.searchsorted(known, own), len(known) - 1)
            number = np.where(known[at] == own, at + 1, 0).astype("<i4")
            marks = np.concatenate([[0], np.cumsum(MARKS[words.data])])
            breaks = np.zeros(len(own) + 1, bool)
            breaks[1:-1] = marks[words.start[1:]] > marks[words.end[:-1]]
            breaks[words.first[1:]] = False
            place = np.arange(len(own)) + np.cumsum(breaks[:-1]) + text
            sizes = np.bincount(text, minlength=len(batch)) + np.bincount(text[breaks[:-1][: len(text)]], minlength=len(batch)) + 1
            ends = np.cumsum(sizes)
            numbers = np.zeros(ends[-1], "<i4")
            numbers[place] = number
            used = numbers != 0
            used[1:] |= numbers[:-1] != 0
            bounds = np.concatenate([[0], np.cumsum(used)])[np.concatenate([[0], ends])] * 4
            yield pa.RecordBatch.from_arrays([pa.LargeBinaryArray.from_buffers(
                pa.large_binary(), len(batch), [None, pa.py_buffer(bounds.astype(np.int64)), pa.py_buffer(numbers[used])])
                .cast(pa.binary())], names=["numbers"])

    return run


def _numbers(column: pa.Array) -> np.ndarray:
    """All numbers of a column of packed integers, one text after the other."""
    return value_bytes(column)[0].view("<i4")


def _packed(runs: np.ndarray) -> pa.Array:
    size = 4 * runs.shape[1]
    bounds = np.arange(0, size * (len(runs) + 1), size, dtype=np.int32)
    return pa.BinaryArray.from_buffers(pa.binary(), len(runs), [None, pa.py_buffer(bounds), pa.py_buffer(np.ascontiguousarray(runs, "<i4"))])


def _longer(numbers: np.ndarray, trie: DoubleArrayTrie, whole: bool) -> np.ndarray:
    """Runs, one word longer than those of ``trie``, that begin with one and, if it is whole, end with one."""
    length = trie.length + 1
    at, _ = trie.walk(numbers, np.flatnonzero(numbers))
    begins = np.zeros(len(numbers) + 1, bool)
    begins[at] = True
    at = at[begins[at + 1]] if whole else at[(at + trie.length < len(numbers))]
    runs = np.stack([numbers[at + k] for k in range(length)], axis=1) if len(at) else np.zeros((0, length), "<i4")
    return runs if whole else runs[runs[:, -1] > 0]


def _buckets_of(runs: np.ndarray, buckets: int) -> np.ndarray:
    code = np.zeros(len(runs), np.uint64)
    for k in range(runs.shape[1]):
        code = mix(code + runs[:, k].astype(np.uint64) + np.uint64(k + 1))
    return (code % np.uint64(buckets)).astype(np.int64)


def _fill_buckets(trie, whole: bool, n_buckets: int) -> Callable[[Batches], Batches]:
    """A task that counts the longer runs of each part of the texts by bucket."""

    def run(batches: Batches) -> Batches:
        for batch in batches:
            for part, rows in _by_part(batch):
                runs = _longer(_numbers(rows), trie.value, whole)
                buckets, n = np.unique(_buckets_of(runs, n_buckets), return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array(buckets.astype(np.int32)), pa.array((n << PART_BITS) + part), pa.array(n)],
                                                 names=["bucket", "best", "n"])

    return run


def _by_part(batch: pa.RecordBatch) -> Iterator[tuple[int, pa.Array]]:
    """The rows of a batch part by part; each part lies in one piece."""
    parts = batch.column("part").to_numpy()
    cuts = [0, *(np.flatnonzero(np.diff(parts)) + 1).tolist(), len(parts)]
    for a, b in zip(cuts, cuts[1:]):
        if a < b:
            yield int(parts[a]), batch.column("numbers").slice(a, b - a)


def _find_runs(trie, wanted, whole: bool, n_buckets: int) -> Callable[[Batches], Batches]:
    """A task that returns the longer runs in some buckets, each bucket's from one part or, for -1, from all."""

    def run(batches: Batches) -> Batches:
        buckets, parts = wanted.value
        for batch in batches:
            for part, rows in _by_part(batch):
                runs = _longer(_numbers(rows), trie.value, whole)
                own = _buckets_of(runs, n_buckets)
                at = np.minimum(np.searchsorted(buckets, own), len(buckets) - 1)
                runs = runs[(buckets[at] == own) & ((parts[at] == part) | (parts[at] == -1))]
                runs = runs[np.lexsort(runs.T)]
                new = np.ones(len(runs), bool)
                new[1:] = (runs[1:] != runs[:-1]).any(axis=1)
                yield pa.RecordBatch.from_arrays([_packed(runs[new])], names=["run"])

    return run


def _count_runs(trie) -> Callable[[Batches], Batches]:
    """A task that counts every run of a trie and returns the counts as blocks of a vector."""

    def run(batches: Batches) -> Batches:
        found = np.zeros(len(trie.value.base), np.int64)
        for batch in batches:
            numbers = _numbers(batch.column("numbers"))
            found += np.bincount(trie.value.walk(numbers, np.flatnonzero(numbers))[1], minlength=len(found))
        n = found[trie.value.ends]
        blocks = [(k, n[at : at + COUNT_BLOCK]) for k, at in enumerate(range(0, len(n), COUNT_BLOCK))]
        blocks = [(k, counts.tobytes()) for k, counts in blocks if counts.any()]
        yield pa.RecordBatch.from_arrays([pa.array([k for k, _ in blocks], pa.int32()), pa.array([c for _, c in blocks], pa.binary())],
                                         names=["block", "counts"])

    return run


def _add_counts(blocks: pa.Table) -> pa.Table:
    vectors = value_bytes(blocks.column("counts").combine_chunks())[0].view("<i8").reshape(len(blocks), -1)
    return pa.table({"block": blocks.column("block").slice(0, 1), "counts": pa.array([vectors.sum(axis=0).tobytes()], pa.binary())})


def _summed(blocks: DataFrame, size: int) -> np.ndarray:
    """All tasks' vectors of ``size`` counts added up, first in groups of tasks, then the groups."""
    some = F.pmod(F.spark_partition_id(), F.lit(64)).alias("tasks")
    for by in (["block", "tasks"], ["block"]):
        rows = blocks.select("block", "counts", some) if "tasks" in by else blocks
        blocks = rows.groupBy(*by).applyInArrow(_add_counts, "block int, counts binary")
    total = np.zeros(size, np.int64)
    for block, counts in blocks.collect():
        total[block * COUNT_BLOCK : (block + 1) * COUNT_BLOCK] = np.frombuffer(counts, "<i8")
    return total


def _tries(runs: DataFrame, length: int, n_words: int) -> Iterator[tuple[np.ndarray, DoubleArrayTrie, bool]]:
    """Tries of at most about MOST_RUNS runs that together hold all, and whether one holds them all."""
    parts = -(-runs.count() // MOST_RUNS)
    for part in range(parts):
        some = runs.where(F.pmod(F.xxhash64("run"), F.lit(parts)) == part).select("run").toArrow()
        found = _numbers(some.column("run").combine_chunks()).reshape(-1, length) if len(some) else np.zeros((0, length), "<i4")
        yield found, DoubleArrayTrie(found, n_words), parts == 1


def _union(frames: list[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, frames)


def _counted(texts: DataFrame, candidates: DataFrame, length: int, n_words: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Candidate runs and how often each occurs, a trie at a time."""
    for runs, trie, _ in _tries(candidates, length, n_words):
        shared = texts.sparkSession.sparkContext.broadcast(trie)
        yield runs, _summed(texts.mapInArrow(_count_runs(shared), "block int, counts binary"), len(runs))


def _frequent_runs(texts: DataFrame, shorter: DataFrame, length: int, n_words: int, least: int,
                   n_buckets: int) -> DataFrame | None:
    """Runs of ``length`` words found ``least`` times or more, with their counts.

    Runs are first counted by hashed bucket. A frequent run almost always lies in the part of the
    texts that fills its bucket most, so candidates come from there. Where the bucket's count,
    less those of its candidates, still leaves room for another frequent run, all parts are searched.
    """
    spark = texts.sparkSession
    frequent = []
    for _, trie, whole in _tries(shorter, length - 1, n_words):
        shared = spark.sparkContext.broadcast(trie)
        full = (texts.mapInArrow(_fill_buckets(shared, whole, n_buckets), "bucket int, best long, n long").groupBy("bucket")
                .agg(F.sum("n").alias("n"), F.max("best").alias("best")).where(F.col("n") >= least).toArrow().sort_by("bucket"))
        buckets, room = full.column("bucket").to_numpy(), full.column("n").to_numpy().copy()
        parts = full.column("best").to_numpy() & ((1 << PART_BITS) - 1)
        for parts in (parts, np.full(len(parts), -1)):
            some = room >= least
            if not some.any():
                break
            wanted = spark.sparkContext.broadcast((buckets[some], parts[some]))
            found = kept(texts.mapInArrow(_find_runs(shared, wanted, whole, n_buckets), "run binary").distinct(), "phrase-candidates")
            if frequent:
                found = found.join(_union(frequent), "run", "left_anti")
            for runs, n in _counted(texts, found, length, n_words):
                np.subtract.at(room, np.searchsorted(buckets, _buckets_of(runs, n_buckets)), n)
                rows = pa.table({"run": _packed(runs[n >= least]), "n": n[n >= least]})
                frequent.append(spark.createDataFrame(rows, "run binary, n long"))
    return kept(_union(frequent), "phrases") if frequent else None


def collocations(docs: DataFrame, longest: int = 5, least: int = 100, absorbed_percent: int = 100,
                 buckets: int = BUCKETS) -> DataFrame:
    """Frequent phrases of 2 to ``longest`` words per language, with how strongly they hold together.

    Words are lower-cased in A to Z and parted by spaces and tabs; a phrase does not pass one of
    ``.,;:!?`` or a line break. ``a`` counts a phrase's occurrences, overlapping ones too; only
    phrases with ``least`` or more are returned. Of all ways to cut it in two, with l and r
    occurrences of the parts, the one with the lowest 1000 * a * n / (l * r), rounded down, gives
    ``score``; n counts all words of the language. A phrase is dropped if a longer one that
    contains it has at least ``absorbed_percent`` % of its occurrences.

    Returns lang, phrase, a, l, r, n and score. A null language is ``und``; null and empty texts
    hold no phrase; repeated rows count each time; other columns are ignored. Runs of words are
    first counted in ``buckets`` hashed buckets, which rules out most rare ones; a corpus so
    large that every bucket fills up has more candidates, in more tries, but the same result.
    ``least`` must leave no more than MOST_WORDS frequent words.
    """
    spark = docs.sparkSession
    rows = docs.select(F.coalesce("lang", F.lit("und")).alias("lang"), F.coalesce("text", F.lit("")).alias("text"))
    counts = kept(rows.mapInArrow(_count_words, "lang string, word string, code long, n long")
                  .groupBy("lang", "word", "code").agg(F.sum("n").alias("n")), "word-counts")
    frequent = counts.where(F.col("n") >= least)
    if (n_frequent := frequent.count()) > MOST_WORDS:
        raise ValueError(f"{n_frequent} words occur {least} times or more; ask for more occurrences")
    words = frequent.toArrow()
    words = words.take(pa.array(np.argsort(words.column("code").to_numpy().view(np.uint64))))
    codes = words.column("code").to_numpy().view(np.uint64)
    numbers = np.arange(1, len(words) + 1, dtype="<i4")[:, None]
    words = kept(spark.createDataFrame(pa.table({"run": _packed(numbers), "lang": words.column("lang"), "word": words.column("word"),
                                                 "n": words.column("n")}), "run binary, lang string, word string, n long"), "words")
    found = []
    if len(codes):
        texts = kept(rows.mapInArrow(_number_words(spark.sparkContext.broadcast(codes)), "numbers binary")
                     .withColumn("part", F.spark_partition_id()), "numbered-words")
        shorter = words.select("run", "n")
        for length in range(2, longest + 1):
            shorter = _frequent_runs(texts, shorter, length, len(codes) + 1, least, buckets)
            if shorter is None:
                break
            found.append(shorter)
    phrases = _union(found) if found else words.select("run", "n").where("false")
    return _scored(phrases, words, counts.groupBy("lang").agg(F.sum("n").alias("n")), absorbed_percent)


def _part(start: int | str, length: int | str) -> Column:
    """``length`` words of a packed run, from word ``start`` on."""
    return F.expr(f"substring(run, 4 * {start} + 1, 4 * {length})")


def _scored(phrases: DataFrame, words: DataFrame, totals: DataFrame, absorbed_percent: int) -> DataFrame:
    size = (F.octet_length("run") / 4).cast("int")
    inner = (phrases.withColumn("size", size).where("size > 2")
             .select("run", "n", "size", F.explode(F.sequence(F.lit(2), F.col("size") - 1)).alias("length"))
             .select("run", "n", "length", F.explode(F.sequence(F.lit(0), F.col("size") - F.col("length"))).alias("start"))
             .groupBy(_part("start", "length").alias("run")).agg(F.max("n").alias("longer")))
    apart = (phrases.join(inner, "run", "left")
             .where(F.coalesce(F.col("longer") * 100 < F.col("n") * absorbed_percent, F.lit(True)))
             .select("run", F.col("n").alias("a"), size.alias("size")))
    counts = phrases.select("run", "n").unionByName(words.select("run", "n"))
    first, rest = (counts.select(F.col("run").alias(f"{c}_run"), F.col("n").alias(c)) for c in "lr")
    lang = words.select(F.col("run").alias("word_run"), "lang").join(F.broadcast(totals), "lang")
    cuts = (apart.join(lang, _part(0, 1) == F.col("word_run"))
            .select("run", "lang", "a", "n", "size", F.explode(F.sequence(F.lit(1), F.col("size") - 1)).alias("cut"))
            .join(first, _part(0, "cut") == F.col("l_run")).join(rest, _part("cut", "size") == F.col("r_run")))
    exact = "(cast(1000 * a as decimal(20)) * cast(n as decimal(17))) div (cast(l as decimal(19)) * cast(r as decimal(18)))"
    lowest = (cuts.withColumn("score", F.expr(exact)).groupBy("run", "lang", "a", "n", "size")
              .agg(F.min(F.struct("score", "cut", "l", "r")).alias("least")))
    spelled = (apart.select("run", F.posexplode(F.sequence(F.lit(0), F.col("size") - 1)).alias("place", "_"))
               .join(words.select(F.col("run").alias("word_run"), "word"), _part("place", 1) == F.col("word_run"))
               .groupBy("run").agg(F.array_sort(F.collect_list(F.struct("place", "word"))).alias("words"))
               .select("run", F.array_join(F.col("words.word"), " ").alias("phrase")))
    return lowest.join(spelled, "run").select("lang", "phrase", "a", "least.l", "least.r", "n", "least.score")


def strongest_collocations(spark: SparkSession, root: str, most: int = 2000) -> DataFrame:
    """The ``most`` strongest phrases of each language of the documents, with their rank."""
    best = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    found = collocations(read_table(spark, root, "documents")).withColumn("rank", F.row_number().over(best))
    return found.where(F.col("rank") <= most).select("lang", "rank", "phrase", "a", "l", "r", "n", "score")
