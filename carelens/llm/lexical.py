"""Ranked search of texts by weighted words, reading postings from the highest impact down.

The words of all texts that queries ask for are kept as short lists per document. Every task then
takes documents in blocks, sorts a block's postings by impact, and reads them for all queries
until each query's best documents and their scores are certain.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from carelens.llm.hashing import text_slices, words_of
from carelens.llm.storage import kept
from carelens.sources.tables import read_table

Batches = Iterator[pa.RecordBatch]

# Letters and digits of ASCII, and every byte of other characters, make terms.
GAPS = np.ones(256, bool)
GAPS[[*range(0x30, 0x3A), *range(0x41, 0x5B), *range(0x61, 0x7B), *range(0x80, 0x100)]] = False
QUERY_BLOCK = 2000  # queries searched at once
FIRST_READ, READ_ON = 0.5, 0.5  # share of the highest impact read first, and by which it falls


def _terms(batches: Batches) -> Batches:
    """The distinct terms of each query, as hashes."""
    for batch in batches:
        words = words_of(batch.column("text"), fold_case=True, gaps=GAPS)
        query = np.repeat(np.arange(len(batch)), np.diff(words.first))
        yield pa.RecordBatch.from_arrays([batch.column("query").take(pa.array(query)), pa.array(words.hash.view(np.int64))],
                                         names=["query", "term"])


def _postings(wanted) -> Callable[[Batches], Batches]:
    """A task that keeps each document's length and its counts of the wanted terms."""

    def run(batches: Batches) -> Batches:
        known = wanted.value
        for batch in text_slices(batches, "text", 1 << 22):
            words = words_of(batch.column("text"), fold_case=True, gaps=GAPS)
            doc = np.repeat(np.arange(len(batch)), np.diff(words.first))
            at = np.minimum(np.searchsorted(known, words.hash), len(known) - 1)
            hit = known[at] == words.hash
            pairs, tf = np.unique(doc[hit] * len(known) + at[hit], return_counts=True)
            bounds = np.searchsorted(pairs, np.arange(len(batch) + 1) * len(known)).astype(np.int32)
            lists = [pa.ListArray.from_arrays(pa.array(bounds), pa.array(values.astype(np.int32))) for values in (pairs % len(known), tf)]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(np.diff(words.first)), *lists],
                                             names=["doc_id", "n", "terms", "counts"])

    return run


class Block:
    """Postings of some documents: per term, documents by falling impact."""

    def __init__(self, batch: pa.RecordBatch, weights: np.ndarray, n_docs: int, n_terms: int):
        lengths, each = np.unique(batch.column("n").to_numpy(), return_inverse=True)
        m = np.array([50 + 50 * n * n_docs // max(n_terms, 1) for n in lengths.tolist()], np.int64)[each]
        terms, counts = batch.column("terms"), batch.column("counts")
        sizes = np.diff(terms.offsets.to_numpy())
        doc = np.repeat(np.arange(len(batch)), sizes)
        term, tf = terms.flatten().to_numpy(), counts.flatten().to_numpy().astype(np.int64)
        impact = weights[term] * (1_000_000_000 * tf // (1000 * tf + 20 * m[doc]))
        order = np.lexsort((-impact, term))
        self.doc, self.impact = doc[order], impact[order]
        self.first = np.searchsorted(term[order], np.arange(len(weights) + 1))
        self.size = len(batch)
        ids = batch.column("doc_id")
        self.rank = np.empty(len(batch), np.int64)
        self.rank[pc.array_sort_indices(ids, null_placement="at_start").to_numpy()] = np.arange(len(batch))

    def best(self, terms: np.ndarray, most: int) -> tuple[np.ndarray, np.ndarray]:
        """The ``most`` documents of highest score above 0 for a query, and their scores.

        All lists are read down to one impact, then on to a lower one. What a document has so far
        is its lowest possible score; each of its terms not seen yet can add at most the impact
        reached, or the highest of that list. Documents that cannot come among the best are set
        aside; reading ends when nothing unread can change a remaining document.
        """
        low, seen = np.zeros(self.size, np.int64), np.zeros(self.size, np.int64)
        lists = [(self.first[t], self.first[t], self.first[t + 1]) for t in terms
                 if self.first[t] < self.first[t + 1] and self.impact[self.first[t]] > 0]
        reached = int(max((self.impact[first] for first, _, _ in lists), default=0) * FIRST_READ)
        open_docs = np.ones(self.size, bool)
        while lists:
            unread, most_left = [], 0
            for first, at, end in lists:
                to = at + int(np.searchsorted(-self.impact[at:end], -reached, side="right"))
                low[self.doc[at:to]] += self.impact[at:to]
                if to < end:
                    seen[self.doc[at:to]] += 1
                    unread.append((first, to, end))
                    most_left += min(int(self.impact[first]), reached)
                else:
                    seen[self.doc[first:at]] -= 1
            lists = unread
            high = low + most_left - reached * seen
            if self.size > most:
                bar = np.partition(low, self.size - most)[self.size - most]
                open_docs &= high >= bar
            if not (open_docs & (high > low)).any():
                break
            reached = int(reached * READ_ON)
        found = np.flatnonzero(open_docs & (low > 0))
        found = found[np.lexsort((self.rank[found], -low[found]))[:most]]
        return found, low[found]


def _search(queries, n_docs: int, n_terms: int, most: int) -> Callable[[Batches], Batches]:
    def run(batches: Batches) -> Batches:
        names, terms, weights = queries.value
        for batch in batches:
            block = Block(batch, weights, n_docs, n_terms)
            found = [block.best(t, most) for t in terms]
            query = np.repeat(names, [len(docs) for docs, _ in found])
            docs, scores = (np.concatenate([f[k] for f in found]) for k in (0, 1))
            yield pa.RecordBatch.from_arrays([pa.array(query), batch.column("doc_id").take(pa.array(docs)), pa.array(scores)],
                                             names=["query", "doc_id", "score"])

    return run


def ranked_documents(docs: DataFrame, queries: DataFrame, most: int = 50) -> DataFrame:
    """The ``most`` documents that answer each query best, with whole-number scores.

    Terms are runs of ASCII letters and digits and of other characters, lower-cased in A to Z.
    With N documents that have terms, L terms in all of them and df documents that hold a term,
    its weight is floor(1000 * ln((2N + 2) / (2df + 1))). A document with n terms has
    m = 50 + 50 * n * N div L, and a term found tf times in it adds
    weight * (10^9 * tf div (1000 * tf + 20 * m)). Each query term counts once.

    ``docs`` has doc_id and text, ``queries`` item_id and text. Returns item_id, rank from 1,
    doc_id and score, highest first and equal scores by doc_id, null first. Documents without a
    query term have no score and are left out, so null and empty texts never appear. Repeated
    documents and repeated queries are each ranked. Other columns are ignored. Queries are
    searched QUERY_BLOCK at a time, so what every task holds doesn't grow with their number.
    """
    spark = docs.sparkSession
    asked = kept(queries.select("item_id", "text").withColumn("query", F.monotonically_increasing_id()), "queries")
    terms = kept(asked.select("query", "text").mapInArrow(_terms, "query long, term long").distinct(), "query-terms")
    texts = docs.select("doc_id", "text")
    found = None
    blocks = -(-asked.count() // QUERY_BLOCK)
    for block in range(blocks):
        rows = terms.where(F.pmod(F.xxhash64("query"), F.lit(blocks)) == block).toArrow()
        if len(rows):
            some = _best_of_block(spark, texts, rows, most)
            found = some if found is None else found.unionByName(some)
    if found is None:
        found = spark.createDataFrame([], "query long, doc_id long, score long")
    order = Window.partitionBy("query").orderBy(F.desc("score"), "doc_id")
    best = found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= most)
    return best.join(asked, "query").select("item_id", "rank", "doc_id", "score")


def _best_of_block(spark: SparkSession, texts: DataFrame, rows: pa.Table, most: int) -> DataFrame:
    """The best documents of every block of postings for the queries whose terms are ``rows``."""
    wanted, place = np.unique(rows.column("term").to_numpy().view(np.uint64), return_inverse=True)
    postings = kept(texts.mapInArrow(_postings(spark.sparkContext.broadcast(wanted)),
                                     "doc_id long, n long, terms array<int>, counts array<int>"), "postings")
    n_docs, n_terms = postings.agg(F.count_if(F.col("n") > 0), F.coalesce(F.sum("n"), F.lit(0))).first()
    held = postings.select(F.explode("terms").alias("term")).groupBy("term").agg(F.count("*").alias("df")).toArrow()
    df = np.zeros(len(wanted), np.int64)
    df[held.column("term").to_numpy()] = held.column("df").to_numpy()
    weights = np.array([math.floor(1000 * math.log((2 * n_docs + 2) / (2 * d + 1))) for d in df.tolist()], np.int64)
    query = rows.column("query").to_numpy()
    order = np.argsort(query, kind="stable")
    names, first = np.unique(query[order], return_index=True)
    shared = spark.sparkContext.broadcast((names, np.split(place[order], first[1:]), weights))
    return postings.mapInArrow(_search(shared, n_docs, n_terms, most), "query long, doc_id long, score long")


def benchmark_search(spark: SparkSession, root: str) -> DataFrame:
    """The 50 documents that answer each benchmark item best."""
    return ranked_documents(read_table(spark, root, "documents"), read_table(spark, root, "benchmark"))
