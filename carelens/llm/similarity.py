"""Join of documents by the Jaccard similarity of their word n-grams."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carelens.llm.components import connected
from carelens.llm.hashing import mix, run_hashes, run_starts, text_slices, value_bytes, words_of
from carelens.llm.storage import kept
from carelens.sources.tables import read_table

SAMPLED_DOCS = 4000
COMMON_GRAMS = 100_000
BLOCK_SETS = 1024
BLOCK_GRAMS = 2048
RANGE_GRAMS = 1 << 18
SLICE = 1 << 19
SET_GRAMS = 2048
STRIPE = 64
GROUP_ROWS = 1 << 14


def gram_sets(text: pa.Array, words: int) -> list[np.ndarray]:
    """Sorted distinct hashes of each text's ``words``-word shingles.

    A shorter text has its whole word sequence as its one shingle; a text without words has none.
    """
    found = words_of(text, fold_case=True)
    grams, counts, sets = run_hashes(found.hash, words), run_starts(found.first, words), []
    for at, end, n in zip(found.first[:-1].tolist(), found.first[1:].tolist(), counts.tolist()):
        sets.append(np.unique(grams[at : at + n]) if n else run_hashes(found.hash[at:end], end - at) if end > at
                    else np.zeros(0, np.uint64))
    return sets


def set_ids(sets: list[np.ndarray]) -> list[int]:
    """A number for each set that equal sets share."""
    return [int(mix(mix(s).sum(keepdims=True) + np.uint64(len(s))).view(np.int64)[0]) if len(s) else 0 for s in sets]


def _common_grams(docs: DataFrame, words: int) -> np.ndarray:
    """Shingles found often in a sample of about ``SAMPLED_DOCS`` texts, rarest first.

    They are looked at last in each document. Any order gives the same links; this one keeps
    lists of documents that share a shingle short.
    """
    def grams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, "text", SLICE):
            found = np.concatenate(gram_sets(batch.column("text"), words)).view(np.int64)
            yield pa.RecordBatch.from_arrays([pa.array(found)], names=["gram"])

    share = min(1.0, SAMPLED_DOCS / max(1, docs.count()))
    sample = docs.select("text").where(F.pmod(F.xxhash64("text", "doc_id"), F.lit(1 << 20)) < int(share * (1 << 20)))
    top = (sample.mapInArrow(grams, "gram long").groupBy("gram").count().where("count >= 8")
           .orderBy(F.desc("count"), "gram").limit(COMMON_GRAMS).collect())
    return np.array([r.gram for r in reversed(top)], np.int64).view(np.uint64)


def _stored_sets(column: pa.ChunkedArray) -> list[np.ndarray]:
    """The sets of a column of packed grams, read where they lie and not copied."""
    sets = []
    for chunk in column.chunks:
        values, bounds = value_bytes(chunk)
        sets += [values[low:high].view(np.uint64) for low, high in zip(bounds[:-1].tolist(), bounds[1:].tolist())]
    return sets


def _reaches(overlap: np.ndarray, own: np.ndarray, sizes: np.ndarray, percent: int) -> np.ndarray:
    """Where an overlap of sets sized ``own`` with sets of ``sizes`` makes them similar enough."""
    return (100 + percent) * overlap.astype(np.int64) >= percent * (own[:, None] + sizes[None, :])


def _block_links(grams: list[np.ndarray], ids: np.ndarray, percent: int) -> list[tuple[int, int]]:
    """Links that join the similar sets of one block, from its sparse incidence product.

    Sets are sorted, so the block is read in ranges of about ``RANGE_GRAMS`` grams. Overlaps are
    summed over column blocks of grams that at least two sets hold. A pair stays if its overlap
    reaches the bound that the two sizes set.
    """
    sizes = np.array([len(g) for g in grams])
    overlap = np.zeros((len(grams), len(grams)), np.float32)
    ranges = int(sizes.sum()) // RANGE_GRAMS + 1
    edges = np.array([(k << 64) // ranges for k in range(1, ranges)], np.uint64)
    cuts = np.array([[0, *np.searchsorted(g, edges), len(g)] for g in grams])
    for k in range(ranges):
        found = np.concatenate([g[low:high] for g, low, high in zip(grams, cuts[:, k], cuts[:, k + 1])])
        _, column, counts = np.unique(found, return_inverse=True, return_counts=True)
        row, shared = np.repeat(np.arange(len(grams)), cuts[:, k + 1] - cuts[:, k]), counts[column] > 1
        row, column = row[shared], (np.cumsum(counts > 1) - 1)[column[shared]]
        order = np.argsort(column, kind="stable")
        row, column = row[order], column[order]
        for low in range(0, int((counts > 1).sum()), BLOCK_GRAMS):
            a, b = np.searchsorted(column, [low, low + BLOCK_GRAMS])
            part = np.zeros((len(grams), int(column[b - 1]) - low + 1), np.float32)
            part[row[a:b], column[a:b] - low] = 1
            overlap += part @ part.T
    similar = [_reaches(overlap[at : at + STRIPE], sizes[at : at + STRIPE], sizes, percent) for at in range(0, len(ids), STRIPE)]
    return _spanning(np.concatenate(similar), ids)


def _spanning(similar: np.ndarray, ids: np.ndarray) -> list[tuple[int, int]]:
    """Links enough to connect what a matrix of similar pairs connects."""
    links, waiting = [], np.ones(len(ids), bool)
    for first in range(len(ids)):
        if not waiting[first]:
            continue
        reached, edge = np.zeros(len(ids), bool), np.array([first])
        reached[first] = True
        while len(edge):
            edge = np.flatnonzero(similar[edge].any(axis=0) & ~reached)
            reached[edge] = True
        waiting &= ~reached
        links += [(int(ids[first]), int(ids[other])) for other in np.flatnonzero(reached) if other != first]
    return links


def _spread(grams: np.ndarray) -> bytes:
    """How many grams fall in each of 256 ranges, as bytes; 255 stands for that many or more."""
    return np.minimum(np.bincount((grams >> np.uint64(56)).astype(np.int64), minlength=256), 255).astype(np.uint8).tobytes()


def _possible_links(ids: np.ndarray, sizes: np.ndarray, spreads: np.ndarray, percent: int) -> list[tuple[int, int]]:
    """Links between sets whose sizes, range by range, leave room for enough shared grams.

    Sets that are both full in some range have unlimited room there.
    """
    columns, similar = np.ascontiguousarray(spreads.T), np.empty((len(ids), len(ids)), bool)
    full = columns.max(axis=1) == 255
    for at in range(0, len(ids), STRIPE):
        own = slice(at, at + STRIPE)
        room = np.zeros((len(ids[own]), len(ids)), np.uint16)
        unlimited = np.zeros(room.shape, bool)
        for counts, may_be_full in zip(columns, full.tolist()):
            least = np.minimum(counts[own, None], counts[None, :])
            room += least
            if may_be_full:
                unlimited |= least == 255
        smaller = np.minimum(sizes[own, None], sizes[None, :])
        room = np.where(unlimited, smaller, np.minimum(room, smaller))
        similar[own] = _reaches(room, sizes[own], sizes, percent)
    return _spanning(similar, ids)


def similar_documents(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """Group documents linked by a Jaccard similarity of at least ``percent`` of their shingles.

    Words are lower-cased from A to Z. Documents with equal shingle sets form a class, and one
    set per class is compared. Two similar sets share a gram among the few that come first in a
    common order, so only sets with such a gram meet. Of those, pairs go on whose sizes, counted
    in 256 ranges of grams, leave room for enough overlap. Sets that hang together by such pairs
    form a block, which is the product of its set by gram incidence matrix with itself. Over
    ``BLOCK_SETS`` sets, or as many times ``SET_GRAMS`` shingles, are dealt over blocks of about
    twice that size at most that together hold every pair. Nothing similar is missed, whatever
    the number of partners.

    Returns doc_id, n_shingles and component_id, the smallest doc_id reachable by links. A text
    that is null or has no words has no shingles and is alone. Repeated rows are all returned.
    A null doc_id is grouped as any other and names a component only if that has no other id.
    Other columns are ignored.
    """
    docs = docs.select("doc_id", "text")
    common = _common_grams(docs, words)
    rank_of = np.argsort(common, kind="stable")
    by_value = common[rank_of]

    def profile(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, "text", SLICE):
            sets = gram_sets(batch.column("text"), words)
            first = []
            for s in sets:
                n = len(s) - (percent * len(s) + 99) // 100 + 1 if len(s) else 0
                at = np.minimum(np.searchsorted(by_value, s), max(0, len(by_value) - 1))
                is_common = by_value[at] == s if len(by_value) else np.zeros(len(s), bool)
                rare = s[~is_common][:n]
                if len(rare) < n:
                    rare = np.concatenate([rare, common[np.sort(rank_of[at[is_common]])[: n - len(rare)]]])
                first.append(rare.view(np.int64))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array([len(s) for s in sets], pa.int64()), pa.array(set_ids(sets), pa.int64()),
                 pa.array(first, pa.list_(pa.int64())), pa.array([_spread(s) for s in sets])],
                names=["doc_id", "n_shingles", "set_id", "first", "spread"])

    profiles = kept(docs.mapInArrow(profile, "doc_id long, n_shingles long, set_id long, first array<long>, spread binary"), "profiles")
    sets = profiles.where("n_shingles > 0").groupBy("set_id").agg(F.first("first").alias("first"))
    held = sets.select("set_id", F.explode("first").alias("gram"))
    often = held.groupBy("gram").count().where("count > 1")
    met = kept(held.join(often, "gram", "left_semi"), "met")
    lists = met.groupBy("gram").agg(F.count("*").alias("n"), F.expr("bit_xor(set_id)").alias("x"),
                                    F.expr("bit_xor(xxhash64(set_id))").alias("y"))
    lists = lists.groupBy("n", "x", "y").agg(F.min("gram").alias("gram"))
    met = kept(met.join(lists.drop("x", "y"), "gram"), "lists")

    def dealt(table: DataFrame, key: str, size: str) -> DataFrame:
        """A row per set and block; blocks of a key hold each pair of its sets at least once."""
        own = F.pmod(F.xxhash64("set_id"), F.col("_parts")).cast("int")
        return (table.withColumn("_parts", F.ceil(F.col(size) / BLOCK_SETS).cast("int")).withColumn("_own", own)
                .withColumn("_other", F.explode(F.sequence(F.lit(0), F.col("_parts") - 1)))
                .select("set_id", F.xxhash64(key, F.least("_own", "_other"), F.greatest("_own", "_other")).alias("block")))

    def possible(table: pa.Table) -> pa.Table:
        table = table.sort_by("block")
        blocks, ids, sizes = (table.column(c).to_numpy() for c in ("block", "set_id", "n_shingles"))
        spreads = np.frombuffer(b"".join(table.column("spread").to_pylist()), np.uint8).reshape(-1, 256)
        cuts, pairs = [0, *(np.flatnonzero(np.diff(blocks)) + 1).tolist(), len(blocks)], []
        for low, high in zip(cuts[:-1], cuts[1:]):
            if high - low > 1:
                pairs += _possible_links(ids[low:high], sizes[low:high], spreads[low:high], percent)
        return pa.table({"a": pa.array([p[0] for p in pairs], pa.int64()), "b": pa.array([p[1] for p in pairs], pa.int64())})

    shapes = (profiles.join(met.select("set_id").distinct(), "set_id", "left_semi").groupBy("set_id")
              .agg(F.first("n_shingles").alias("n_shingles"), F.first("spread").alias("spread")))
    # Most blocks have a few sets, so many share a group; the number of groups follows the rows.
    dealt_rows = met.agg(F.sum(F.ceil(F.col("n") / BLOCK_SETS))).first()[0] or 0
    near = (dealt(met, "gram", "n").join(shapes, "set_id")
            .withColumn("group", F.pmod("block", F.lit(int(dealt_rows) // GROUP_ROWS + 1)))
            .groupBy("group").applyInArrow(possible, "a long, b long"))
    families = connected(near).withColumnRenamed("node", "set_id")
    weight = F.greatest(F.count("*"), F.ceil(F.sum("n_shingles") / SET_GRAMS))
    weights = families.join(shapes, "set_id").groupBy("root").agg(weight.alias("size"))
    families = kept(families.join(weights, "root").select("set_id", "root", "size"), "families")
    blocks = dealt(families, "root", "size")

    def incidence(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, "text", SLICE):
            found = gram_sets(batch.column("text"), words)
            yield pa.RecordBatch.from_arrays([pa.array(set_ids(found), pa.int64()), pa.array([s.tobytes() for s in found], pa.binary())],
                                             names=["set_id", "grams"])

    wanted = (profiles.join(families, "set_id", "left_semi").groupBy("set_id").agg(F.min("doc_id").alias("_id"))
              .select("_id").distinct())
    grams = docs.join(wanted, F.col("doc_id").eqNullSafe(F.col("_id")), "left_semi").mapInArrow(
        incidence, "set_id long, grams binary")

    def links(table: pa.Table) -> pa.Table:
        ids, at = np.unique(table.column("set_id").to_numpy(), return_index=True)
        found = _stored_sets(table.column("grams"))
        pairs = _block_links([found[k] for k in at.tolist()], ids, percent)
        return pa.table({"a": pa.array([p[0] for p in pairs], pa.int64()), "b": pa.array([p[1] for p in pairs], pa.int64())})

    found = blocks.join(grams, "set_id").groupBy("block").applyInArrow(links, "a long, b long")
    roots = connected(found)
    grouped = kept(profiles.drop("first", "spread").join(roots, F.col("set_id") == F.col("node"), "left")
                   .select("doc_id", "n_shingles", F.coalesce("root", "set_id").alias("root")), "grouped")
    names = grouped.where("n_shingles > 0").groupBy("root").agg(F.min("doc_id").alias("name"))
    return (grouped.join(names, "root", "left")
            .select("doc_id", "n_shingles", F.when(F.col("n_shingles") > 0, F.col("name")).otherwise(F.col("doc_id")).alias("component_id")))


def near_copy_groups(spark: SparkSession, root: str) -> DataFrame:
    """Group of every document, linking those whose 4-word shingles are at least 85 % alike."""
    return similar_documents(read_table(spark, root, "documents"), words=4, percent=85)


def one_per_group(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """``docs`` with one document of each group of near copies, that with the smallest doc_id.

    Rows that repeat both doc_id and text are reduced to one; rows that share a doc_id alone stay
    or go together.
    """
    groups = similar_documents(docs, words, percent)
    stays = groups.where(F.col("doc_id").eqNullSafe(F.col("component_id"))).select(F.col("doc_id").alias("_doc")).distinct()
    text_id = F.xxhash64("text")
    return (docs.join(stays, F.col("doc_id").eqNullSafe(F.col("_doc")), "left_semi").withColumn("_text", text_id)
            .dropDuplicates(["doc_id", "_text"]).drop("_text"))
