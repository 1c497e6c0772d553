"""Toxicity of texts: logistic regression over hashed word runs, learned online.

The weights come from follow-the-regularised-leader learning with a rate of its own for every
feature and an L1 penalty, which leaves most of them at zero. The few others are small enough to
broadcast, and every text is scored where it lies.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from carelens.llm.hashing import mix, text_slices, words_of
from carelens.llm.lexical import GAPS
from carelens.llm.storage import kept
from carelens.sources.tables import read_table

Batches = Iterator[pa.RecordBatch]

FEATURES = 1 << 22
BIAS = 0
MOST_EXAMPLES = 20_000
EPOCHS = 4
RATE, SMOOTHING, L1, L2 = 3.0, 1.0, 5.0, 0.0
TOXIC_FROM = 0.7


def features(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashed features of all texts, one after the other, and the text that each is in.

    They are single words, two words in a row, and two words with one between them. A word is a
    run of ASCII letters and digits and of other characters, lower-cased in A to Z.
    """
    words = words_of(column, fold_case=True, gaps=GAPS)
    text = np.repeat(np.arange(len(column)), np.diff(words.first))
    found, places = [words.hash], [text]
    for apart in (1, 2):
        together = text[apart:] == text[:-apart]
        pair = mix(words.hash[:-apart] * np.uint64(2 * apart + 1) + words.hash[apart:])
        found.append(pair[together])
        places.append(text[apart:][together])
    hashed = (np.concatenate(found) % np.uint64(FEATURES - 1)).astype(np.int32) + 1
    return hashed, np.concatenate(places)


def _example_features(batches: Batches) -> Batches:
    for batch in text_slices(batches, "text"):
        found, text = features(batch.column("text"))
        pairs = np.unique(text * FEATURES + found)
        bounds = np.searchsorted(pairs, np.arange(len(batch) + 1) * FEATURES).astype(np.int32)
        lists = pa.ListArray.from_arrays(pa.array(bounds), pa.array((pairs % FEATURES).astype(np.int32)))
        yield pa.RecordBatch.from_arrays([batch.column("place"), batch.column("label"), lists], names=["place", "label", "features"])


def learn(examples: list[tuple[np.ndarray, int]], epochs: int = EPOCHS) -> np.ndarray:
    """Weights of all features from (distinct features, label 0 or 1), taken in turn."""
    gradient_sum, square_sum, weights = (np.zeros(FEATURES) for _ in range(3))
    for _ in range(epochs):
        for own, label in examples:
            z, n = gradient_sum[own], square_sum[own]
            w = np.where(np.abs(z) > L1, (np.sign(z) * L1 - z) / ((SMOOTHING + np.sqrt(n)) / RATE + L2), 0.0)
            error = 1 / (1 + np.exp(-np.clip(w.sum(), -35, 35))) - label
            more = n + error * error
            gradient_sum[own] = z + error - (np.sqrt(more) - np.sqrt(n)) / RATE * w
            square_sum[own] = more
    used = np.abs(gradient_sum) > L1
    z, n = gradient_sum[used], square_sum[used]
    weights[used] = (np.sign(z) * L1 - z) / ((SMOOTHING + np.sqrt(n)) / RATE + L2)
    return weights


def _learn_task(batches: Batches) -> Batches:
    examples = []
    for batch in batches:
        lists = batch.column("features")
        values, bounds = lists.values.to_numpy(), lists.offsets.to_numpy()
        examples += [(np.append(values[a:b], BIAS), y) for a, b, y in zip(bounds[:-1], bounds[1:], batch.column("label").to_pylist())]
    weights = learn(examples)
    used = np.flatnonzero(weights)
    yield pa.RecordBatch.from_arrays([pa.array(used.astype(np.int32)), pa.array(weights[used])], names=["feature", "weight"])


def fit_toxicity(docs: DataFrame, labels: DataFrame, most_examples: int = MOST_EXAMPLES) -> DataFrame:
    """Learn from labelled documents: rows of feature and weight, the non-zero ones only.

    ``labels`` has doc_id and toxic (0 or 1; null is ignored). If it has more than
    ``most_examples`` rows, about that many are chosen by a hash of doc_id, so what is broadcast
    and what the one learning task holds are bounded. Documents come in the order of another such hash, so the
    result is repeatable. Without any label there is no weight.
    """
    labelled = labels.where("toxic is not null and doc_id is not null").select("doc_id", F.col("toxic").cast("int").alias("label"))
    share = most_examples / max(1, labelled.count())
    chosen = labelled.where(F.pmod(F.xxhash64("doc_id", F.lit("chosen")), F.lit(1 << 30)) < int(min(1.0, share) * (1 << 30)))
    place = F.xxhash64("doc_id", F.lit("place"))
    rows = (docs.where("doc_id is not null").select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
            .select(place.alias("place"), "label", "text")
            .mapInArrow(_example_features, "place long, label int, features array<int>"))
    return kept(rows.repartition(1).sortWithinPartitions("place", "label", "features")
                .mapInArrow(_learn_task, "feature int, weight double"), "toxicity-weights")


def _score(weights) -> Callable[[Batches], Batches]:
    def run(batches: Batches) -> Batches:
        known = weights.value
        for batch in text_slices(batches, "text"):
            found, text = features(batch.column("text"))
            counts = known[found] != 0
            pairs = np.unique(text[counts] * FEATURES + found[counts])
            total = known[BIAS] + np.bincount(pairs // FEATURES, known[pairs % FEATURES], minlength=len(batch))
            score = pa.array(1 / (1 + np.exp(-np.clip(total, -35, 35))))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), score], names=["doc_id", "score"])

    return run


def score_toxicity(docs: DataFrame, weights: DataFrame) -> DataFrame:
    """doc_id and score, from 0 to 1, of every document; the higher, the likelier it is toxic.

    The whole text counts, each distinct feature once. Null and empty texts have the score of the
    bias alone. Repeated rows and null ids are scored like others; other columns are ignored.
    """
    rows = weights.toArrow()
    known = np.zeros(FEATURES, np.float32)
    known[rows.column("feature").to_numpy()] = rows.column("weight").to_numpy()
    shared = docs.sparkSession.sparkContext.broadcast(known)
    return docs.select("doc_id", "text").mapInArrow(_score(shared), "doc_id long, score double")


def held_out(doc_id: Column) -> Column:
    """A third of all documents, whose labels are for judging the scores only."""
    return F.crc32(doc_id.cast("string").cast("binary")) % 3 == 1


def document_toxicity(spark: SparkSession, root: str) -> DataFrame:
    """Toxicity of every document, learned from the labels of those not held out."""
    docs, labels = read_table(spark, root, "documents"), read_table(spark, root, "labels")
    scores = score_toxicity(docs, fit_toxicity(docs, labels.where(~held_out(F.col("doc_id")))))
    return scores.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "score",
                         (F.col("score") >= TOXIC_FROM).cast("int").alias("predicted"))
