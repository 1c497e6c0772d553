"""Find documents that hold benchmark passages, with spaced-seed hashes and SQL expressions."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from carelens.llm.storage import kept
from carelens.sources.tables import read_table

# Each mask reads the words marked 1 and ignores those marked 0. However three of 13 aligned words
# are replaced, one of these fits between them.
MASKS = ("110111", "1101000011", "111101")
COMPARED_WORDS = 13
LEAST_EQUAL = 10
BROADCAST_SEEDS = 2_000_000


def _words(text: str) -> Column:
    """Lower-case words without the punctuation around them."""
    return F.filter(F.split(F.lower(text), r"[^\p{L}\p{N}]+"), lambda w: w != "")


def _seeds(table: DataFrame, masks: Sequence[str]) -> DataFrame:
    """A row for every place of ``hashes``, an array of word hashes, where a mask fits."""
    def at_places(number: int, mask: str) -> Column:
        places = F.when(F.size("hashes") >= len(mask), F.sequence(F.lit(0), F.size("hashes") - len(mask)))
        read = [k for k, mark in enumerate(mask) if mark == "1"]
        return F.transform(places, lambda i: F.xxhash64(F.lit(number), *(F.get("hashes", i + k) for k in read)))

    by_mask = F.array(*(at_places(n, mask) for n, mask in enumerate(masks)))
    rest = [c for c in table.columns if c != "hashes"]
    lists = table.select(*rest, F.explode(by_mask).alias("_seeds"))
    return lists.select(*rest, F.posexplode("_seeds").alias("place", "seed"))


def contaminated(docs: DataFrame, benchmark: DataFrame, masks: Sequence[str] = MASKS,
                 compared: int = COMPARED_WORDS, least_equal: int = LEAST_EQUAL) -> DataFrame:
    """Pairs of a document and a benchmark item whose passages overlap despite replaced words.

    Every place of every text is hashed once per mask, from the words that the mask reads, so a
    replaced word at an ignored place does no harm. Where a document's hash equals a benchmark's,
    both texts are aligned and compared word by word around it: they overlap if some ``compared``
    aligned words in a row have ``least_equal`` equal ones. An item shorter than that is compared
    whole and may miss as large a share; below 11 words, only copies that a mask fits are sure to
    be found, as unchanged ones are. An item too short for every mask (under six words) is too
    common a phrase to tell a leak, and never found.

    Returns doc_id, text_id (a hash of the text), item_id and equal_words, the most found in such
    a stretch. Null texts hold nothing. Repeated rows give one pair. Null ids are kept as ids.
    Other columns are ignored.
    """
    span = min(map(len, masks))
    items = kept(benchmark.select("item_id", _words("text").alias("item_words")).where(F.size("item_words") >= span)
                 .distinct().withColumn("item_text", F.xxhash64("item_words")), "items")
    hashed = F.transform("item_words", lambda w: F.xxhash64(w))
    wanted = kept(_seeds(items.select("item_text", hashed.alias("hashes")), masks)
                  .select("item_text", F.col("place").alias("item_place"), "seed").distinct(), "seeds")
    if wanted.count() <= BROADCAST_SEEDS:
        wanted = F.broadcast(wanted)

    texts = docs.select("doc_id", F.xxhash64("text").alias("text_id"), "text").where("text is not null")
    words = texts.select("doc_id", "text_id", F.transform(_words("text"), lambda w: F.xxhash64(w)).alias("hashes"))
    hits = kept(_seeds(words, masks).join(wanted, "seed")
                .select("doc_id", "text_id", "item_text", (F.col("place") - F.col("item_place")).alias("shift"))
                .distinct(), "hits")

    found = hits.select(F.col("doc_id").alias("_doc"), F.col("text_id").alias("_text"), "item_text", "shift")
    both = texts.dropDuplicates(["doc_id", "text_id"]).join(
        found.groupBy("_doc", "_text").agg(F.collect_set(F.struct("item_text", "shift")).alias("hits")),
        F.col("doc_id").eqNullSafe(F.col("_doc")) & (F.col("text_id") == F.col("_text")))
    aligned = (both.select("doc_id", "text_id", _words("text").alias("words"), "hits")
               .select("doc_id", "text_id", "words", F.explode("hits").alias("hit"))
               .select("doc_id", "text_id", "words", "hit.*")
               .join(items, "item_text")
               .select("doc_id", "text_id", "item_id", "item_words",
                       F.slice("words", F.greatest(F.lit(1), F.col("shift") + 1),
                               F.size("item_words") + F.least(F.lit(0), F.col("shift"))).alias("own"), "shift"))
    item_part = F.slice("item_words", F.greatest(F.lit(1), 1 - F.col("shift")), F.size("own"))
    equal = aligned.select("doc_id", "text_id", "item_id", F.least(F.size("item_words"), F.lit(compared)).alias("stretch"),
                           F.zip_with("own", item_part, lambda a, b: (a == b).cast("int")).alias("equal"))
    starts = F.sequence(F.lit(1), F.greatest(F.lit(1), F.size("equal") - F.col("stretch") + 1))
    counts = F.transform(starts, lambda s: F.aggregate(F.slice("equal", s, F.col("stretch")), F.lit(0), lambda n, e: n + e))
    return (equal.withColumn("equal_words", F.array_max(counts))
            .where(F.col("equal_words") * compared >= F.col("stretch") * least_equal)
            .groupBy("doc_id", "text_id", "item_id").agg(F.max("equal_words").alias("equal_words")))


def without_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``docs`` without the documents that hold a benchmark passage."""
    leaks = (contaminated(docs, benchmark).select(F.col("doc_id").alias("_doc"), F.col("text_id").alias("_text")).distinct())
    same = F.col("doc_id").eqNullSafe(F.col("_doc")) & F.xxhash64("text").eqNullSafe(F.col("_text"))
    return docs.join(leaks, same, "left_anti")


def benchmark_leaks(spark: SparkSession, root: str) -> DataFrame:
    """Every document that holds a benchmark passage, with the item and how closely it agrees."""
    docs, benchmark = read_table(spark, root, "documents"), read_table(spark, root, "benchmark")
    return contaminated(docs, benchmark).drop("text_id")
