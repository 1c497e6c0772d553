"""Turn raw documents into packed training sequences.

Each stage takes (spark, docs, folder of tables) and returns a table; all but the last return the
columns of ``documents``. ``run`` stores every stage's result before the next begins, so a lost
executor or a restart costs one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carelens.llm.decontamination import without_leaks
from carelens.llm.packing import pack
from carelens.llm.privacy import sanitise
from carelens.llm.quality import judge_documents
from carelens.llm.similarity import one_per_group
from carelens.llm.storage import kept
from carelens.llm.tokens import vocabulary_path
from carelens.sources.tables import read_table


def keep_good_lines(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop lines and documents that break the quality rules."""
    judged = judge_documents(docs).where("kept").withColumn("text", F.col("cleaned"))
    return judged.withColumn("n_chars", F.length("text").cast("long")).select(*docs.columns)


def keep_one_copy(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep one document of each group whose five-word shingles are at least 80 % alike."""
    return one_per_group(docs, words=5, percent=80)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop documents that hold a passage of the benchmark."""
    return without_leaks(docs, read_table(spark, root, "benchmark"))


def mask_personal_data(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Replace personal data, and terms that give it away, by their kind."""
    return sanitise(docs).withColumn("n_chars", F.length("text").cast("long"))


def pack_sequences(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Encode the documents and pack them into sequences that keep the mixture of sources."""
    return pack(docs, vocabulary_path())


STAGES = [
    ("quality rules", keep_good_lines),
    ("near copies", keep_one_copy),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("personal data", mask_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """Pass all documents through every stage and return the packed pieces."""
    docs = read_table(spark, root, "documents")
    for name, stage in STAGES:
        docs = kept(stage(spark, docs, root), name.replace(" ", "-"))
    return docs
