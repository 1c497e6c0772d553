"""Connected components of a link table, found with joins and groupings alone."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carelens.llm.storage import kept


def connected(links: DataFrame) -> DataFrame:
    """Smallest node that each linked node of ``links`` (a long, b long) can reach.

    Returns (node, root) for every node that has a link to another. Alternates two steps until
    nothing changes: each node's larger neighbours, then its smaller ones, are linked to the
    smallest of its neighbourhood. Every step is stored, so a lost executor costs one step at
    most, and no component is gathered in one place.
    """
    def state(edges: DataFrame) -> tuple:
        return tuple(edges.agg(F.count("*"), F.expr("bit_xor(xxhash64(a, b))")).first())

    edges = kept(links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                 .distinct(), "links")
    now = state(edges)
    while now[0]:
        both = edges.union(edges.select("b", "a"))
        least = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        large = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        least = large.groupBy("a").agg(F.min("b").alias("m"))
        small = large.join(least, "a").where("b <> m").select(F.col("b").alias("a"), F.col("m").alias("b"))
        edges = kept(small.union(least.select("a", "m")).distinct(), "links")
        before, now = now, state(edges)
        if now == before:
            break
    return edges.select(F.col("a").alias("node"), F.col("b").alias("root")).union(
        edges.select("b", "b").distinct())
