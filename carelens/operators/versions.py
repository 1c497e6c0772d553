"""Selecting current versions and removing redelivered copies."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def latest_rows(df: DataFrame, key: str | Sequence[str], order: str,
                columns: Sequence[str] | None = None) -> DataFrame:
    """One row per ``key``: the row with the largest ``order`` value.

    Rows that tie on ``(key, order)`` must be copies of each other (the tables promise
    it for corrections and redeliveries), so whichever copy is kept is the same row.
    Only ``columns`` travel through the shuffle, which is hash-partitioned on the key
    with a map-side partial aggregate, so a key's many versions collapse before the
    exchange and no key lands whole in one task more than once.
    """
    keys = [key] if isinstance(key, str) else list(key)
    wanted = [c for c in (columns if columns is not None else df.columns) if c not in keys]
    carried = wanted if order in wanted else wanted + [order]
    picked = F.max_by(F.struct(*[F.col(c) for c in carried]), F.col(order)).alias("_latest")
    out = df.select(*keys, *carried).groupBy(*keys).agg(picked)
    return out.select(*keys, *[F.col(f"_latest.{c}").alias(c) for c in wanted])


def distinct_rows(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Distinct rows over ``columns``.

    When ``columns`` include a key whose equal rows are copies (``event_id``,
    ``record_id``), this removes redelivered copies. It is a hash aggregate on the
    projected columns only, with map-side combining.
    """
    return df.select(*columns).distinct()


def merge_latest(current: DataFrame | None, batch: DataFrame, key: str | Sequence[str],
                 order: str) -> DataFrame:
    """Merge a batch of versioned rows into a current table: latest version per key wins.

    Associative, commutative and idempotent, so batches can be applied in any order
    and replayed without changing the result; an older row never replaces a newer one.
    """
    combined = batch if current is None else current.unionByName(batch)
    return latest_rows(combined, key, order, batch.columns).select(*batch.columns)
