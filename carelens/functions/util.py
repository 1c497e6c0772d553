"""Small helpers for building expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def as_col(c: Column | str) -> Column:
    """A Column from a column name or a Column."""
    return F.col(c) if isinstance(c, str) else c


def mean_of(value: Column | str, condition: Column | None = None) -> Column:
    """Exact mean as a double: the decimal (or integral) sum is exact, then divided once.

    Null when nothing is summed. With ``condition``, only rows where it holds count.
    """
    v = as_col(value)
    if condition is not None:
        v = F.when(condition, v)
    return F.try_divide(F.sum(v).cast("double"), F.count(v).cast("double"))
