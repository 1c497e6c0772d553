"""Category matching by substring or exact text."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from carelens.functions.util import as_col


def matched_categories(c: Column | str, categories: Sequence[str], match: str = "substring",
                       ordinal_name: str = "ordinal", label_name: str = "label") -> Column:
    """Array of ``struct(ordinal, label)`` for every category that ``c`` matches.

    ``substring`` matching is case-sensitive and categories can overlap: ``'On/Off'``
    matches both ``On`` and ``Off``. ``exact`` requires equal text. Null matches nothing.
    Exploding the array puts a row in every cell it belongs to.
    """
    text = as_col(c)
    cats = F.array(*[F.struct(F.lit(i + 1).alias(ordinal_name), F.lit(cat).alias(label_name))
                     for i, cat in enumerate(categories)])
    if match == "substring":
        return F.filter(cats, lambda s: F.coalesce(text.contains(s[label_name]), F.lit(False)))
    if match == "exact":
        return F.filter(cats, lambda s: F.coalesce(text == s[label_name], F.lit(False)))
    raise ValueError(f"unknown match mode: {match}")


def matches_any(c: Column | str, categories: Sequence[str]) -> Column:
    """True when ``c`` contains at least one category word (case-sensitive); false for null."""
    text = as_col(c)
    cond = F.lit(False)
    for cat in categories:
        cond = cond | F.coalesce(text.contains(cat), F.lit(False))
    return cond


def contains_all(conditions: dict[str, str]) -> Column:
    """AND of case-sensitive substring tests ``{column: token}``; ``%`` and ``_`` are literal."""
    cond = F.lit(True)
    for column, token in conditions.items():
        cond = cond & F.col(column).contains(token)
    return cond
