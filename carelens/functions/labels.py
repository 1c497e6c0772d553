"""Labels, recoding and eras."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from carelens.functions.util import as_col


def map_labels(c: Column | str, mapping: Mapping[str, str], null_label: str = "Other") -> Column:
    """Recode values by an exact, case-sensitive map; unmapped values pass through and
    null becomes ``null_label``."""
    text = as_col(c)
    if not mapping:
        return F.coalesce(text, F.lit(null_label))
    pairs = []
    for key, value in mapping.items():
        pairs += [F.lit(key), F.lit(value)]
    return F.coalesce(F.try_element_at(F.create_map(*pairs), text), text, F.lit(null_label))


def with_label(name: Column | str, value: Column | str, sep: str = ": ",
               caption: str | None = None) -> Column:
    """``name<sep>[caption ]value`` with the value cast to text; null when either is null."""
    parts = [as_col(name), F.lit(sep)]
    if caption:
        parts.append(F.lit(caption + " "))
    parts.append(as_col(value).cast("string"))
    return F.concat(*parts)


def era(year: Column | str, breaks: Sequence[int] = (2010,), first: int = 2006,
        last: int = 2016) -> Column:
    """Name of the era a year falls in, e.g. ``'2006-2009'`` and ``'2010-2016'``.

    A break year starts the next era.
    """
    y = as_col(year)
    bounds = [first, *breaks, last + 1]
    expr = None
    for lo, hi in zip(bounds[:-1], bounds[1:]):
        label = F.lit(f"{lo}-{hi - 1}")
        cond = (y >= lo) & (y < hi)
        expr = F.when(cond, label) if expr is None else expr.when(cond, label)
    return expr
