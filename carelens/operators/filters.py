"""Row filters. Filters on stored columns against literals reach the Parquet scan."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, StructType

from carelens.functions.geo import METRES_PER_UNIT, haversine_m, latitude_band
from carelens.functions.json import json_text_value
from carelens.functions.matching import contains_all
from carelens.functions.time import recent_range, timeframe


def filter_range(df: DataFrame, column: str, lo=None, hi=None) -> DataFrame:
    """Inclusive range; either end may be open (``None``)."""
    cond = F.lit(True)
    if lo is not None:
        cond = cond & (F.col(column) >= F.lit(lo))
    if hi is not None:
        cond = cond & (F.col(column) <= F.lit(hi))
    return df.where(cond)


def in_states(df: DataFrame, states: Sequence[str] | None, column: str = "state_code") -> DataFrame:
    """Rows of the chosen states; all rows if ``states`` is None."""
    return df if states is None else df.where(F.col(column).isin(list(states)))


def filter_equals(df: DataFrame, column: str, values) -> DataFrame:
    """Equality with one value or membership in a list."""
    if isinstance(values, (list, tuple, set)):
        return df.where(F.col(column).isin(list(values)))
    return df.where(F.col(column) == F.lit(values))


def filter_contains(df: DataFrame, conditions: dict[str, str]) -> DataFrame:
    """AND of case-sensitive substring tests ``{column: token}``."""
    return df.where(contains_all(conditions))


def _field_type(schema: StructType, path: str) -> DataType:
    dtype: DataType = schema
    for part in path.split("."):
        dtype = dtype[part].dataType  # type: ignore[index]
    return dtype


_OPS = {
    "eq": lambda c, v: c == v,
    "ne": lambda c, v: c != v,
    "lt": lambda c, v: c < v,
    "lte": lambda c, v: c <= v,
    "gt": lambda c, v: c > v,
    "gte": lambda c, v: c >= v,
}


def property_condition(df: DataFrame, prop: str, op: str, value,
                       json_column: str | None = None, kind: str | None = None) -> Column:
    """One comparison ``prop <op> value`` with the literal cast to the property's type.

    A nested column path (``user.age``) takes its type from the schema, so the text
    ``'50'`` compares as the integer 50. A JSON property (``json_column`` and ``kind``)
    is read with that type. A null or missing property makes the comparison null,
    which a filter treats as no match; plain comparisons on stored columns stay
    simple enough to be pushed into the Parquet scan.
    """
    if json_column is not None:
        column = json_text_value(F.col(json_column), "$." + prop, kind or "string")
        literal = F.lit(value).cast({"int": "int", "long": "bigint"}.get(kind or "string", kind))
    else:
        column = F.col(prop)
        literal = F.lit(value).cast(_field_type(df.schema, prop))
    return _OPS[op](column, literal)


def filter_properties(df: DataFrame, filters: Iterable[tuple]) -> DataFrame:
    """AND of property comparisons. Each filter is ``(prop, op, value)`` for a column path
    or ``(prop, op, value, json_column, kind)`` for a JSON property."""
    for f in filters:
        df = df.where(property_condition(df, *f))
    return df


def filter_timeframe(df: DataFrame, ts: str, end: datetime | str,
                     start: datetime | str | None = None, default_days: int = 14) -> DataFrame:
    """``start <= ts < end``; ``start`` defaults to ``default_days`` before ``end``."""
    lo, hi = timeframe(end, start, default_days)
    return df.where((F.col(ts) >= F.lit(lo)) & (F.col(ts) < F.lit(hi)))


def filter_recent(df: DataFrame, ts: str, n: int, unit: str, now: datetime | str,
                  include_current: bool = False) -> DataFrame:
    """"This N units" (``include_current``) or "previous N units" before ``now``."""
    lo, hi = recent_range(now, n, unit, include_current)
    return df.where((F.col(ts) >= F.lit(lo)) & (F.col(ts) < F.lit(hi)))


def with_point(df: DataFrame, coords: str = "coords") -> DataFrame:
    """Split a ``[longitude, latitude]`` array into ``lon`` and ``lat``; rows without
    exactly two non-null elements are dropped."""
    c = F.col(coords)
    return (df.where(c.isNotNull() & (F.size(c) == 2))
            .withColumn("lon", F.get(c, 0)).withColumn("lat", F.get(c, 1))
            .where(F.col("lon").isNotNull() & F.col("lat").isNotNull()))


def filter_radius(df: DataFrame, center: Sequence[float], radius: float, unit: str = "km",
                  lon: str = "lon", lat: str = "lat", distance_col: str = "distance_m") -> DataFrame:
    """Rows within ``radius`` of ``center = (lon, lat)``, boundary included.

    A latitude band prefilter discards far rows with two comparisons before the
    trigonometry; the kept rows get their distance in metres.
    """
    radius_m = radius * METRES_PER_UNIT[unit]
    lo, hi = latitude_band(center[1], radius_m)
    near = df.where(F.col(lat).between(lo, hi))
    return (near.withColumn(distance_col, haversine_m(lon, lat, center[0], center[1]))
            .where(F.col(distance_col) <= F.lit(radius_m)))
