"""Typed reads of open-keyed JSON properties.

A property is read by path (``$.bio_sensors.heart_rate`` or ``$['Acquisition Cost']``)
from the props text parsed once into a VARIANT. A value is returned only when its JSON
type fits the requested kind; a missing key, JSON null, unreadable text or a value of
another type gives null. The string ``"true"`` is therefore not a boolean and ``52.5``
is not an integer.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from carelens.functions.util import as_col

INTEGER_TYPES = ["TINYINT", "SMALLINT", "INT", "BIGINT"]

KINDS = {
    "int": "int",
    "long": "bigint",
    "double": "double",
    "boolean": "boolean",
    "string": "string",
}


def parse_props(c: Column | str) -> Column:
    """Parse JSON text into a VARIANT; unreadable text gives null."""
    return F.try_parse_json(as_col(c))


def _type_fits(type_name: Column, kind: str) -> Column:
    if kind in ("int", "long"):
        return type_name.isin(INTEGER_TYPES)
    if kind == "double":
        return (type_name.isin(INTEGER_TYPES + ["FLOAT", "DOUBLE"])
                | type_name.startswith("DECIMAL"))
    if kind == "boolean":
        return type_name == F.lit("BOOLEAN")
    if kind == "string":
        return type_name == F.lit("STRING")
    raise ValueError(f"unknown kind: {kind}")


def json_value(parsed: Column, path: str, kind: str) -> Column:
    """Value at ``path`` of a parsed VARIANT as ``kind`` (int, long, double, boolean, string)."""
    node = F.try_variant_get(parsed, path, "variant")
    return F.when(_type_fits(F.schema_of_variant(node), kind),
                  F.try_variant_get(node, "$", KINDS[kind]))


def json_text_value(text: Column | str, path: str, kind: str) -> Column:
    """``json_value`` straight from JSON text."""
    return json_value(parse_props(text), path, kind)
