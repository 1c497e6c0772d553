"""Validation rules that a caller passes in, compiled to column expressions.

A rule has a name and a function that gives the condition under which a row breaks it, so rules
can be declared before there is a session. Text is compared without the white space around it.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from carelens.functions.text import DIGITS_ONLY, strip_ws

# An e-mail address: one '@', something before it, a dot inside the part after it,
# and no white space anywhere.
EMAIL_PATTERN = r"^[^@\s]+@[^@\s]+\.[^@\s]+$"


class Rule(NamedTuple):
    name: str
    broken: Callable[[], Column]


def _text(column: str) -> Column:
    return strip_ws(F.col(column).cast("string"))


def required(column: str, name: str | None = None) -> Rule:
    """The column must not be null or empty."""
    return Rule(name or f"{column}_required", lambda: F.coalesce(F.length(_text(column)), F.lit(0)) == 0)


def min_length(column: str, least: int, name: str | None = None) -> Rule:
    """Text that is given must have at least ``least`` characters."""
    return Rule(name or f"{column}_too_short", lambda: F.length(_text(column)).between(1, least - 1))


def email(column: str, name: str | None = None) -> Rule:
    """Text that is given must look like an e-mail address."""
    return Rule(name or f"{column}_invalid", lambda: (F.length(_text(column)) > 0) & ~_text(column).rlike(EMAIL_PATTERN))


def whole(column: str, name: str | None = None) -> Rule:
    """Text that is given must be only digits 0-9."""
    return Rule(name or f"{column}_not_whole", lambda: (F.length(_text(column)) > 0) & ~_text(column).rlike(DIGITS_ONLY))


def equal(left: Callable[[], Column] | str, right: Callable[[], Column] | str, name: str) -> Rule:
    """Both must be given and equal; case counts. Each is a column name or a function that gives a column."""
    def value(side: Callable[[], Column] | str) -> Column:
        return F.col(side) if isinstance(side, str) else side()

    return Rule(name, lambda: ~F.coalesce(value(left) == value(right), F.lit(False)))


def checked_rows(df: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """``df`` with ``violations``, the names of the rules each row breaks in their order, and ``valid``."""
    broken = [F.when(F.coalesce(r.broken(), F.lit(False)), F.lit(r.name)) for r in rules]
    found = F.array_compact(F.array(*broken)) if broken else F.array().cast("array<string>")
    return df.withColumn("violations", found).withColumn("valid", F.size("violations") == 0)
