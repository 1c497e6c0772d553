"""Text cleaning expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from carelens.functions.util import as_col

SURROUNDING_WS = r"^\s+|\s+$"
DIGITS_ONLY = r"^[0-9]+$"


def strip_ws(c: Column | str) -> Column:
    """Remove surrounding white space (spaces, tabs, line breaks)."""
    return F.regexp_replace(as_col(c), SURROUNDING_WS, "")


def whole_number(c: Column | str, dtype: str = "int") -> Column:
    """Parse text that is only digits 0-9 once stripped; anything else is null.

    ``' 45'`` gives 45; ``'45.0'``, ``'0-14'``, ``'64 and over'`` and typos give null.
    """
    digits = F.regexp_extract(as_col(c), r"^\s*([0-9]+)\s*$", 1)
    return digits.try_cast(dtype)


def capitalized(c: Column | str) -> Column:
    """Stripped text with its first letter upper-case and the rest lower-case."""
    text = strip_ws(c)
    return F.concat(F.upper(F.substring(text, 1, 1)), F.lower(F.substring(text, 2, 1 << 30)))


def money_text(c: Column | str, scale: int = 2) -> Column:
    """Parse a typed amount such as ``'$1,200.50'`` or ``'412 per month'``.

    Drops ``$`` and ``,``, strips white space, then a trailing ``' per month'``; what
    remains must be digits with at most two decimals, else the result is null.
    """
    text = strip_ws(F.regexp_replace(as_col(c), r"[$,]", ""))
    text = F.regexp_replace(text, r" per month$", "")
    return F.when(text.rlike(r"^[0-9]+(\.[0-9]{1,2})?$"), text.try_cast(f"decimal(20,{scale})"))
