"""Fixed category lists of the insurance domain and the expressions that use them."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from carelens.functions.text import strip_ws
from carelens.functions.util import as_col

# Metal tiers in report order, and the two marketplace words.
METAL_TIERS = ["Bronze", "Silver", "Gold", "Platinum"]
MARKETS = ["On", "Off"]

# Age bands of the premium report: (label, lowest age, highest age or None for open).
AGE_BANDS = [("20-29", 20, 29), ("30-39", 30, 39), ("40-49", 40, 49), ("50-59", 50, 59),
             ("60+", 60, None)]

# Coverage types, highest priority first, as spelled in reports.
COVERAGE_PRIORITY = ["Medicaid", "Medicare", "Employer", "Other Public", "Non-Group", "Uninsured"]

# Wide coverage-share columns and the coverage type each holds.
SHARE_COLUMNS = [("Employer", "employer"), ("Non-Group", "non_group"), ("Medicaid", "medicaid"),
                 ("Medicare", "medicare"), ("Other Public", "other_public"),
                 ("Uninsured", "uninsured")]


def age_band(age: Column | str, bands=AGE_BANDS) -> Column:
    """Label of the band holding ``age``; bands include both ends; other ages are null."""
    a = as_col(age)
    expr = None
    for label, lo, hi in bands:
        cond = (a >= lo) if hi is None else a.between(lo, hi)
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr


def coverage_key(c: Column | str) -> Column:
    """Normalised coverage text: stripped, lower-case, spaces as hyphens."""
    return F.regexp_replace(F.lower(strip_ws(c)), " ", "-")


def coverage_rank(c: Column | str, priority=COVERAGE_PRIORITY) -> Column:
    """Priority rank (1 = highest) of a coverage text, null when it is not a known type."""
    key = coverage_key(c)
    expr = None
    for rank, name in enumerate(priority, start=1):
        norm = name.lower().replace(" ", "-")
        expr = (F.when(key == norm, F.lit(rank)) if expr is None
                else expr.when(key == norm, F.lit(rank)))
    return expr


def coverage_name(rank: Column | str, priority=COVERAGE_PRIORITY) -> Column:
    """Report spelling of a priority rank."""
    return F.try_element_at(F.array(*[F.lit(p) for p in priority]), as_col(rank))
