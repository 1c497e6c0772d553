"""UTC calendar buckets and time-range bounds.

Buckets are computed from microseconds since the epoch, so they are UTC whatever the
session time zone is.
"""

from __future__ import annotations

from datetime import datetime, timedelta, timezone

from pyspark.sql import Column
from pyspark.sql import functions as F

from carelens.functions.util import as_col

MICROS_PER_HOUR = 3_600_000_000
MICROS_PER_DAY = 86_400_000_000


def utc_date(ts: Column | str) -> Column:
    """UTC calendar date of a timestamp."""
    micros = F.unix_micros(as_col(ts))
    return F.date_from_unix_date(F.floor(micros / F.lit(MICROS_PER_DAY)).cast("int"))


def utc_month(ts: Column | str) -> Column:
    """First day of the UTC calendar month of a timestamp."""
    return F.trunc(utc_date(ts), "month")


def utc_hour(ts: Column | str) -> Column:
    """Start of the UTC hour of a timestamp."""
    micros = F.unix_micros(as_col(ts))
    return F.timestamp_micros(micros - F.pmod(micros, F.lit(MICROS_PER_HOUR)))


def as_utc(value: datetime | str) -> datetime:
    """A timezone-aware UTC datetime from an ISO string or datetime (naive means UTC)."""
    if isinstance(value, str):
        value = datetime.fromisoformat(value.replace("Z", "+00:00"))
    if value.tzinfo is None:
        value = value.replace(tzinfo=timezone.utc)
    return value.astimezone(timezone.utc)


def timeframe(end: datetime | str, start: datetime | str | None = None,
              default_days: int = 14) -> tuple[datetime, datetime]:
    """Absolute range ``[start, end)``; a missing start is ``default_days`` before the end."""
    end_ts = as_utc(end)
    start_ts = as_utc(start) if start is not None else end_ts - timedelta(days=default_days)
    return start_ts, end_ts


UNITS = ("minutes", "hours", "days", "weeks", "months", "years")


def _truncate(moment: datetime, unit: str) -> datetime:
    if unit == "minutes":
        return moment.replace(second=0, microsecond=0)
    if unit == "hours":
        return moment.replace(minute=0, second=0, microsecond=0)
    day = moment.replace(hour=0, minute=0, second=0, microsecond=0)
    if unit == "days":
        return day
    if unit == "weeks":
        return day - timedelta(days=day.weekday())
    if unit == "months":
        return day.replace(day=1)
    if unit == "years":
        return day.replace(month=1, day=1)
    raise ValueError(f"unknown unit: {unit}")


def _shift(moment: datetime, n: int, unit: str) -> datetime:
    if unit in ("minutes", "hours", "days", "weeks"):
        return moment + timedelta(**{unit: n})
    months = n * (12 if unit == "years" else 1)
    total = moment.year * 12 + (moment.month - 1) + months
    return moment.replace(year=total // 12, month=total % 12 + 1)


def recent_range(now: datetime | str, n: int, unit: str,
                 include_current: bool) -> tuple[datetime, datetime]:
    """Relative range as ``[start, end)`` in UTC.

    ``include_current=True`` is "this N units": the current unit and the N-1 before it,
    ending now. ``False`` is "previous N units": the N whole units before the current one.
    """
    current = _truncate(as_utc(now), unit)
    if include_current:
        return _shift(current, -(n - 1), unit), as_utc(now)
    return _shift(current, -n, unit), current


GRAINS = ("hour", "day", "month")


def utc_start(ts: Column | str, grain: str) -> Column:
    """First moment, as a timestamp, of the UTC hour, day or month of a timestamp."""
    if grain == "hour":
        return utc_hour(ts)
    day = {"day": utc_date, "month": utc_month}[grain](ts)
    return F.timestamp_micros(F.unix_date(day).cast("long") * MICROS_PER_DAY)
