"""Time buckets: the UTC start of a row's hour, day, week, month or year.

A bucket is named by the number yyyyMMddHH of its first instant, for every
unit alike (weeks start on Monday 00:00).  The same rule exists twice: as a
Column expression for rows, and in Python for the bounds a query prunes by.
"""

from __future__ import annotations

from datetime import datetime, timedelta, timezone

from pyspark.sql import Column
from pyspark.sql import functions as F

from tidemark.spec import UNITS

UTC = timezone.utc


def bucket_start(ts: Column, unit: str) -> Column:
    """First instant of the unit holding ``ts`` (session time zone must be UTC)."""
    return F.date_trunc(unit, ts)


def bucket_key(ts: Column, unit: str) -> Column:
    """yyyyMMddHH of the bucket start, as a long; integer arithmetic only."""
    start = bucket_start(ts, unit)
    return (
        F.year(start).cast("long") * 1000000
        + F.month(start) * 10000
        + F.dayofmonth(start) * 100
        + F.hour(start)
    )


def key_to_datetime(key: int) -> datetime:
    key = int(key)
    return datetime(key // 1000000, key // 10000 % 100, key // 100 % 100, key % 100, tzinfo=UTC)


def datetime_to_key(dt: datetime) -> int:
    return dt.year * 1000000 + dt.month * 10000 + dt.day * 100 + dt.hour


def _as_utc(dt: datetime) -> datetime:
    return dt.replace(tzinfo=UTC) if dt.tzinfo is None else dt.astimezone(UTC)


def truncate(dt: datetime, unit: str) -> datetime:
    """Python twin of :func:`bucket_start`."""
    dt = _as_utc(dt)
    if unit == "hour":
        return dt.replace(minute=0, second=0, microsecond=0)
    day = dt.replace(hour=0, minute=0, second=0, microsecond=0)
    if unit == "day":
        return day
    if unit == "week":
        return day - timedelta(days=day.weekday())
    if unit == "month":
        return day.replace(day=1)
    if unit == "year":
        return day.replace(month=1, day=1)
    raise ValueError(f"unknown unit {unit!r}; use one of {UNITS}")


def next_start(start: datetime, unit: str) -> datetime:
    """First instant of the bucket after the one starting at ``start``."""
    if unit == "hour":
        return start + timedelta(hours=1)
    if unit == "day":
        return start + timedelta(days=1)
    if unit == "week":
        return start + timedelta(days=7)
    if unit == "month":
        return start.replace(year=start.year + start.month // 12, month=start.month % 12 + 1)
    if unit == "year":
        return start.replace(year=start.year + 1)
    raise ValueError(f"unknown unit {unit!r}; use one of {UNITS}")


def bucket_end(key: int, unit: str) -> datetime:
    return next_start(key_to_datetime(key), unit)


def overlapping(key: int, unit: str, lo: datetime | None, hi: datetime | None, hi_inclusive: bool) -> bool:
    """Whether bucket ``key`` can hold an instant of [lo, hi] (or [lo, hi))."""
    start = key_to_datetime(key)
    end = next_start(start, unit)
    if lo is not None and end <= _as_utc(lo):
        return False
    if hi is not None:
        hi = _as_utc(hi)
        if start > hi or (not hi_inclusive and start >= hi):
            return False
    return True
