"""Partial dates such as '2026', '2026-02' or '2026-02-13T15:30'.

A partial date names a period: its first instant and the first instant of the
next period of the same precision.  Text must be zero-padded and name a real
calendar date and time; anything else is rejected.
"""

from __future__ import annotations

import re
from dataclasses import dataclass
from datetime import datetime, timedelta, timezone

from pyspark.sql import Column
from pyspark.sql import functions as F

UTC = timezone.utc

# Accepted shapes, from year to second precision, with the Spark datetime
# pattern that parses each one and the unit that ends the period.
PRECISIONS = (
    (4, "yyyy", "YEAR"),
    (7, "yyyy-MM", "MONTH"),
    (10, "yyyy-MM-dd", "DAY"),
    (13, "yyyy-MM-dd'T'HH", "HOUR"),
    (16, "yyyy-MM-dd'T'HH:mm", "MINUTE"),
    (19, "yyyy-MM-dd'T'HH:mm:ss", "SECOND"),
)
PERIOD_PATTERN = r"^[0-9]{4}(-[0-9]{2}(-[0-9]{2}(T[0-9]{2}(:[0-9]{2}(:[0-9]{2})?)?)?)?)?$"
_PY_FORMATS = {4: "%Y", 7: "%Y-%m", 10: "%Y-%m-%d", 13: "%Y-%m-%dT%H", 16: "%Y-%m-%dT%H:%M", 19: "%Y-%m-%dT%H:%M:%S"}
_PERIOD_RE = re.compile(PERIOD_PATTERN)


@dataclass(frozen=True)
class Period:
    start: datetime
    end: datetime


def _advance(start: datetime, length: int) -> datetime:
    if length == 4:
        return start.replace(year=start.year + 1)
    if length == 7:
        return start.replace(year=start.year + start.month // 12, month=start.month % 12 + 1)
    step = {10: timedelta(days=1), 13: timedelta(hours=1), 16: timedelta(minutes=1), 19: timedelta(seconds=1)}
    return start + step[length]


def parse_period(text: str) -> Period:
    """Parse a partial date given as a literal; raise ValueError when malformed."""
    if text is None:
        raise ValueError("period is null")
    t = text.strip()
    if not _PERIOD_RE.match(t):
        raise ValueError(f"malformed period {text!r}")
    try:
        start = datetime.strptime(t, _PY_FORMATS[len(t)]).replace(tzinfo=UTC)
    except ValueError as exc:
        raise ValueError(f"malformed period {text!r}") from exc
    return Period(start, _advance(start, len(t)))


def period_start(text: Column) -> Column:
    """First instant of the period a partial-date column names; null when malformed."""
    t = F.regexp_replace(text, r"^\s+|\s+$", "")
    n = F.length(t)
    parsed = None
    for length, pattern, _ in PRECISIONS:
        branch = F.try_to_timestamp(t, F.lit(pattern))
        parsed = F.when(n == length, branch) if parsed is None else parsed.when(n == length, branch)
    return F.when(t.rlike(PERIOD_PATTERN), parsed)


def period_end(text: Column) -> Column:
    """First instant of the next period of the same precision; null when malformed.

    The start appears once, plus one interval of the text's precision, so
    the expression stays small enough for whole-stage code generation.
    """
    n = F.length(F.regexp_replace(text, r"^\s+|\s+$", ""))

    def one(length: int) -> Column:
        return F.when(n == length, F.lit(1)).otherwise(F.lit(0))

    step = F.make_interval(one(4), one(7), F.lit(0), one(10), one(13), one(16), one(19).cast("decimal(18,6)"))
    return period_start(text) + step


def period_bounds(text: Column, prefix: str) -> list[Column]:
    """``<prefix>_start`` and ``<prefix>_end`` columns for a partial-date column."""
    return [period_start(text).alias(f"{prefix}_start"), period_end(text).alias(f"{prefix}_end")]
