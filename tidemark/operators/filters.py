"""Symbol, value and time filters, with partition pruning derived from the time bounds.

Spark prunes partitions only on partition columns.  The time helpers here turn
a partial-date range into the partitions it can touch, so a stored table lists
and reads only those folders, then filter rows on the timestamp itself.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.functions.periods import parse_period
from tidemark.operators.table import TimeSeriesTable


@dataclass(frozen=True)
class TimeRange:
    """[lo, hi] or [lo, hi) in UTC."""

    lo: datetime
    hi: datetime
    hi_inclusive: bool

    def predicate(self, ts: Column) -> Column:
        upper = ts <= F.lit(self.hi) if self.hi_inclusive else ts < F.lit(self.hi)
        return (ts >= F.lit(self.lo)) & upper


def between(lo_text: str, hi_text: str, whole_period: bool = False) -> TimeRange:
    """``ts BETWEEN lo AND hi`` for partial dates.

    Each bound is the first instant of the period it names and both are
    inclusive, so '2026-05' to '2026-06' covers May and the single instant
    2026-06-01T00:00:00.  With ``whole_period`` the upper period is covered in
    full: the range ends just before the next period starts.
    """
    lo = parse_period(lo_text).start
    hi = parse_period(hi_text)
    if whole_period:
        return TimeRange(lo, hi.end, hi_inclusive=False)
    return TimeRange(lo, hi.start, hi_inclusive=True)


def in_interval(text: str) -> TimeRange:
    """``ts IN '2026-02-13T15'``: the whole period the partial date names, end excluded."""
    period = parse_period(text)
    return TimeRange(period.start, period.end, hi_inclusive=False)


def read_range(table: TimeSeriesTable, rng: TimeRange, symbol: str | None = None) -> DataFrame:
    """Stored rows inside ``rng`` (and of one index value), reading only the partitions it overlaps."""
    kwargs = dict(lo=rng.lo, hi=rng.hi, hi_inclusive=rng.hi_inclusive)
    df = table.lookup(symbol, **kwargs) if symbol is not None else table.read(**kwargs)
    return df.where(rng.predicate(F.col(table.spec.ts_column)))


def symbol_is(symbol: str, column: str = "symbol") -> Column:
    """Exact text equality: case, blanks and Unicode as stored; null never matches."""
    return F.col(column) == F.lit(symbol)


def above(column: str, bound: float) -> Column:
    """Strictly greater; NaN is greater than every number, null never passes.

    NaN is asked for by name: Parquet statistics leave it out, so a pushed-down
    comparison alone would skip row groups whose numbers are all too small.
    """
    return (F.col(column) > F.lit(bound)) | F.isnan(column)


def trade_filter(symbol: str | None = None, min_price: float | None = None, min_amount: float | None = None) -> Column:
    """Conjunction of the flagship's symbol and bound predicates."""
    preds = [F.lit(True)]
    if symbol is not None:
        preds.append(symbol_is(symbol))
    if min_price is not None:
        preds.append(above("price", min_price))
    if min_amount is not None:
        preds.append(above("amount", min_amount))
    out = preds[0]
    for p in preds[1:]:
        out = out & p
    return out
