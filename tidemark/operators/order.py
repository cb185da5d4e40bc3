"""Time order: positions in designated-timestamp order and backward scans for the newest rows."""

from __future__ import annotations

from datetime import timedelta, timezone

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidemark.operators.positions import with_tie_position
from tidemark.operators.table import TimeSeriesTable


def designated_order(table: TimeSeriesTable) -> DataFrame:
    """Every row's position in (timestamp, sequence) order and among its timestamp ties."""
    ts, seq = table.spec.ts_column, table.spec.seq_column
    return with_tie_position(table.read().select(seq, ts), ts, seq)


def latest(table: TimeSeriesTable, n: int = 20, symbol: str | None = None) -> DataFrame:
    """The ``n`` newest rows, newest first, with ``rank`` 1 for the newest.

    A time window that ends at the table's latest timestamp widens until it
    holds ``n`` rows (of ``symbol``, if given).  Files are sorted by time, so
    their statistics skip everything older.  The log's row counts of the newest
    partition give the first width.
    """
    ts, seq = table.spec.ts_column, table.spec.seq_column
    parts = [p for p in table.parts() if p.max_ts is not None]
    rows = table.read(buckets=set())
    if parts:
        newest, oldest = max(p.max_ts for p in parts), min(p.min_ts for p in parts)
        last = [p for p in parts if p.bucket == parts[-1].bucket]
        span = max(p.max_ts for p in last) - min(p.min_ts for p in last)
        width = max(span * (4 * n / sum(p.n_rows for p in last)), timedelta(seconds=1))
        while True:
            whole = width >= newest - oldest
            lo = (oldest if whole else newest - width).astimezone(timezone.utc)
            rows = table.read(lo=lo) if symbol is None else table.lookup(symbol, lo=lo)
            rows = rows.where(F.col(ts) >= F.lit(lo))
            if whole or rows.limit(n).count() >= n:
                break
            width *= 8
    order = [F.col(ts).desc(), F.col(seq).desc()] if seq else [F.col(ts).desc()]
    top = rows.orderBy(*order).limit(n)
    # The window runs over at most n rows.
    return top.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))
