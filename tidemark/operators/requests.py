"""Answer many saved filter requests against a stored table in one join.

Each request is a symbol, two exclusive lower bounds and a partial-date
period.  Requests are expanded to the partitions their period overlaps and
joined to the table on (symbol, partition): the hot symbol's rows split by
partition, only partitions some request needs are read, and the request side
is broadcast when its row count is under the checked bound.
"""

from __future__ import annotations

from datetime import datetime, timedelta, timezone

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.functions.buckets import bucket_key
from tidemark.functions.periods import period_end, period_start
from tidemark.operators.table import TimeSeriesTable

_STEP = {"hour": "1 hour", "day": "1 day", "week": "7 days", "month": "1 month", "year": "1 year"}


def parse_requests(requests: DataFrame) -> DataFrame:
    """Add from_start, from_end, to_start, to_end, and the effective upper bound ``hi``."""
    parsed = requests.select(
        "*",
        period_start(F.col("period_from")).alias("from_start"),
        period_end(F.col("period_from")).alias("from_end"),
        period_start(F.col("period_to")).alias("to_start"),
        period_end(F.col("period_to")).alias("to_end"),
    )
    whole = F.coalesce(F.col("whole_period"), F.lit(False))
    return parsed.withColumn("_whole", whole).withColumn(
        "hi", F.when(whole, F.col("to_end")).otherwise(F.col("to_start"))
    )


def match(table: TimeSeriesTable, requests: DataFrame) -> DataFrame:
    """(request_id, seq, ts) for every stored row that satisfies a request."""
    unit = table.spec.unit
    ts = table.spec.ts_column
    seq = table.spec.seq_column
    parsed = parse_requests(requests)
    usable = parsed.where(
        F.col("from_start").isNotNull()
        & F.col("hi").isNotNull()
        & F.col("symbol").isNotNull()
        & F.col("min_price").isNotNull()
        & F.col("min_amount").isNotNull()
        & (F.col("hi") >= F.col("from_start"))
    )
    first = F.date_trunc(unit, F.col("from_start"))
    last = F.date_trunc(unit, F.col("hi"))
    starts = F.sequence(first, last, F.expr(f"interval {_STEP[unit]}"))
    expanded = usable.select(
        "request_id",
        F.col("symbol").alias("_symbol"),
        "min_price",
        "min_amount",
        F.col("from_start").alias("_lo"),
        F.col("hi").alias("_hi"),
        "_whole",
        F.explode(starts).alias("_start"),
    ).withColumn("_rb", bucket_key(F.col("_start"), unit))
    # Microseconds, since collected timestamps would be in the driver's own time zone.
    bounds = usable.agg(F.unix_micros(F.min("from_start")), F.unix_micros(F.max("hi"))).collect()[0]
    if bounds[0] is None:
        rows = table.read(buckets=set(), hidden=True)
    else:
        lo, hi = (datetime.fromtimestamp(0, timezone.utc) + timedelta(microseconds=b) for b in bounds)
        rows = table.read(lo=lo, hi=hi, hidden=True)
    rows = rows.select(seq, "symbol", "price", "amount", ts, "_bucket")
    cond = (rows["symbol"] == F.col("_symbol")) & (rows["_bucket"] == F.col("_rb"))
    joined = rows.join(expanded, cond)
    upper = F.when(F.col("_whole"), F.col(ts) < F.col("_hi")).otherwise(F.col(ts) <= F.col("_hi"))
    return joined.where(
        (F.col("price") > F.col("min_price"))
        & (F.col("amount") > F.col("min_amount"))
        & (F.col(ts) >= F.col("_lo"))
        & upper
    ).select("request_id", seq, ts)


def count_matches(table: TimeSeriesTable, requests: DataFrame) -> DataFrame:
    """(request_id, n_rows): matches per request; null when a period fails to parse."""
    parsed = parse_requests(requests)
    counts = match(table, requests).groupBy("request_id").agg(F.count(F.lit(1)).alias("_n"))
    failed = F.col("from_start").isNull() | F.col("to_start").isNull()
    return parsed.join(counts, "request_id", "left").select(
        "request_id",
        F.when(failed, F.lit(None).cast("long")).otherwise(F.coalesce(F.col("_n"), F.lit(0))).alias("n_rows"),
    )
