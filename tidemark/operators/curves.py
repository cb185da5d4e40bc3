"""What a long history of measurements looks like: where its level shifted, and the points that draw its curve."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Shares of explained variation this close, relatively, count as equal.
CLOSE = 1e-6


def level_shifts(rows: DataFrame, key: str, ts: str, value: str) -> DataFrame:
    """The instant that best splits each key's values into two levels.

    Every instant but a key's first is tried; the one that explains most of the
    squared deviations wins, the earliest among equals.  Returns key,
    shifted_at, n_before, n_after, mean_before, mean_after and explained (0 to
    1).  Values that are null, NaN or infinite don't count; a key whose values
    are all equal, or all at one instant, has no row.

    The sums before each instant are built in two steps, hours first and then
    instants within their hour, so one busy key spreads over as many tasks as it
    has hours.  Values are taken from the key's mean and scaled by its widest
    deviation, which keeps the sums of long histories precise.
    """
    finite = rows.where(F.col(value).isNotNull() & ~F.isnan(value) & (F.abs(value) < float("inf"))).select(key, ts, value)
    mean = F.avg(value)
    levels = finite.groupBy(key).agg(
        mean.alias("_mean"), F.greatest(F.max(value) - mean, mean - F.min(value)).alias("_width"), (F.max(value) > F.min(value)).alias("_varies")
    ).where("_varies").drop("_varies")
    scaled = (F.col(value) - F.col("_mean")) / F.col("_width")
    hour = F.date_trunc("hour", ts).alias("_hour")
    instants = finite.join(levels, key).groupBy(key, hour, ts, "_mean", "_width").agg(
        F.count(F.lit(1)).alias("_n"), F.sum(scaled).alias("_sum"), F.sum(scaled * scaled).alias("_squares")
    )
    hours = instants.groupBy(key, "_hour").agg(*(F.sum(c).alias(c) for c in ("_n", "_sum", "_squares")))
    earlier = Window.partitionBy(key).orderBy("_hour").rowsBetween(Window.unboundedPreceding, -1)
    ever = Window.partitionBy(key)
    hours = hours.select(
        key, "_hour", *(F.coalesce(F.sum(c).over(earlier), F.lit(0)).alias(f"{c}_earlier") for c in ("_n", "_sum")),
        *(F.sum(c).over(ever).alias(f"{c}_all") for c in ("_n", "_sum", "_squares")),
    )
    inside = Window.partitionBy(key, "_hour").orderBy(ts).rowsBetween(Window.unboundedPreceding, -1)
    before = {c: F.coalesce(F.sum(c).over(inside), F.lit(0)).alias(f"{c}_inside") for c in ("_n", "_sum")}
    splits = instants.select(key, "_hour", ts, "_mean", "_width", *before.values()).join(hours, [key, "_hour"])
    n, total = F.col("_n_all"), F.col("_sum_all")
    splits = splits.withColumns({"_before": F.col("_n_inside") + F.col("_n_earlier"), "_sum": F.col("_sum_inside") + F.col("_sum_earlier")})
    splits = splits.where("_before > 0")
    n1, s1 = F.col("_before"), F.col("_sum")
    between = F.pow(s1 - total * n1 / n, 2) * n / n1 / (n - n1)
    explained = F.least(F.lit(1.0), between / (F.col("_squares_all") - total * total / n))
    splits = splits.select(
        key, F.col(ts).alias("shifted_at"), n1.alias("n_before"), (n - n1).alias("n_after"),
        (F.col("_mean") + F.col("_width") * s1 / n1).alias("mean_before"),
        (F.col("_mean") + F.col("_width") * (total - s1) / (n - n1)).alias("mean_after"),
        explained.alias("explained"),
    )
    best = splits.groupBy(key).agg(F.max("explained").alias("_best"))
    leading = splits.join(best, key).where(F.col("explained") >= F.col("_best") * (1 - CLOSE)).drop("_best")
    columns = [c for c in leading.columns if c != key]
    return leading.groupBy(key).agg(F.min_by(F.struct(*columns), "shifted_at").alias("_row")).select(key, "_row.*")


def curve_points(rows: DataFrame, key: str, ts: str, value: str, id_col: str, parts: int = 100) -> DataFrame:
    """The rows that draw each key's curve: first, last, lowest and highest of every part of its time.

    The time from a key's first to its last value is cut into ``parts`` equal
    parts, in whole microseconds.  Equal instants go by ``id_col``, equal values
    by instant and then ``id_col``.  A row that is several of the four comes
    once.  Null and NaN values don't count.  Returns key, part, id_col, ts, value.
    Parts are summed up before the shuffle, so a busy key costs four rows per
    part and task.
    """
    known = rows.where(F.col(value).isNotNull() & ~F.isnan(value)).select(key, ts, value, id_col)
    span = known.groupBy(key).agg(F.unix_micros(F.min(ts)).alias("_from"), F.unix_micros(F.max(ts)).alias("_to"))
    length = F.greatest(F.col("_to") - F.col("_from"), F.lit(1))
    # A hundred times a span of microseconds passes 64 bits after 2,900 years.
    part = F.least(F.call_function("div", (F.unix_micros(ts) - F.col("_from")) * parts, length), F.lit(parts - 1)).cast("int")
    at = F.struct(F.col(ts).alias("t"), F.col(id_col).alias("i"), F.col(value).alias("v"))
    low = F.struct(F.col(value).alias("v"), F.col(ts).alias("t"), F.col(id_col).alias("i"))
    # Complements turn the order around without passing 64 bits.
    high = F.struct(F.col(value).alias("v"), F.bitwise_not(F.unix_micros(ts)).alias("t"), F.bitwise_not(id_col).alias("i"))
    ends = known.join(span, key).groupBy(key, part.alias("part")).agg(
        F.min(at).alias("first"), F.max(at).alias("last"), F.min(low).alias("low"), F.max_by(at, high).alias("high")
    )
    low_at = F.struct(F.col("low.t"), F.col("low.i"), F.col("low.v"))
    points = ends.select(key, "part", F.explode(F.array_distinct(F.array("first", "last", low_at, "high"))).alias("p"))
    return points.select(key, "part", F.col("p.i").alias(id_col), F.col("p.t").alias(ts), F.col("p.v").alias(value))
