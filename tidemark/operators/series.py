"""Series operators: even time slots, earlier rows of other groups, values as once known, conflicts settled."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def even_series(rows: DataFrame, key: str, ts: str, value: str, minutes: int = 5) -> DataFrame:
    """(key, slot_start, n_readings, mean_reading): one row per slot from a key's first value to its last.

    A silent slot counts 0 and repeats the mean of the latest slot with values.
    Null and NaN values don't count.  Rows are averaged per slot before the
    window, so what one key brings there grows with time, not with its rows.
    """
    seconds = minutes * 60
    slot = F.floor(F.unix_micros(ts) / F.lit(seconds * 1_000_000)).cast("long")
    slots = (
        rows.where(F.col(value).isNotNull() & ~F.isnan(value))
        .groupBy(key, slot.alias("_slot"))
        .agg(F.count(F.lit(1)).alias("n_readings"), F.avg(value).alias("mean_reading"))
    )
    following = F.lead("_slot").over(Window.partitionBy(key).orderBy("_slot"))
    until = F.coalesce(following - 1, F.col("_slot"))
    filled = slots.withColumn("_until", until).withColumn("_at", F.explode(F.sequence("_slot", "_until")))
    return filled.select(
        key,
        F.timestamp_seconds(F.col("_at") * seconds).alias("slot_start"),
        F.when(F.col("_at") == F.col("_slot"), F.col("n_readings")).otherwise(0).alias("n_readings"),
        "mean_reading",
    )


def latest_elsewhere(rows: DataFrame, key: str, place: str, ts: str, seq: str, value: str) -> DataFrame:
    """Each row with ``ref_seq`` and ``ref_value``: its key's latest earlier row at another place.

    That row is the one just before the run of equal places which the row
    stands in.  Each key is cut by hours, so that a busy key spreads over many
    tasks.  An hour whose first run began earlier gets the row it refers to from
    a summary: the first and last row per key, hour and place, which always
    holds it.
    """
    rows = rows.withColumn("_hour", F.date_trunc("hour", ts))
    row = F.struct(ts, seq, value)
    ends = rows.groupBy(key, "_hour", place).agg(F.min(row).alias("lo"), F.max(row).alias("hi"))
    marks = ends.select(key, "_hour", place, F.explode(F.array_distinct(F.array("lo", "hi"))).alias("_row"))
    marks = marks.select(key, "_hour", place, "_row.*")

    in_key = Window.partitionBy(key).orderBy(ts, seq)
    marks = _before_run(marks, in_key, place, seq, value)
    opening = F.coalesce(F.lag("_hour").over(in_key) != F.col("_hour"), F.lit(True))
    openings = marks.withColumn("_opening", opening).where(F.col("_opening") & F.col("_ref").isNotNull())
    carried = openings.select(
        key, "_hour", F.col(f"_ref.{place}").alias(place), F.col(f"_ref.{seq}").alias(seq), F.col(f"_ref.{value}").alias(value),
        F.lit(0).alias("_own"),
    )
    both = rows.withColumn("_own", F.lit(1)).unionByName(carried, allowMissingColumns=True)
    in_hour = Window.partitionBy(key, "_hour").orderBy("_own", ts, seq)
    found = _before_run(both, in_hour, place, seq, value).where(F.col("_own") == 1)
    return found.withColumns({"ref_seq": F.col(f"_ref.{seq}"), "ref_value": F.col(f"_ref.{value}")}).drop("_hour", "_own", "_ref")


def _before_run(rows: DataFrame, window, place: str, seq: str, value: str) -> DataFrame:
    """Add ``_ref``: the row before the current run of rows with one place."""
    previous = F.lag(F.struct(place, seq, value)).over(window)
    turned = rows.withColumn("_previous", previous)
    turned = turned.withColumn("_turn", F.when(F.col(f"_previous.{place}") != F.col(place), F.col("_previous")))
    running = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return turned.withColumn("_ref", F.last("_turn", ignorenulls=True).over(running)).drop("_previous", "_turn")


def values_as_known(rows: DataFrame, key: str, ts: str, seq: str, value: str, arrived: str) -> DataFrame:
    """(key, as_of, seq, ts, value): each key's latest value as it was known at every UTC midnight.

    A row is known from ``arrived`` on, whatever its ``ts``; of the known rows
    the greatest (ts, seq) is shown.  A key's midnights run from the first at
    which one of its rows is known to the last before anything else arrived.
    Rows are reduced to the best one per key and day of arrival before the
    window, so what one key brings there grows with time, not with its rows.
    """
    midnight = F.unix_date(F.to_date(F.timestamp_micros(F.unix_micros(arrived) - 1))) + 1
    news = rows.groupBy(key, midnight.alias("_day")).agg(F.max(F.struct(ts, seq, value)).alias("_row"))
    last = rows.agg(F.max(F.unix_date(F.to_date(arrived)))).scalar()
    in_key = Window.partitionBy(key).orderBy("_day")
    shown = news.withColumns({"_best": F.max("_row").over(in_key), "_next": F.lead("_day").over(in_key)})
    shown = shown.withColumn("_until", F.coalesce(F.col("_next") - 1, last)).where("_day <= _until")
    return shown.withColumn("_at", F.explode(F.sequence("_day", "_until"))).select(
        key, F.date_from_unix_date("_at").cast("timestamp").alias("as_of"), *(f"_best.{c}" for c in (seq, ts, value))
    )


def settle_conflicts(rows: DataFrame, key: str, ts: str, value: str) -> DataFrame:
    """(key, ts, value, n_values): one value per instant where a key may have reported several.

    An instant with one distinct value is sound.  Elsewhere the value nearest to
    the latest earlier sound one stays, or to the first sound one where none is
    earlier; of equally near values the lower.  A key without any sound instant
    keeps its least values.  Null, NaN and infinite values don't count.

    Sound values reach later hours through a summary of one row per key and
    hour, so one busy key spreads over as many tasks as it has hours.  Only
    disputed instants look at their values again.
    """
    finite = rows.where(F.col(value).isNotNull() & ~F.isnan(value) & (F.abs(value) < float("inf"))).select(key, ts, value)
    instants = finite.groupBy(key, F.date_trunc("hour", ts).alias("_hour"), ts).agg(
        F.count_distinct(value).alias("n_values"), F.min(value).alias("_least")
    ).withColumn("_sound", F.when(F.col("n_values") == 1, F.col("_least")))
    when_sound = F.when(F.col("n_values") == 1, F.col(ts))
    hours = instants.groupBy(key, "_hour").agg(F.min_by("_sound", when_sound).alias("_first"), F.max_by("_sound", when_sound).alias("_last"))
    in_key = Window.partitionBy(key).orderBy("_hour")
    earlier = in_key.rowsBetween(Window.unboundedPreceding, -1)
    ever = in_key.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    hours = hours.select(
        key, "_hour", F.last("_last", ignorenulls=True).over(earlier).alias("_carried"), F.first("_first", ignorenulls=True).over(ever).alias("_opening")
    )
    inside = Window.partitionBy(key, "_hour").orderBy(ts).rowsBetween(Window.unboundedPreceding, -1)
    guided = instants.withColumn("_inside", F.last("_sound", ignorenulls=True).over(inside)).join(hours, [key, "_hour"])
    sound = guided.where("n_values = 1").select(key, ts, F.col("_least").alias(value), "n_values")
    disputed = guided.where("n_values > 1").select(key, ts, "n_values", F.coalesce("_inside", "_carried", "_opening").alias("_guide"))
    nearest = F.struct(F.abs(F.col(value) - F.col("_guide")), value)
    settled = finite.join(disputed, [key, ts]).groupBy(key, ts).agg(F.min_by(value, nearest).alias(value), F.first("n_values").alias("n_values"))
    return sound.unionByName(settled)
