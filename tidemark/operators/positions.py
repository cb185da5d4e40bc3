"""Global row positions without moving every row into one task.

``row_number()`` over an unpartitioned window sends the whole input to a
single task.  Instead the rows are range-partitioned on the order, sorted
inside each partition and checkpointed so partition contents are fixed;
each partition's row count gives its starting offset, and
``monotonically_increasing_id`` (partition index in the high bits, row index
in the low 33 bits) gives every row its place inside its partition.
"""

from __future__ import annotations

from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_LOW_BITS = (1 << 33) - 1


def by_range(values: dict[int, int], part: Column) -> Column:
    """The entry of ``values`` for range partition ``part`` (0 where it has none), as an array lookup."""
    dense = [values.get(p, 0) for p in range(max(values, default=0) + 1)]
    return F.element_at(F.array(*[F.lit(v).cast("long") for v in dense]), part.cast("int") + 1)


def _ranged(df: DataFrame, keys: list[str]) -> DataFrame:
    """Rows in global order, with their range partition ``_part`` and 0-based place ``_place`` in it."""
    rows = df.repartitionByRange(*keys).sortWithinPartitions(*keys).checkpoint(eager=True)
    rid = F.monotonically_increasing_id()
    tagged = rows.withColumn("_rid", rid)
    return tagged.select(
        *df.columns, F.shiftright("_rid", 33).alias("_part"), F.col("_rid").bitwiseAND(F.lit(_LOW_BITS)).alias("_place")
    )


def _starts(counts: dict[int, int]) -> dict[int, int]:
    """Rows before each key, in key order."""
    keys = sorted(counts)
    return dict(zip(keys, accumulate([0] + [counts[k] for k in keys[:-1]])))


def with_position(df: DataFrame, order: list[str], out: str = "pos", group: str | None = None) -> DataFrame:
    """Add ``out``: the 1-based position of each row in ``order``.

    ``order`` must be a total order (unique per row).  With ``group`` the
    position restarts at 1 for each value of that column, which must lead
    ``order``; only per-group row counts (one row per group) reach the driver.
    """
    keys = ([group] if group and group not in order[:1] else []) + list(order)
    rows = _ranged(df, keys)
    starts = _starts({r[0]: r[1] for r in rows.groupBy("_part").count().collect()})
    result = rows.withColumn(out, by_range(starts, F.col("_part")) + F.col("_place") + 1).drop("_part", "_place")
    if group:
        before = _starts({r[0]: r[1] for r in rows.groupBy(group).count().collect() if r[0] is not None})
        # One row per group: table partitions, whose list the log holds anyway.
        offsets = df.sparkSession.createDataFrame(list(before.items()), f"`{group}` long, _before long")
        result = result.join(F.broadcast(offsets), group, "left")
        result = result.withColumn(out, F.col(out) - F.coalesce("_before", F.lit(0))).select(*df.columns, out)
    return result


def with_tie_position(df: DataFrame, value: str, tie: str, out: str = "pos", tie_out: str = "tie_pos") -> DataFrame:
    """Positions in (``value``, ``tie``) order, overall and among the rows of equal ``value``.

    A value that many rows share spans several range partitions.  Each of them
    numbers its own share, and adds how many rows earlier partitions hold of
    the value it begins with; no task sees all rows of one value.
    """
    rows = _ranged(df, [value, tie])
    shares = rows.groupBy("_part", value).count()
    edges = shares.groupBy("_part").agg(
        F.sum("count").alias("n"), F.min(value).alias("lo"), F.max(value).alias("hi"), F.max_by("count", value).alias("tail")
    )
    counts, carried, last, run = {}, {}, None, 0
    for r in sorted(edges.collect(), key=lambda r: r["_part"]):
        carried[r["_part"]] = run if r["lo"] == last else 0
        run = r["tail"] + (carried[r["_part"]] if r["lo"] == r["hi"] else 0)
        last = r["hi"]
        counts[r["_part"]] = r["n"]
    share = Window.partitionBy("_part", value).orderBy("_place")
    numbered = rows.withColumn("_n", F.row_number().over(share))
    # A share that starts at place 0 continues the value of the partition before.
    before = F.when(F.col("_place") == F.col("_n") - 1, by_range(carried, F.col("_part"))).otherwise(0)
    position = by_range(_starts(counts), F.col("_part")) + F.col("_place") + 1
    return numbered.select(*df.columns, position.alias(out), (F.col("_n") + before).cast("int").alias(tie_out))
