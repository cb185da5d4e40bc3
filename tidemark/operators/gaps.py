"""Ranges of whole numbers that a table lacks."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Numbers that share all but their low 6 bits share one 64-bit bitmap.
WORD_BITS = 6
# Cells in which neighbours are compared, by the low bits that their numbers may differ in.
# Whatever the data, a cell holds at most 2^19 runs at first and 2^20 cells of the level below after that.
CELLS = (20, 40, 60)


def _places(bits: Column) -> Column:
    """Places from 0 to 63 whose bit is set."""
    return F.filter(F.sequence(F.lit(0), F.lit(63)), lambda i: F.expr("1L").bitwiseAND(F.call_function("shiftrightunsigned", bits, i)) == 1)


def missing_ranges(numbers: DataFrame, column: str, first: str = "first", last: str = "last") -> DataFrame:
    """(first, last) of every unbroken run of numbers missing between the least and the greatest of ``column``.

    Repeated numbers count once and nulls don't count.  Each task folds its rows
    into bitmaps of 64 numbers before the shuffle, so copies and neighbours cost
    nothing there.  Runs of present numbers are then compared within cells, and
    the ends of those within ever larger cells, so no task holds them all, and a
    gap costs the same however wide it is.
    """
    n = F.col(column)
    words = numbers.where(n.isNotNull()).groupBy(F.shiftright(n, WORD_BITS).alias("_word")).agg(
        F.bit_or(F.call_function("shiftleft", F.lit(1).cast("long"), n.bitwiseAND(63).cast("int"))).alias("_bits")
    )
    bits, base = F.col("_bits"), F.call_function("shiftleft", F.col("_word"), F.lit(WORD_BITS))
    # A run begins at a bit whose lower neighbour is unset and ends at one whose upper neighbour is.
    starts = _places(bits.bitwiseAND(F.bitwise_not(F.call_function("shiftleft", bits, F.lit(1)))))
    ends = _places(bits.bitwiseAND(F.bitwise_not(F.call_function("shiftrightunsigned", bits, F.lit(1)))))
    whole = F.array(F.struct(F.lit(0).alias("lo"), F.lit(63).alias("hi")))
    inner = F.when(bits == -1, whole).otherwise(F.arrays_zip(starts.alias("lo"), ends.alias("hi")))
    runs = words.select(base.alias("_base"), F.explode(inner).alias("_run"))
    level = runs.select((F.col("_base") + F.col("_run.lo")).alias("lo"), (F.col("_base") + F.col("_run.hi")).alias("hi"))

    found = None
    for cell in (*CELLS, None):
        # At last the few largest cells are compared with each other.
        within = Window.partitionBy(F.lit(0) if cell is None else F.shiftright("lo", cell))
        following = level.withColumn("_next", F.lead("lo").over(within.orderBy("lo")))
        gaps = following.where(F.col("_next") - 1 > F.col("hi")).select(
            (F.col("hi") + 1).alias(first), (F.col("_next") - 1).alias(last)
        )
        found = gaps if found is None else found.unionByName(gaps)
        if cell is not None:
            level = level.groupBy(F.shiftright("lo", cell).alias("_cell")).agg(F.min("lo").alias("lo"), F.max("hi").alias("hi")).drop("_cell")
    return found
