"""Exact duplicates: two Bloom filter passes find possible repeats, only those shuffle."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.llm.common import SPACE, settled, with_facts

# Slots of the filter: at most 2^26 / 64 words of 64 bits, 16 MB, are ever broadcast.
SLOTS = 1 << 26


def normalised(text: str) -> Column:
    """The text without white space; null counts as empty."""
    return F.regexp_replace(F.coalesce(F.col(text), F.lit("")), SPACE, "")


def _slots(digest: Column) -> list[Column]:
    """Two filter slots from independent stretches of the hexadecimal digest."""
    return [F.conv(F.substring(digest, at, 8), 16, 10).cast("long") % SLOTS for at in (1, 17)]


def _crowded(digests: DataFrame) -> DataFrame:
    """First pass: filter slots that two or more rows set, 64 to a word."""
    slots = digests.select(F.explode(F.array(*_slots(F.col("text_sha256")))).alias("slot"))
    often = slots.groupBy("slot").count().where("count > 1")
    return often.groupBy(F.expr("slot div 64").alias("word")).agg(
        F.bit_or(F.expr("shiftleft(1L, cast(slot % 64 as int))")).alias("bits")
    )


def _possible_repeats(digests: DataFrame, crowded: DataFrame) -> DataFrame:
    """Second pass: adds ``repeated``, false only where no other row has the same digest."""
    marked = digests
    for i, slot in enumerate(_slots(F.col("text_sha256"))):
        words = F.broadcast(crowded.select(F.col("word").alias(f"_w{i}"), F.col("bits").alias(f"_b{i}")))
        marked = marked.withColumn(f"_s{i}", slot).join(words, F.expr(f"_s{i} div 64 = _w{i}"), "left")
    hit = [F.coalesce(F.expr(f"shiftright(_b{i}, cast(_s{i} % 64 as int)) & 1"), F.lit(0)) == 1 for i in (0, 1)]
    return marked.withColumn("repeated", hit[0] & hit[1]).drop(*[f"_{c}{i}" for c in "swb" for i in (0, 1)])


def duplicates(docs: DataFrame) -> DataFrame:
    """Which documents repeat another's text, white space aside.

    Input columns: doc_id, text; others are ignored.  Returns one row per input
    row: doc_id, keep_id, group_size, kept, text_sha256.  Of equal texts the
    one with the most code points stays, then the smallest doc_id; a null
    doc_id stays only where all lack one.  Null, empty and blank texts are
    equal.  Of rows that repeat doc_id and length too, one is kept.  An empty
    table gives no rows.
    """
    digests = settled(
        docs.select(
            "doc_id",
            F.coalesce(F.char_length("text"), F.lit(0)).alias("points"),
            F.sha2(normalised("text"), 256).alias("text_sha256"),
        )
    ).withColumn("row", F.monotonically_increasing_id())
    marked = _possible_repeats(digests, _crowded(digests))
    alone = marked.where("not repeated").select(
        "doc_id", F.col("doc_id").alias("keep_id"), F.lit(1).cast("long").alias("group_size"), F.lit(True).alias("kept"), "text_sha256"
    )
    some = marked.where("repeated")
    best = some.groupBy("text_sha256").agg(
        F.count("*").alias("group_size"), F.max(F.struct("points", -F.col("doc_id"), -F.col("row"))).alias("best")
    )
    best = best.select("text_sha256", "group_size", (-F.col("best.col2")).alias("keep_id"), (-F.col("best.col3")).alias("keep_row"))
    grouped = with_facts(some, best, "text_sha256", "inner").select(
        "doc_id", "keep_id", "group_size", (F.col("row") == F.col("keep_row")).alias("kept"), "text_sha256"
    )
    return alone.unionByName(grouped)


def without_duplicates(docs: DataFrame) -> DataFrame:
    """``docs`` without the rows that :func:`duplicates` does not keep; columns unchanged.

    Rows that may repeat another shuffle by digest, already reduced to the best
    row of each digest in their own partition; all others pass straight through.
    """
    digests = docs.select(F.sha2(normalised("text"), 256).alias("text_sha256"))
    crowded = settled(_crowded(digests))
    whole = F.struct(*[F.col(c) for c in docs.columns]).alias("_row")
    rows = docs.select(
        whole, F.sha2(normalised("text"), 256).alias("text_sha256"),
        F.struct(F.coalesce(F.char_length("text"), F.lit(0)), -F.col("doc_id")).alias("_rank"),
    )
    marked = _possible_repeats(rows, crowded)
    best = marked.where("repeated").groupBy("text_sha256").agg(F.max_by("_row", "_rank").alias("_row"))
    return marked.where("not repeated").select("_row.*").unionByName(best.select("_row.*"))
