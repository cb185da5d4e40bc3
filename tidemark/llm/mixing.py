"""Mix sources to target weights by systematic sampling."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidemark.llm.common import settled, word_count

_LOW = (1 << 33) - 1


def _numbered(rows: DataFrame, order: list, group: list[str]) -> DataFrame:
    """Adds ``_rank``, each row's place in its group (from 0), without gathering a group in one task.

    Rows are range-partitioned in ``order``, which ``group`` leads, and written.
    A row's place is its place in its partition plus what earlier partitions
    hold of the group; only those counts, one per partition and group, are summed up.
    """
    placed = settled(rows.repartitionByRange(*order).sortWithinPartitions(*order))
    placed = placed.withColumn("_id", F.monotonically_increasing_id())
    placed = placed.withColumns({"_part": F.shiftright("_id", 33), "_at": F.col("_id").bitwiseAND(F.lit(_LOW))})
    held = placed.groupBy("_part", *group).agg(F.min("_at").alias("_from"), F.count("*").alias("_n"))
    before = Window.partitionBy(*group).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    held = held.withColumn("_base", F.coalesce(F.sum("_n").over(before), F.lit(0)) - F.col("_from")).drop("_n", "_from")
    return placed.join(held, ["_part", *group]).withColumn("_rank", F.col("_at") + F.col("_base")).drop("_id", "_part", "_at", "_base")


def targets(sizes: DataFrame, weights: tuple[int, ...], share: float, most: float) -> DataFrame:
    """Adds ``target`` to one row per source (nameless, name, source_size).

    Sources by code point, the nameless one last, weigh ``weights`` in turn and
    share ``share`` of all sizes.  A target stops at ``most`` times its source;
    the excess is shared out again by weight until no target is above.
    """
    ranked = _numbered(sizes.withColumn("_all", F.lit(0)), ["_all", "nameless", "name"], ["_all"])
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (F.col("_rank") % len(weights) + 1).cast("int"))
    ranked = settled(ranked.withColumn("weight", weight).withColumn("cap", F.col("source_size") * most))
    total = (ranked.agg(F.sum("source_size")).first()[0] or 0) * share
    level = 0.0
    while True:  # each pass caps at least one more source, or ends
        full = F.col("cap") <= F.col("weight") * level
        capped, open_weight = ranked.agg(
            F.sum(F.when(full, F.col("cap")).otherwise(0.0)), F.sum(F.when(full, 0.0).otherwise(F.col("weight")))
        ).first()
        raised = (total - capped) / open_weight if open_weight else level
        if raised <= level:
            break
        level = raised
    return ranked.select("nameless", "name", "source_size", F.least("cap", F.col("weight") * level).alias("target"))


def mix(docs: DataFrame, weights: tuple[int, ...] = (3, 1, 2), share: float = 1.5, most: float = 2.0, seed: int = 5) -> DataFrame:
    """How often the mix takes each document.

    Input columns: doc_id, text, source; others are ignored.  Returns one row
    per distinct (doc_id, source, size): doc_id, source, size in words,
    source_size, target, copies, rows (input rows alike) and taken, the words
    taken from each such row.  Each document of a source has the same expected
    copies, target / source_size.  Their running sum plus the source's seeded
    offset crosses an integer once per copy.  Documents run in order of size,
    so the words taken stay within about one document of the target.  Reruns
    agree.  A null source is one of its own; null and blank texts have size 0;
    rows alike in all three columns are drawn together; an empty table gives
    no rows.
    """
    sized = docs.select("doc_id", "source", word_count("text").alias("size")).groupBy("doc_id", "source", "size").agg(
        F.count("*").alias("rows")
    )
    sized = settled(sized.withColumns({"nameless": F.col("source").isNull(), "name": F.coalesce("source", F.lit(""))}))
    per_source = sized.groupBy("nameless", "name").agg(F.sum(F.col("size") * F.col("rows")).alias("source_size"))
    aims = targets(per_source, weights, share, most)
    order = [F.col("nameless"), F.col("name"), F.col("size"), F.xxhash64(F.lit(seed), "doc_id"), F.col("doc_id")]
    placed = _numbered(sized, order, ["nameless", "name"]).join(aims, ["nameless", "name"])
    expected = F.coalesce(F.col("target") / F.nullif(F.col("source_size"), F.lit(0)), F.lit(0.0))
    # A multiple of 2^-20 keeps the sums exact where the expected copies are whole.
    offset = F.pmod(F.xxhash64(F.lit(seed), "nameless", "name"), F.lit(1 << 20)) / float(1 << 20)
    copies = F.floor((F.col("_rank") + 1) * expected + offset) - F.floor(F.col("_rank") * expected + offset)
    placed = placed.withColumn("copies", F.least(copies, F.ceil(expected)))
    return placed.select(
        "doc_id", "source", "size", "source_size", "target", "copies", "rows", (F.col("copies") * F.col("size")).alias("taken")
    )


def taken_words(docs: DataFrame, **options) -> DataFrame:
    """:func:`mix` with one row per input row."""
    mixed = mix(docs, **options)
    return mixed.withColumn("_row", F.explode(F.sequence(F.lit(1), F.col("rows")))).drop("_row", "rows")


def repeated(docs: DataFrame, **options) -> DataFrame:
    """The mixed corpus: each row of ``docs`` as often as :func:`mix` takes it; columns unchanged."""
    mixed = mix(docs, **options).where("copies > 0").select(
        F.col("doc_id").alias("_id"), F.col("source").alias("_source"), F.col("size").alias("_size"), "copies"
    )
    # Whole rows travel as one value, so their columns may have any names.
    rows = docs.select(F.struct(*docs.columns).alias("_row"), word_count("text").alias("_words"))
    same = F.col("_row.doc_id").eqNullSafe(F.col("_id")) & F.col("_row.source").eqNullSafe(F.col("_source")) & (F.col("_words") == F.col("_size"))
    return rows.join(mixed, same).select("_row", F.explode(F.sequence(F.lit(1), F.col("copies")))).select("_row.*")
