"""Symbol dictionaries: integer ids for distinct strings, in first-seen order.

The first-seen sequence number of each distinct value is a map-side-combined
aggregate; ids are positions in that order, computed without a single-task
window.  A stored dictionary lies beside its table; encoding joins rows to it,
and Spark broadcasts it when its files are small.
"""

from __future__ import annotations

import json

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.operators.positions import with_position
from tidemark.operators.table import TimeSeriesTable, new_dir_id
from tidemark.sources import fs


def build(df: DataFrame, column: str, seq: str) -> DataFrame:
    """(value, id, first_seq): id is the 0-based rank of the value's least ``seq``."""
    firsts = df.where(F.col(column).isNotNull()).groupBy(column).agg(F.min(seq).alias("first_seq"))
    ranked = with_position(firsts, ["first_seq"], "_pos")
    return ranked.select(column, (F.col("_pos") - 1).alias("id"), "first_seq")


def stored(table: TimeSeriesTable, column: str) -> DataFrame:
    """The dictionary of a table's ``column``, kept beside the table and built on first use.

    A small pointer file, published last, names the folder that holds it, so
    what a failed write left behind is never read and never in the way.
    """
    spark = table.spark
    root = f"{table.path}/_dictionary"
    pointer = f"{root}/{column}.json"
    if not fs.exists(spark, pointer):
        folder = f"{column}-{new_dir_id()}"
        build(table.read(), column, table.spec.seq_column).write.parquet(f"{root}/{folder}")
        fs.write_atomic(spark, pointer, json.dumps({"folder": folder}))
    return spark.read.parquet(f"{root}/{json.loads(fs.read_text(spark, pointer))['folder']}")


def encode(df: DataFrame, dictionary: DataFrame, column: str, out: str) -> DataFrame:
    """Replace ``column`` by its dictionary id in ``out``; null stays null."""
    ids = dictionary.select(F.col(column).alias("_value"), F.col("id").alias(out))
    joined = df.join(ids, df[column] == ids["_value"], "left")
    return joined.drop("_value", column)


def decode(df: DataFrame, dictionary: DataFrame, id_column: str, out: str) -> DataFrame:
    """Replace dictionary ids in ``id_column`` by their text in ``out``."""
    texts = dictionary.select(F.col("id").alias("_id"), dictionary.columns[0])
    joined = df.join(texts.withColumnRenamed(dictionary.columns[0], out), df[id_column] == F.col("_id"), "left")
    return joined.drop("_id", id_column)


def grow(base: DataFrame, added: DataFrame, column: str, seq: str, batch: str) -> DataFrame:
    """Extend dictionary ``base`` with values first seen in ``added`` rows.

    Existing ids stay fixed.  Each new value gets the next id in order of the
    (batch, seq) of its first added row.  Returns (value, id, source_batch_id),
    source_batch_id null for values already in ``base``.
    """
    n_base = base.count()
    candidates = (
        added.where(F.col(column).isNotNull())
        .groupBy(column)
        .agg(F.min(F.struct(batch, seq)).alias("_first"))
        .join(base.select(column), column, "left_anti")
        .select(column, F.col("_first")[batch].alias("source_batch_id"), F.col("_first")[seq].alias("_seq"))
    )
    ranked = with_position(candidates, ["source_batch_id", "_seq"], "_pos")
    new = ranked.select(column, (F.col("_pos") - 1 + F.lit(n_base)).alias("id"), "source_batch_id")
    old = base.select(column, "id", F.lit(None).cast("long").alias("source_batch_id"))
    return old.unionByName(new)
