"""Helpers the corpus operators share: table access, settled results, whole groups in batches."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_type

SPACE = r"[\x20\x09-\x0D]+"
WORD = r"[^\x20\x09-\x0D]+"


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Parquet table ``name`` of the folder ``data_dir``."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def settled(df: DataFrame) -> DataFrame:
    """``df`` computed once and written to the cluster's checkpoint folder.

    Later steps read the written rows, so a lost executor costs a re-read and
    never a recomputation that could deal the rows out differently.
    """
    return df.checkpoint(eager=True)


def with_facts(rows: DataFrame, facts: DataFrame, key: str, how: str = "left", most: int = 1 << 18) -> DataFrame:
    """``rows`` joined with ``facts``, which hold one small row per ``key``.

    Up to ``most`` facts are broadcast and the rows stay where they lie.  More
    are joined by a shuffle; as the facts are written beforehand, Spark can
    split a key there that holds a large share of the rows.
    """
    facts = settled(facts)
    return rows.join(F.broadcast(facts) if facts.count() <= most else facts, key, how)


def per_text(df: DataFrame, text: str, new: str, start: Callable[[], Callable[[str], tuple]], rows: int = 256) -> DataFrame:
    """``df`` with the text column replaced by the columns ``new`` (DDL), which Python computes from it.

    ``start`` runs once per task and returns the function from one text to a
    tuple of values; null counts as an empty text.  All other columns pass
    through as Arrow arrays, so long numbers beside nulls stay exact.  Results
    go out ``rows`` at a time.
    """
    fields = T.StructType.fromDDL(new).fields
    kept = [f for f in df.schema.fields if f.name != text]
    kinds = [to_arrow_type(f.dataType) for f in fields]

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        compute = start()
        for batch in batches:
            for at in range(0, batch.num_rows, rows):
                part = batch.slice(at, rows)
                values = zip(*(compute(t or "") for t in part.column(text).to_pylist()))
                columns = [part.column(f.name) for f in kept] + [pa.array(v, k) for v, k in zip(values, kinds)]
                yield pa.RecordBatch.from_arrays(columns, [f.name for f in [*kept, *fields]])

    return df.mapInArrow(run, T.StructType(kept + fields))


def by_name(df: DataFrame, *ids: str) -> DataFrame:
    """``df`` with whole-number ids as text: pandas would round long ones wherever a batch holds a null."""
    return df.withColumns({i: F.col(i).cast("string") for i in ids})


def by_number(df: DataFrame, *ids: str) -> DataFrame:
    """The ids of :func:`by_name` as numbers again."""
    return df.withColumns({i: F.col(i).cast("long") for i in ids})


def word_count(text: str) -> Column:
    """Words of a text column; null and blank texts have none."""
    return F.coalesce(F.regexp_count(F.col(text), F.lit(WORD)).cast("long"), F.lit(0).cast("long"))


def tiles(df: DataFrame, key: list[str], member: str, tile_rows: int) -> DataFrame:
    """Deal buckets out as pairs of tiles, so a large bucket becomes many small tasks.

    A bucket of n rows gets ceil(n / tile_rows) tiles.  Each row goes to every
    pair of tiles that holds its own (``tile``), named by ``lo`` and ``hi``;
    any two rows of a bucket meet in at least one pair.
    """
    large = (
        df.groupBy(*key).agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") > tile_rows)
        .select(*key, F.ceil(F.col("_n") / tile_rows).cast("int").alias("_tiles"))
    )
    split = df.join(large, key, "left").withColumn("_tiles", F.coalesce("_tiles", F.lit(1)))
    split = split.withColumn("tile", F.pmod(F.xxhash64(member), F.col("_tiles")).cast("int"))
    split = split.withColumn("_other", F.explode(F.sequence(F.lit(0), F.col("_tiles") - 1)))
    return split.withColumns(
        {"lo": F.least("tile", "_other"), "hi": F.greatest("tile", "_other")}
    ).drop("_tiles", "_other")


def whole_groups(frames: Iterable[pd.DataFrame], key: list[str]) -> Iterator[tuple[pd.DataFrame, np.ndarray]]:
    """Regroup sorted batches so that no group is cut: (rows, start of each group)."""

    def starts(frame: pd.DataFrame) -> np.ndarray:
        values = frame[key].to_numpy()
        return np.flatnonzero(np.r_[True, (values[1:] != values[:-1]).any(axis=1)])

    held: list[pd.DataFrame] = []
    for frame in frames:
        if not len(frame):
            continue
        last = starts(frame)[-1]
        if held and last == 0 and (held[-1][key].iloc[-1] == frame[key].iloc[0]).all():
            held.append(frame)
            continue
        # Everything before the last group's start is complete, with what was held.
        if last == 0:
            ready, held = held, [frame]
        else:
            ready, held = [*held, frame.iloc[:last]], [frame.iloc[last:]]
        if ready:
            rows = pd.concat(ready, ignore_index=True)
            yield rows, starts(rows)
    if held:
        rows = pd.concat(held, ignore_index=True)
        yield rows, starts(rows)


def forest(n: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """For n items linked by pairs (a[i], b[i]): the smallest item each one reaches."""
    root = np.arange(n)
    while len(a):
        low = np.minimum(root[a], root[b])
        before = root.copy()
        np.minimum.at(root, root[a], low)
        np.minimum.at(root, root[b], low)
        while (root[root] != root).any():
            root = root[root]
        open_ = root[a] != root[b]
        a, b = a[open_], b[open_]
        if not len(a) or (before == root).all():
            break
    return root
