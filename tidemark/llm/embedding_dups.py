"""Near-duplicate embeddings: random-hyperplane tables, exact cosines, components."""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm.common import forest, settled, tiles, whole_groups
from tidemark.llm.components import components


def _signatures(n_tables: int, bits: int, seed: int):
    """Adds to each vector one sign pattern per table, from planes drawn by seed and width."""

    def add(frames: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        planes: dict[int, np.ndarray] = {}
        for frame in frames:
            width = frame["vector"].map(len)
            for size, rows in frame.groupby(width, sort=False):
                if size not in planes:
                    planes[size] = np.random.default_rng([seed, size]).standard_normal((size, n_tables * bits))
                signs = (np.stack(rows["vector"].to_numpy()).astype(np.float64) @ planes[size]) > 0
                codes = signs.reshape(len(rows), n_tables, bits) @ (1 << np.arange(bits))
                yield rows.assign(width=size, codes=list(codes.astype(np.int32)))

    return add


def _pairs(starts: np.ndarray, n: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Index pairs inside groups, by distance within the group, a bounded number at a time."""
    ends = np.repeat(np.r_[starts[1:], n], np.diff(np.r_[starts, n]))
    at = np.arange(n)
    for shift in range(1, int(np.diff(np.r_[starts, n]).max(initial=0))):
        at = at[at + shift < ends[at]]
        for part in range(0, len(at), 1 << 15):
            a = at[part : part + (1 << 15)]
            yield a, a + shift


def _verify(threshold: float):
    """Exact cosines inside each bucket; one row per linked vector, never one per pair."""
    key = ["label", "width", "table", "code", "lo", "hi"]

    def compare(frames: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows, starts in whole_groups(frames, key):
            table, tile, split = (rows[c].to_numpy() for c in ("table", "tile", "lo"))
            split = split != rows["hi"].to_numpy()
            codes, copies = np.stack(rows["codes"].to_numpy()), rows["copies"].to_numpy()
            links, left, right = np.zeros(len(rows), np.int64), [], []
            for width, of in rows.groupby("width", sort=False).indices.items():
                unit = np.zeros((len(rows), 0))
                values = np.stack(rows["vector"].to_numpy()[of]).astype(np.float64)
                unit = np.zeros((len(rows), width))
                values /= np.abs(values).max(axis=1, keepdims=True)
                unit[of] = values / np.linalg.norm(values, axis=1, keepdims=True)
                first = np.searchsorted(of, starts)
                inside = np.unique(first[first < len(of)])
                for a, b in _pairs(inside, len(of)):
                    a, b = of[a], of[b]
                    near = np.einsum("ij,ij->i", unit[a], unit[b]) >= threshold
                    # Rows of one tile meet in several pairs of tiles; they count where both names are theirs.
                    near &= ~split[a] | (tile[a] != tile[b])
                    a, b = a[near], b[near]
                    # A pair that shares an earlier table's bucket was counted there.
                    agree = codes[a] == codes[b]
                    new = agree.argmax(axis=1) == table[a]
                    a, b = a[new], b[new]
                    np.add.at(links, a, copies[b])
                    np.add.at(links, b, copies[a])
                    left.append(a)
                    right.append(b)
            if not left:
                continue
            root = forest(len(rows), np.concatenate(left), np.concatenate(right))
            ids, hit = rows["rep"].to_numpy(), links > 0
            yield pd.DataFrame({"u": ids[hit], "v": ids[root[hit]], "links": links[hit]})

    return compare


def table_sizes(n: int, threshold: float, misses: float = 1e-5, bucket: int = 64) -> tuple[int, int]:
    """(tables, bits) for ``n`` vectors: buckets of about ``bucket`` unlike vectors, and a stated share of missed pairs.

    Two vectors at an angle share one sign with probability 1 - angle / pi, so
    longer codes need more tables to miss no more than ``misses`` of the pairs
    at the threshold.
    """
    bits = min(30, max(10, math.ceil(math.log2(max(n, 1) / bucket))))
    meet = (1 - math.acos(threshold) / math.pi) ** bits
    return (math.ceil(math.log(misses) / math.log1p(-meet)) if meet < 1 else 1), bits


def near_duplicates(
    vectors: DataFrame,
    threshold: float = 0.98,
    misses: float = 1e-5,
    tile_rows: int = 1024,
    seed: int = 11,
) -> DataFrame:
    """Link vectors of equal label whose cosine reaches ``threshold``.

    Input columns: vec_id, embedding, label; others are ignored.  Returns one
    row per input row: vec_id, n_links, component_id, kept.  Equal vectors are
    compared once, as a class with a count.  Rows with a null id or label, or
    a vector that is null, empty, zero or not finite, link with nothing and
    are their own component.  Repeated rows link with each other.  An empty
    table gives no rows.

    The number of tables and their bits follow the number of different vectors,
    so that each is compared with about as many others in a table of any size.
    About one pair in 100,000 at the threshold is missed, fewer above it.
    """
    rows = vectors.select("vec_id", "embedding", "label")
    usable = (
        F.col("vec_id").isNotNull() & F.col("label").isNotNull() & F.col("embedding").isNotNull()
        & F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
        & F.exists("embedding", lambda x: x != 0)
    )
    rows = rows.withColumn("vector", F.when(usable, F.col("embedding"))).drop("embedding")
    classes = settled(
        rows.where("vector is not null").groupBy("label", "vector")
        .agg(F.min("vec_id").alias("rep"), F.count("*").alias("copies"))
    )
    n_tables, bits = table_sizes(classes.count(), threshold, misses)
    # Vectors travel as stored, once per table; the tasks compute in double precision.
    stored = classes.schema["vector"].dataType.simpleString()
    schema = f"label long, vector {stored}, rep long, copies long, width int, codes array<int>"
    signed = classes.select(F.col("label").cast("long"), "vector", "rep", "copies").mapInPandas(
        _signatures(n_tables, bits, seed), schema
    )
    dealt = tiles(
        signed.select("*", F.posexplode("codes").alias("table", "code")), ["label", "width", "table", "code"], "rep", tile_rows
    )
    key = ["label", "width", "table", "code", "lo", "hi"]
    found = settled(
        dealt.repartition(*key).sortWithinPartitions(*key).mapInPandas(_verify(threshold), "u long, v long, links long")
    )
    links = found.groupBy(F.col("u").alias("rep")).agg(F.sum("links").alias("links"))
    linked = links.join(components(found).select(F.col("node").alias("rep"), "root"), "rep", "left")
    known = classes.join(linked, "rep", "left")
    joined = rows.join(known, ["label", "vector"], "left")
    component = F.coalesce("root", "rep", "vec_id")
    return joined.select(
        "vec_id",
        (F.coalesce("links", F.lit(0)) + F.coalesce("copies", F.lit(1)) - 1).alias("n_links"),
        component.alias("component_id"),
        F.coalesce(F.col("vec_id") == component, F.lit(True)).alias("kept"),
    )
