"""SimHash near-duplicates, compared with bit planes.

Fingerprints that differ in at most r of 64 bits agree on at least two of
r + 2 bands, so each pair of bands is a table whose buckets hold every link.
Inside the buckets, planes hold one bit of 64 fingerprints per machine word;
differences are added up in carry-save counters, and words whose pairs all
exceed the radius are abandoned.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm.common import by_name, by_number, forest, settled, tiles, whole_groups
from tidemark.llm.components import components

_PART = 1 << 16


def fingerprint(text: bytes | None, shingle: int = 3) -> int:
    """64-bit SimHash of the word shingles of a UTF-8 text, A-Z lower-cased; 0 without words."""
    words = (text or b"").lower().split()
    if not words:
        return 0
    n = max(1, len(words) - shingle + 1)
    line = memoryview(b" ".join(words))
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    start = np.r_[0, ends[:-1] + 1][:n].tolist()
    stop = ends[min(shingle, len(words)) - 1 :][:n].tolist()
    digest, ones = xxhash.xxh64_intdigest, np.zeros(64, np.int64)
    for at in range(0, n, _PART):
        part = [digest(line[a:b], 42) for a, b in zip(start[at : at + _PART], stop[at : at + _PART])]
        bits = np.unpackbits(np.array(part, "<u8").view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        ones += bits.sum(axis=0, dtype=np.int32)
    return sum(1 << i for i in np.flatnonzero(2 * ones > n).tolist())


def _fingerprints(shingle: int):
    def add(frames: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            prints = np.fromiter((fingerprint(t, shingle) for t in frame["text"]), np.uint64, len(frame))
            yield pd.DataFrame({"doc_id": frame["doc_id"], "print": prints.view(np.int64)})

    return add


def _planes(prints: np.ndarray) -> np.ndarray:
    """Bit planes: row b holds bit b of every fingerprint, 64 fingerprints to a word."""
    bits = np.unpackbits(prints.astype("<u8").view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
    packed = np.packbits(bits.T, axis=1, bitorder="little")
    return np.ascontiguousarray(np.pad(packed, ((0, 0), (0, -packed.shape[1] % 8 + 8)))).view("<u8")


def close_pairs(prints: np.ndarray, group: np.ndarray, radius: int) -> tuple[np.ndarray, np.ndarray]:
    """Index pairs within ``radius`` bits among fingerprints of one group (``group`` ascending)."""
    n, left, right = len(prints), [], []
    planes = _planes(prints)
    levels = max(1, radius.bit_length())
    ahead = (1 << levels) - 1 - radius  # counters start here, so that passing the radius overflows them
    full = np.uint64(0xFFFFFFFFFFFFFFFF)
    for shift in range(1, n):
        same = group[shift:] == group[:-shift]
        if not same.any():
            break
        lanes = np.packbits(same, bitorder="little")
        lanes = np.pad(lanes, (0, -len(lanes) % 8)).view("<u8")
        word = np.flatnonzero(lanes)
        skip, bit = divmod(shift, 64)
        over = ~lanes[word]
        counters = [np.full(len(word), full if ahead >> k & 1 else 0, np.uint64) for k in range(levels)]
        for b in range(0, 64, 2):
            x, y = (
                plane[word] ^ ((plane[word + skip] >> np.uint64(bit)) | (plane[word + skip + 1] << np.uint64(64 - bit) if bit else np.uint64(0)))
                for plane in planes[b : b + 2]
            )
            low = counters[0]
            carry = (low & x) | (low & y) | (x & y)
            counters[0] = low ^ x ^ y
            for k in range(1, levels):
                counters[k], carry = counters[k] ^ carry, counters[k] & carry
            over |= carry
            if b % 8 == 6:
                live = over != full
                if not live.all():
                    word, over, counters = word[live], over[live], [c[live] for c in counters]
                    if not len(word):
                        break
        if len(word):
            hits = np.unpackbits((~over).view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
            row, lane = np.nonzero(hits)
            at = word[row] * 64 + lane
            left.append(at)
            right.append(at + shift)
    none = np.zeros(0, np.int64)
    return (np.concatenate(left), np.concatenate(right)) if left else (none, none)


def _link(radius: int, small: int = 32):
    """Links of each bucket, reduced to one row per fingerprint that has any."""

    def compare(frames: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows, starts in whole_groups(frames, ["table", "code", "lo", "hi"]):
            prints = rows["print"].to_numpy()
            sizes = np.diff(np.r_[starts, len(rows)])
            group = np.repeat(np.arange(len(starts)), sizes)
            many = np.flatnonzero(np.repeat((sizes > 1) & (sizes <= small), sizes))
            lots = [many, *(np.arange(s, s + n) for s, n in zip(starts[sizes > small], sizes[sizes > small]))]
            for of in lots:
                if not len(of):
                    continue
                a, b = close_pairs(prints[of].view(np.uint64), group[of], radius)
                root = forest(len(of), a, b)
                moved = root != np.arange(len(of))
                yield pd.DataFrame({"u": prints[of][moved], "v": prints[of][root[moved]]})

    return compare


def _bands(radius: int) -> list[int]:
    """Bit masks of the tables: every pair out of radius + 2 bands of the 64 bits."""
    edges = np.linspace(0, 64, radius + 3).astype(int).tolist()
    bands = [(1 << b) - (1 << a) for a, b in zip(edges, edges[1:])]
    masks = [a | b for a, b in combinations(bands, 2)]
    return [m - (1 << 64) if m >> 63 else m for m in masks]


def near_duplicates(docs: DataFrame, shingle: int = 3, radius: int = 3, tile_rows: int = 2048) -> DataFrame:
    """Link documents whose SimHash fingerprints differ in at most ``radius`` bits.

    Input columns: doc_id, text; others are ignored.  Returns one row per input
    row: doc_id, fingerprint (16 hex digits), component_id (smallest doc_id
    reachable).  Null, empty and blank texts have fingerprint zero and link
    like any other.  A null doc_id never names a component unless all of its
    documents lack one.  Equal fingerprints are compared once.  An empty table
    gives no rows.
    """
    prints = settled(
        by_number(
            by_name(docs.select("doc_id", F.col("text").cast("binary").alias("text")), "doc_id").mapInPandas(
                _fingerprints(shingle), "doc_id string, print long"
            ),
            "doc_id",
        )
    )
    distinct = prints.groupBy("print").agg(F.min("doc_id").alias("first"))
    masks = F.array(*[F.lit(m).cast("long") for m in _bands(radius)])
    keyed = distinct.select("print", F.posexplode(masks).alias("table", "mask")).select(
        "print", "table", F.col("print").bitwiseAND(F.col("mask")).alias("code")
    )
    key = ["table", "code", "lo", "hi"]
    dealt = tiles(keyed, ["table", "code"], "print", tile_rows).drop("tile")
    links = dealt.repartition(*key).sortWithinPartitions(*key).mapInPandas(_link(radius), "u long, v long")
    rooted = distinct.join(components(links).withColumnRenamed("node", "print"), "print", "left").withColumn(
        "root", F.coalesce("root", "print")
    )
    rooted = settled(rooted)
    first = rooted.groupBy("root").agg(F.min("first").alias("component_id"))
    named = rooted.select("print", "root").join(first, "root").drop("root")
    return prints.join(named, "print").select(
        "doc_id", F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"), "component_id"
    )


def one_of_each(docs: DataFrame, shingle: int = 3, radius: int = 3) -> DataFrame:
    """``docs`` without all but the smallest doc_id of each near-duplicate group; columns unchanged.

    Rows that repeat a doc_id share its fate; rows without one stay.
    """
    gone = near_duplicates(docs, shingle, radius).where("doc_id <> component_id").select("doc_id").distinct()
    return docs.join(gone, "doc_id", "left_anti").select(*docs.columns)
