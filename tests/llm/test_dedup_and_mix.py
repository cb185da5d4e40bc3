"""Exact duplicates and source mixing."""

import hashlib
import re

import pytest
from pyspark.sql import functions as F

from tidemark.llm import exact_dedup, mixing

DOCS = [
    (1, "a b\tc", "s"), (2, "abc", "s"), (3, " a  b c ", "s"), (4, "abc ", "s"), (5, None, None), (6, "", "s"), (7, "\n \x0b\x0c\r", "t"),
    (8, "unique", "t"), (9, " a  b c ", "t"), (8, "unique", "t"), (None, "abc", "s"), (None, "alone", None), (10, "x" * 200_000, "s"),
]


def test_exact_duplicates_match_brute_force(spark):
    docs = spark.createDataFrame([(*d, 1, "k") for d in DOCS], "doc_id long, text string, source string, row int, text_sha256 string")
    groups = {}
    for i, text, _ in DOCS:
        groups.setdefault(re.sub(r"[\x20\x09-\x0D]+", "", text or ""), []).append((-len(text or ""), i is None, i or 0))
    got = exact_dedup.duplicates(docs).collect()
    want = []
    for text, members in groups.items():
        best = min(members)
        digest, left = hashlib.sha256(text.encode()).hexdigest(), True
        for m in members:
            kept, left = m == best and left, left and m != best
            want.append((str(None if m[1] else m[2]), str(None if best[1] else best[2]), len(members), kept, digest))
    assert sorted((str(r.doc_id), str(r.keep_id), r.group_size, r.kept, r.text_sha256) for r in got) == sorted(want)
    kept = exact_dedup.without_duplicates(docs)
    assert kept.columns == docs.columns
    assert sorted(str(r.doc_id) for r in kept.collect()) == sorted(w[0] for w in want if w[3])
    assert exact_dedup.duplicates(docs.limit(0)).count() == 0
    assert exact_dedup.without_duplicates(docs.limit(0)).count() == 0


def test_targets_share_the_excess(spark):
    sizes = {"a": 100, "b": 1000, "c": 900, "d": 10}
    frame = spark.createDataFrame([(False, k, v) for k, v in sizes.items()] + [(True, "", 50)], "nameless boolean, name string, source_size long")
    got = {(r.name or None): r.target for r in mixing.targets(frame, (3, 1, 2), 1.5, 2.0).collect()}
    # Weights a 3, b 1, c 2, d 3, nameless 1; a, d, c and the nameless stop at twice their size.
    assert got["a"] == 200 and got["d"] == 20 and got[None] == 100
    assert sum(got.values()) == pytest.approx(1.5 * 2060)
    assert got["c"] == 1800 and got["b"] == pytest.approx(3090 - 2120)


def test_mix_takes_near_the_target(spark):
    rows = [(i, "w " * (i * 37 % 200 + 1), f"s{i % 3 if i % 2 else 0}") for i in range(1200)] + [(5000, None, None), (5001, "a b", None), (5001, "a b", None)]
    docs = spark.createDataFrame([(*r, 7) for r in rows], "doc_id long, text string, source string, size int")
    taken = mixing.taken_words(docs)
    got = taken.collect()
    assert len(got) == len(rows)
    assert all(0 <= r.taken <= 2 * r.size for r in got)
    for r in taken.groupBy("source").agg(F.sum("taken").alias("taken"), F.max("target").alias("target")).collect():
        assert abs(r.taken - r.target) <= 400
    assert sorted(map(str, got)) == sorted(map(str, mixing.taken_words(docs.repartition(5)).collect()))
    mixed = mixing.repeated(docs)
    assert mixed.columns == docs.columns and mixed.count() == sum(r.copies for r in got)
    assert mixing.taken_words(docs.limit(0)).count() == 0
