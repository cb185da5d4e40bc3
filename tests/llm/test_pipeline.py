"""The whole corpus pipeline over small folders; all texts are made up for the test."""

from __future__ import annotations

import random
from collections import Counter

import corpus_pipeline

COLUMNS = "doc_id long, text string, lang string, source string, copies long"


def write(spark, folder, docs, labels):
    spark.createDataFrame(docs, COLUMNS).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    return str(folder)


def test_stages_filter_then_mix_then_pack(spark, tmp_path):
    rng = random.Random(4)

    def text(n=60):
        return " ".join("".join(rng.choices("abcdefghijklmnop", k=6)) for _ in range(n))

    clean = [(i, text(), "en", "web", 7) for i in range(40)]
    toxic = [(100 + i, f"{text(4)} you stupid idiot moron {text(4)}", "en", "web", None) for i in range(30)]
    long = text(400)
    exact = [(200 + i, clean[0][1] + " " * (i == 3), None, "web", 7) for i in range(5)]
    near = [(300, long, "en", "web", 7), (301, long + " end", "en", "web", 7)]
    empty = [(400, None, None, "web", None), (401, "", "en", "web", 7), (402, " \n", "en", "web", 7)]
    labels = [(r[0], 1, 0) for r in clean] + [(r[0], 1, 1) for r in toxic]
    folder = write(spark, tmp_path, clean + toxic + exact + near + empty, labels)

    assert [name for name, _ in corpus_pipeline.STAGES] == ["toxicity", "exact dedup", "near dedup", "mixing", "packing"]
    pieces = corpus_pipeline.run(spark, folder).collect()
    # The longest of equal texts stays: 203 for the first document, 402 for the blank ones.
    assert {p.doc_id for p in pieces} == {*range(1, 40), 203, 300, 402}
    used = Counter()
    for p in sorted(pieces, key=lambda p: (p.sequence_id, p.offset)):
        assert p.offset == used[p.sequence_id]
        used[p.sequence_id] += p.length
    assert max(used.values()) <= 2048
    # One source may take half as much again as it holds: documents come once or twice.
    ends = Counter(p.doc_id for p in pieces if p.start + p.length == p.doc_tokens)
    assert set(ends.values()) == {1, 2}


def test_an_empty_table_packs_nothing(spark, tmp_path):
    assert corpus_pipeline.run(spark, write(spark, tmp_path, [], [])).count() == 0
