"""Embedding and SimHash near-duplicates against brute force."""

import numpy as np
import pandas as pd
import pytest
import xxhash
from pyspark.sql import functions as F

from tidemark.llm import embedding_dups, simhash
from tidemark.llm.common import forest, with_facts
from tidemark.llm.components import components


def roots(n, pairs):
    root = list(range(n))
    changed = True
    while changed:
        changed = False
        for a, b in pairs:
            low = min(root[a], root[b])
            changed |= root[a] != root[b]
            root[a] = root[b] = low
    return root


@pytest.mark.parametrize("n", [2, 65, 300])
@pytest.mark.parametrize("radius", [0, 1, 3, 5])
def test_close_pairs_match_brute_force(n, radius):
    rng = np.random.default_rng(n)
    prints = rng.integers(0, 2**63, 8, dtype=np.uint64)[rng.integers(0, 8, n)]
    for _ in range(4):
        prints = prints ^ (np.uint64(1) << rng.integers(0, 64, n).astype(np.uint64))
    group = np.sort(rng.integers(0, 4, n))
    a, b = simhash.close_pairs(prints, group, radius)
    want = {(i, j) for i in range(n) for j in range(i + 1, n) if group[i] == group[j] and int(prints[i] ^ prints[j]).bit_count() <= radius}
    assert set(zip(a.tolist(), b.tolist())) == want


def test_forest_reaches_the_smallest_member():
    rng = np.random.default_rng(3)
    pairs = rng.integers(0, 200, (150, 2))
    assert forest(200, pairs[:, 0], pairs[:, 1]).tolist() == roots(200, pairs.tolist())


def test_components_of_chain_star_and_loop(spark):
    links = [(i, i + 1) for i in range(1, 40)] + [(100, i) for i in range(101, 130)] + [(7, 7), (200, 200), (300, None)]
    found = {r.node: r.root for r in components(spark.createDataFrame(links, "u long, v long")).collect()}
    assert found == {**{i: 1 for i in range(1, 41)}, **{i: 100 for i in range(100, 130)}}
    assert components(spark.createDataFrame([], "u long, v long")).count() == 0


def brute_print(text, k):
    words = (text or "").encode().lower().split()
    shingles = [b" ".join(words[i : i + k]) for i in range(max(1, len(words) - k + 1))] if words else []
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes)) if hashes else 0


def test_simhash_groups_match_brute_force(spark):
    rng = np.random.default_rng(7)
    base = [" ".join(f"w{x}" for x in rng.integers(0, 500, 400)) for _ in range(6)]
    rows = [(1, None), (2, ""), (3, " \n\t"), (4, "One"), (5, "one two"), (6, "ONE\ttwo"), (None, "no id"), (7, "É e")]
    for i in range(90):
        words = base[i % 6].split()
        for _ in range(i % 3):
            words[rng.integers(0, 400)] = "changed"
        rows.append((10 + i, " ".join(words)))
    rows.append((10, rows[8][1]))  # a repeated row
    docs = spark.createDataFrame([(i, t, 0, "x") for i, t in rows], "doc_id long, text string, print int, component_id string")
    got = simhash.near_duplicates(docs, tile_rows=8).collect()
    assert len(got) == len(rows)
    prints = [brute_print(t, 3) for _, t in rows]
    links = [(i, j) for i in range(len(rows)) for j in range(i) if (prints[i] ^ prints[j]).bit_count() <= 3]
    root = roots(len(rows), links)
    ids = {}
    for r, (i, _) in zip(root, rows):
        ids[r] = min((x for x in (ids.get(r), i) if x is not None), default=None)
    want = sorted((str(i), f"{p:016x}", str(ids[r])) for (i, _), p, r in zip(rows, prints, root))
    assert sorted((str(r.doc_id), r.fingerprint, str(r.component_id)) for r in got) == want
    kept = simhash.one_of_each(docs)
    assert kept.columns == docs.columns
    assert {r.doc_id for r in kept.collect()} == {r.doc_id for r in got if r.doc_id is None or r.doc_id == r.component_id}
    assert simhash.near_duplicates(docs.limit(0)).count() == 0


def test_embedding_links_match_brute_force(spark):
    rng = np.random.default_rng(5)
    rows = []
    for i in range(240):
        center = np.random.default_rng(i % 12).standard_normal(32)
        vector = center + rng.standard_normal(32) * (0.09 if i % 12 < 6 else 0.13)
        rows.append((i, [float(np.float32(x)) for x in vector], i % 12 % 4))
    rows += [(300 + i, rows[0][1], 0) for i in range(5)]  # copies
    odd = [(400, None, 1), (401, [0.0] * 32, 1), (402, [float("nan")] * 32, 1), (403, [None] * 32, 1), (404, rows[0][1], None),
           (405, [], 1), (406, [float("inf")] * 32, 1), (407, [1.0, 2.0], 1), (None, rows[0][1], 0)]
    frame = spark.createDataFrame([(*r, 1) for r in rows + odd], "vec_id long, embedding array<float>, label int, links int")
    got = {r.vec_id: r for r in embedding_dups.near_duplicates(frame, tile_rows=8).collect()}
    unit = np.array([r[1] for r in rows])
    unit /= np.linalg.norm(unit, axis=1, keepdims=True)
    label = np.array([r[2] for r in rows])
    near = (unit @ unit.T >= 0.98) & (label[:, None] == label[None])
    root = roots(len(rows), np.argwhere(near).tolist())
    assert near.sum() > 2 * len(rows)
    for i, (vec_id, _, _) in enumerate(rows):
        r = got[vec_id]
        assert (r.n_links, r.component_id, r.kept) == (near[i].sum() - 1, rows[root[i]][0], root[i] == i)
    for vec_id, _, _ in odd:
        assert (got[vec_id].n_links, got[vec_id].component_id, got[vec_id].kept) == (0, vec_id, True)
    assert embedding_dups.near_duplicates(frame.limit(0)).count() == 0


def test_pairs_at_the_threshold_meet_in_tables_of_any_size():
    rng = np.random.default_rng(8)
    a = rng.standard_normal((500, 64))
    a /= np.linalg.norm(a, axis=1, keepdims=True)
    side = rng.standard_normal((500, 64))
    side -= (side * a).sum(axis=1, keepdims=True) * a
    side /= np.linalg.norm(side, axis=1, keepdims=True)
    b = 0.98 * a + (1 - 0.98**2) ** 0.5 * side
    assert embedding_dups.table_sizes(0, 0.98) == embedding_dups.table_sizes(60_000, 0.98) == (16, 10)
    for n in (60_000, 1 << 22, 1 << 30):
        tables, bits = embedding_dups.table_sizes(n, 0.98)
        assert n / 2**bits <= 64
        frame = pd.DataFrame({"vector": list(np.concatenate([a, b]))})
        codes = np.stack(next(embedding_dups._signatures(tables, bits, 3)([frame]))["codes"].to_numpy())
        assert (codes[:500] == codes[500:]).any(axis=1).mean() >= 0.99


def test_facts_join_alike_with_and_without_broadcast(spark):
    rows = spark.createDataFrame([(i, "hot" if i % 2 else str(i)) for i in range(60)] + [(99, None)], "id long, name string")
    facts = rows.groupBy("name").agg(F.max("id").alias("last"))
    wide, narrow = (sorted(map(str, with_facts(rows, facts, "name", most=n).collect())) for n in (0, 100))
    assert wide == narrow and len(wide) == 61
