"""Positions, sketches and conflict reports against brute force on rows built here."""

import math
import random
from datetime import datetime, timedelta

from pyspark.sql import functions as F

from tidemark.operators import inventory, sketches
from tidemark.operators.positions import with_position, with_tie_position


def test_global_positions_and_group_restarts(spark):
    rng = random.Random(7)
    rows = [(rng.randint(0, 4), rng.random(), i) for i in range(3000)]
    df = spark.createDataFrame(rows, "g int, v double, id long")
    got = {r.id: r.pos for r in with_position(df, ["v", "id"], "pos").collect()}
    for i, r in enumerate(sorted(rows, key=lambda r: (r[1], r[2])), start=1):
        assert got[r[2]] == i
    grouped = {r.id: r.pos for r in with_position(df, ["g", "v", "id"], "pos", group="g").collect()}
    for g in range(5):
        members = sorted((r for r in rows if r[0] == g), key=lambda r: (r[1], r[2]))
        assert [grouped[r[2]] for r in members] == list(range(1, len(members) + 1))


def test_quantiles_within_relative_error(spark):
    rng = random.Random(3)
    values = [("a", rng.lognormvariate(5, 2)) for _ in range(5000)] + [("b", 0.0), ("b", -2.0), ("b", 4.0)]
    values += [(None, float(v)) for v in range(1, 101)]
    df = spark.createDataFrame(values, "k string, v double")
    got = {r.k: r for r in sketches.quantiles(df, ["k"], F.col("v"), {"p50": 0.5, "p90": 0.9, "p99": 0.99}).collect()}
    for key in ("a", "b", None):
        vals = sorted(v for k, v in values if k == key)
        assert got[key].n_rows == len(vals)
        for name, q in (("p50", 0.5), ("p90", 0.9), ("p99", 0.99)):
            exact = vals[math.ceil(q * len(vals)) - 1]
            assert abs(got[key][name] - exact) <= 0.02 * abs(exact) + 1e-12, (key, name)


def test_distinct_estimate_within_five_percent(spark):
    rows = [(i % 3, f"s{i % 997}") for i in range(20000)] + [(0, None)]
    df = spark.createDataFrame(rows, "g int, s string")
    for r in sketches.distinct_estimate(df, ["g"], "s").collect():
        exact = len({s for g, s in rows if g == r.g and s is not None})
        assert abs(r.n_distinct - exact) <= 0.05 * exact


def test_conflicts_count_pairs_not_nulls(spark):
    t = datetime(2026, 1, 1)
    rows = [
        ("A", t, 1.0, 2.0), ("A", t, 1.0, 2.0), ("A", t, 1.5, 2.0),       # two pairs: conflict
        ("B", t, float("nan"), 1.0), ("B", t, float("nan"), 1.0),        # NaN equals NaN: no conflict
        ("C", t, None, 1.0), ("C", t, 2.0, 1.0),                         # null pair ignored: no conflict
        (None, t + timedelta(seconds=1), 1.0, 1.0), (None, t + timedelta(seconds=1), 2.0, 1.0),
    ]
    df = spark.createDataFrame(rows, "symbol string, ts timestamp, price double, amount double")
    got = sorted((r.symbol or "", r.n_rows, r.n_pairs) for r in inventory.conflicts(df, ["symbol"], "ts", ["price", "amount"], "n_pairs").collect())
    assert got == [("", 2, 2), ("A", 3, 2)]


def test_tie_positions_of_a_timestamp_that_spans_partitions(spark):
    rows = [(i, 5 if i % 3 else i) for i in range(3000)]
    df = spark.createDataFrame(rows, "id long, v long").repartition(5)
    got = {r.id: (r.pos, r.tie_pos) for r in with_tie_position(df, "v", "id").collect()}
    want, ties = {}, {}
    for pos, (v, i) in enumerate(sorted((v, i) for i, v in rows), 1):
        ties[v] = ties.get(v, 0) + 1
        want[i] = (pos, ties[v])
    assert got == want
