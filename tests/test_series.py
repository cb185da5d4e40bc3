"""Values as once known, settled conflicts and return correlations against direct searches over small rows."""

from __future__ import annotations

import math
import random
from collections import defaultdict
from datetime import datetime, timedelta, timezone

import pytest

from tidemark.operators.correlation import return_correlations
from tidemark.operators.series import settle_conflicts, values_as_known

START = datetime(2026, 3, 1, tzinfo=timezone.utc)
DAY = timedelta(days=1)


def utc(ts: datetime) -> datetime:
    return datetime.fromtimestamp(ts.timestamp(), timezone.utc)


def test_values_as_known_at_every_midnight(spark):
    rng = random.Random(5)
    rows = []
    for i in range(60):
        ts = START + timedelta(hours=rng.randrange(0, 200))
        rows.append((i, rng.choice("ab"), ts, float(i), ts + timedelta(hours=rng.choice([0, 1, 30, 90]))))
    rows += [(90, "midnight", START, 1.0, START + DAY), (91, "midnight", START, 2.0, START + DAY + timedelta(microseconds=1))]
    rows += [(92, "too late", START, 1.0, START + 20 * DAY + timedelta(hours=1))]
    want = set()
    for day in range(21):
        known = defaultdict(list)
        for seq, key, ts, value, arrived in rows:
            if arrived <= START + day * DAY:
                known[key].append((ts, seq, value))
        want |= {(key, START + day * DAY, *max(found)) for key, found in known.items()}
    df = spark.createDataFrame(rows, "seq long, name string, ts timestamp, price double, arrived timestamp").repartition(3)
    found = values_as_known(df, "name", "ts", "seq", "price", "arrived").collect()
    assert len(found) == len(want) and {(r.name, utc(r.as_of), utc(r.ts), r.seq, r.price) for r in found} == want
    assert values_as_known(df.where("false"), "name", "ts", "seq", "price", "arrived").count() == 0


def test_settled_conflicts_stay_near_the_last_sound_value(spark):
    rng = random.Random(6)
    rows = [(rng.choice("ab"), START + timedelta(minutes=17 * rng.randrange(60)), float(rng.randrange(6))) for _ in range(150)]
    rows += [("torn", START, 3.0), ("torn", START, 1.0), ("late", START, 1.0), ("late", START, 9.0), ("late", START + DAY, 8.0)]
    rows += [("tie", START, 5.0), ("tie", START + DAY, 4.0), ("tie", START + DAY, 6.0), ("tie", START + DAY, math.nan), ("tie", START + DAY, None), ("tie", START + DAY, math.inf)]
    values = defaultdict(lambda: defaultdict(set))
    for key, ts, value in rows:
        if value is not None and math.isfinite(value):
            values[key][ts].add(value)
    want = set()
    for key, instants in values.items():
        sound = {t: min(v) for t, v in instants.items() if len(v) == 1}
        for t, reported in instants.items():
            before = [s for s in sound if s < t]
            guide = sound[max(before)] if before else sound[min(sound)] if sound else -math.inf
            want.add((key, t, min(reported, key=lambda v: (abs(v - guide), v)) if len(reported) > 1 else min(reported), len(reported)))
    found = settle_conflicts(spark.createDataFrame(rows, "name string, ts timestamp, value double").repartition(3), "name", "ts", "value").collect()
    assert len(found) == len(want) and {(r.name, utc(r.ts), r.value, r.n_values) for r in found} == want


@pytest.mark.parametrize("block", [2, 100])
def test_correlations_of_every_pair(spark, block):
    rng = random.Random(7)
    rows = [(name, START + timedelta(hours=rng.randrange(24 * first, 240)), rng.uniform(1, 9)) for name, first in (("a", 0), ("b", 0), ("é", 5), ("c", 8)) for _ in range(12)]
    rows += [("flat", START + day * DAY, 2.0) for day in range(10)] + [("last", START + 9 * DAY, 3.0), ("early", START, 3.0), ("early", START + DAY, 4.0)]
    rows = [(i, *row) for i, row in enumerate(rows)]
    end = max(ts for _, _, ts, _ in rows).date()
    returns = {}
    for name in {r[1] for r in rows}:
        own = sorted((ts, seq, price) for seq, n, ts, price in rows if n == name)
        day, closes = own[0][0].date(), []
        while day <= end:
            closes.append([p for ts, _, p in own if ts.date() <= day][-1])
            day += DAY
        returns[name] = [b / a - 1 for a, b in zip(closes, closes[1:])]
    df = spark.createDataFrame(rows, "seq long, name string, ts timestamp, price double").repartition(3)
    found = {(r.name_a, r.name_b): (r.n_days, r.correlation) for r in return_correlations(df, "name", "ts", "seq", "price", block).collect()}
    assert found.keys() == {(a, b) for a in returns for b in returns if a < b}
    for (a, b), (n, value) in found.items():
        assert n == min(len(returns[a]), len(returns[b]))
        x, y = (returns[name][len(returns[name]) - n :] for name in (a, b))
        if n < 2 or len(set(x)) == 1 or len(set(y)) == 1:
            assert value is None
        else:
            mx, my = sum(x) / n, sum(y) / n
            cov = sum((p - mx) * (q - my) for p, q in zip(x, y))
            assert value == pytest.approx(cov / math.sqrt(sum((p - mx) ** 2 for p in x) * sum((q - my) ** 2 for q in y)), abs=1e-9)
