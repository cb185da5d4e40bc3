"""Missing ranges, level shifts and chart points against direct searches over small rows."""

from __future__ import annotations

import math
import random
from collections import defaultdict
from datetime import datetime, timedelta, timezone
from fractions import Fraction

import pytest

from tidemark.operators.curves import curve_points, level_shifts
from tidemark.operators.gaps import missing_ranges

START = datetime(2026, 3, 1, tzinfo=timezone.utc)
SCHEMA = "id long, sensor string, ts timestamp, reading double"
LOW, HIGH = -(1 << 63), (1 << 63) - 1


def at(seconds: float) -> datetime:
    return START + timedelta(seconds=seconds)


@pytest.mark.parametrize("numbers", [
    [], [None], [5, 5], [LOW, HIGH], [-65, -64, -1, 0, 1, 63, 64, 65, 127, 128],
    [random.Random(1).randrange(-500, 500) for _ in range(600)],
    [random.Random(2).randrange(LOW, HIGH) for _ in range(200)] + [1 << 20, (1 << 20) - 1, (1 << 40) - 1, 1 << 40, (1 << 60) - 2, 1 << 60, None],
])
def test_missing_ranges(spark, numbers):
    known = sorted({n for n in numbers if n is not None})
    want = [(a + 1, b - 1) for a, b in zip(known, known[1:]) if b - a > 1]
    found = missing_ranges(spark.createDataFrame([(n,) for n in numbers], "n long"), "n").collect()
    assert sorted(map(tuple, found)) == want


def readings():
    rng = random.Random(3)
    rows = []
    for sensor, change in (("a", 40), ("b", 7), ("c", 0)):
        for i in range(150):
            t = rng.randrange(0, 9000)
            rows.append((len(rows), sensor, at(t), round(rng.gauss(20 + (change if t > 5000 else 0), 3), 2)))
    rows += [(900, "flat", at(i), 5.0) for i in range(4)] + [(910 + i, "once", at(7), float(i)) for i in range(3)]
    rows += [(920, "two", at(0), 1.0), (921, "two", at(9000), 2.0), (922, "ties", at(1), 0.0), (923, "ties", at(2), 1.0), (924, "ties", at(3), 0.0)]
    rows += [(930, "a", at(1), math.nan), (931, "a", at(1), None), (932, "a", at(1), math.inf), (933, "none", at(1), None)]
    return rows


def test_level_shifts_match_every_split(spark):
    by = defaultdict(list)
    for _, sensor, ts, value in readings():
        if value is not None and math.isfinite(value):
            by[sensor].append((ts, Fraction(value)))
    want = {}
    for sensor, rows in by.items():
        mean = sum(v for _, v in rows) / len(rows)
        total = sum((v - mean) ** 2 for _, v in rows)
        splits = []
        for t in sorted({t for t, _ in rows})[1:]:
            sides = [[v for x, v in rows if x < t], [v for x, v in rows if x >= t]]
            means = [sum(side) / len(side) for side in sides]
            left = sum((v - m) ** 2 for side, m in zip(sides, means) for v in side)
            if total:
                splits.append((1 - left / total, t, len(sides[0]), len(sides[1]), *map(float, means)))
        if splits:
            best = max(s[0] for s in splits)
            share, t, *rest = next(s for s in splits if s[0] >= best * (1 - Fraction(1, 10**6)))
            want[sensor] = (t.replace(tzinfo=None), *rest, float(share))
    found = level_shifts(spark.createDataFrame(readings(), SCHEMA).repartition(3), "sensor", "ts", "reading").collect()
    assert {r.sensor for r in found} == want.keys() == {"a", "b", "c", "two", "ties"}
    for r in found:
        got = (datetime.fromtimestamp(r.shifted_at.timestamp(), timezone.utc).replace(tzinfo=None), *r[2:])
        assert got[:3] == want[r.sensor][:3] and got[3:] == pytest.approx(want[r.sensor][3:], rel=1e-9)


def test_chart_points_keep_ends_and_extremes(spark):
    by, want = defaultdict(list), set()
    for i, sensor, ts, value in readings():
        if value is not None and not math.isnan(value):
            by[sensor].append((int((ts - START) / timedelta(microseconds=1)), i, value))
    for sensor, rows in by.items():
        first, last = min(rows)[0], max(rows)[0]
        parts = defaultdict(list)
        for row in rows:
            parts[min(9, 10 * (row[0] - first) // max(last - first, 1))].append(row)
        for part, inside in parts.items():
            low, high = min(inside, key=lambda r: (r[2], r)), min(inside, key=lambda r: (-r[2], r))
            want |= {(sensor, part, r[1], r[2]) for r in (min(inside), max(inside), low, high)}
    found = curve_points(spark.createDataFrame(readings(), SCHEMA).repartition(3), "sensor", "ts", "reading", "id", parts=10).collect()
    assert len(found) == len(want) and {(r.sensor, r.part, r.id, r.reading) for r in found} == want
