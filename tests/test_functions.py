"""Partial dates, time buckets and text rendering."""

import math
import random
import struct
from datetime import datetime, timezone

import pytest
from pyspark.sql import functions as F

from tidemark.functions import buckets, periods, render
from tidemark.operators import filters

UTC = timezone.utc


def dt(*a):
    return datetime(*a, tzinfo=UTC)


@pytest.mark.parametrize(
    "text,start,end",
    [
        ("2026", dt(2026, 1, 1), dt(2027, 1, 1)),
        ("2026-02", dt(2026, 2, 1), dt(2026, 3, 1)),
        ("2024-02", dt(2024, 2, 1), dt(2024, 3, 1)),
        ("2023-12", dt(2023, 12, 1), dt(2024, 1, 1)),
        (" 2026-02-13 ", dt(2026, 2, 13), dt(2026, 2, 14)),
        ("2026-02-13T15", dt(2026, 2, 13, 15), dt(2026, 2, 13, 16)),
        ("2026-02-13T15:30", dt(2026, 2, 13, 15, 30), dt(2026, 2, 13, 15, 31)),
        ("2026-02-13T15:30:05", dt(2026, 2, 13, 15, 30, 5), dt(2026, 2, 13, 15, 30, 6)),
    ],
)
def test_parse_period(text, start, end):
    p = periods.parse_period(text)
    assert (p.start, p.end) == (start, end)


@pytest.mark.parametrize("text", ["", "2026-13", "2026/02", "2026-02-30", "2026-2", "2026-02-13T25", "feb 2026", None])
def test_parse_period_rejects(text):
    with pytest.raises(ValueError):
        periods.parse_period(text)


def test_period_columns_match_python(spark):
    texts = ["2026", "2026-02", " 2026-02-13 ", "2026-02-13T15", "2026-02-13T15:30", "2026-02-13T15:30:05",
             "2024-02-29", "2026-02-29", "2026-13", "2026/02", "", None, "2026-02-13T24"]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = df.select("t", periods.period_start(F.col("t")).alias("s"), periods.period_end(F.col("t")).alias("e")).collect()
    for r in got:
        try:
            p = periods.parse_period(r.t)
            want = (p.start.replace(tzinfo=None), p.end.replace(tzinfo=None))
        except ValueError:
            want = (None, None)
        assert (r.s, r.e) == want, r.t


def test_between_and_interval_bounds():
    rng = filters.between("2022-12", "2023-02")
    assert (rng.lo, rng.hi, rng.hi_inclusive) == (dt(2022, 12, 1), dt(2023, 2, 1), True)
    whole = filters.between("2022-12", "2023-02", whole_period=True)
    assert (whole.hi, whole.hi_inclusive) == (dt(2023, 3, 1), False)
    hour = filters.in_interval("2023-02-13T15")
    assert (hour.lo, hour.hi, hour.hi_inclusive) == (dt(2023, 2, 13, 15), dt(2023, 2, 13, 16), False)


def test_edge_instants_between_and_interval(spark):
    rows = [(dt(2023, 2, 1),), (dt(2023, 2, 1, 0, 0, 0, 1),), (dt(2023, 2, 13, 15),),
            (dt(2023, 2, 13, 15, 59, 59, 999999),), (dt(2023, 2, 13, 16),)]
    df = spark.createDataFrame(rows, "ts timestamp")
    rng = filters.between("2022-12", "2023-02")
    kept = [r.ts for r in df.where(rng.predicate(F.col("ts"))).collect()]
    assert kept == [datetime(2023, 2, 1)]
    hour = filters.in_interval("2023-02-13T15")
    kept = sorted(r.ts for r in df.where(hour.predicate(F.col("ts"))).collect())
    assert kept == [datetime(2023, 2, 13, 15), datetime(2023, 2, 13, 15, 59, 59, 999999)]


@pytest.mark.parametrize(
    "unit,ts,key",
    [
        ("week", dt(2023, 1, 1, 12), 2022122600),
        ("week", dt(2026, 1, 1), 2025122900),
        ("week", dt(2026, 3, 1), 2026022300),
        ("month", dt(2026, 2, 13, 15), 2026020100),
        ("hour", dt(2026, 2, 13, 15, 59), 2026021315),
        ("day", dt(2026, 2, 13, 15), 2026021300),
        ("year", dt(2026, 7, 4), 2026010100),
    ],
)
def test_bucket_keys_column_and_python(spark, unit, ts, key):
    got = spark.createDataFrame([(ts,)], "ts timestamp").select(buckets.bucket_key(F.col("ts"), unit)).collect()[0][0]
    assert got == key
    assert buckets.datetime_to_key(buckets.truncate(ts, unit)) == key


def test_next_start_crosses_year():
    assert buckets.next_start(dt(2023, 12, 1), "month") == dt(2024, 1, 1)
    assert buckets.bucket_end(2024020100, "month") == dt(2024, 3, 1)


def test_double_text_shortest_positional(spark):
    values = [50.62, 22.0, 0.125, 1e-4, 5.372655397619808e-06, 123456789.25, 1e7 + 0.5, -3.5, float("nan"), 0.0, 1e22]
    df = spark.createDataFrame([(v,) for v in values], "x double")
    got = [r[0] for r in df.select(render.double_text(F.col("x"))).collect()]
    assert got == ["50.62", "22.0", "0.125", "0.0001", "0.000005372655397619808", "123456789.25",
                   "10000000.5", "-3.5", "NaN", "0.0", "10000000000000000000000.0"]
    for text, v in zip(got, values):
        if text != "NaN":
            assert float(text) == v


def test_trade_line(spark):
    df = spark.createDataFrame([("ZORB", 50.62, 22.0, dt(2026, 2, 1))], "symbol string, price double, amount double, ts timestamp")
    line = df.select(render.trade_line(F.col("symbol"), F.col("price"), F.col("amount"), F.col("ts"))).collect()[0][0]
    assert line == "ZORB [price=50.62, amount=22.0, timestamp=2026-02-01T00:00:00.000000Z]"


def test_generated_trades_golden_rows(spark):
    from tidemark.sources.generate import synthetic_trades

    rows = synthetic_trades(spark, 3, datetime(2022, 12, 30, tzinfo=UTC)).orderBy("x").collect()
    assert [(r.x, r.symbol) for r in rows] == [(1, "OTHER"), (2, "OTHER"), (3, "EURO")]
    assert rows[0].price == 40.71525241823498 and rows[0].amount == 4.938257544620845
    assert rows[1].price == 9.395044349683646 and rows[1].amount == 0.032086422848731644
    assert rows[0].timestamp == datetime(2022, 12, 30, 0, 0, 6)


def test_generated_values_do_not_depend_on_partitioning(spark):
    from tidemark.sources.generate import synthetic_trades

    one = synthetic_trades(spark, 2000, datetime(2022, 12, 30, tzinfo=UTC)).coalesce(1).collect()
    many = synthetic_trades(spark, 2000, datetime(2022, 12, 30, tzinfo=UTC)).repartition(7).collect()
    assert sorted(one) == sorted(many)


def test_double_text_is_the_shortest(spark):
    rng = random.Random(3)
    values = [2e23, 5e-324, 1e23, 9007199254740993.0, 0.1 + 0.2, -2e23, 1.7976931348623157e308, 0.0, -0.0, 2.2250738585072014e-308]
    values += [struct.unpack("d", rng.randbytes(8))[0] for _ in range(3000)] + [rng.random() * 100 for _ in range(500)]
    values = [v for v in values if math.isfinite(v)]
    texts = [r[0] for r in spark.createDataFrame([(v,) for v in values], "x double").select(render.double_text(F.col("x"))).collect()]
    for value, text in zip(values, texts):
        assert float(text) == value and "E" not in text
        assert len(text.strip("-").replace(".", "").strip("0")) <= len(repr(value).split("e")[0].strip("-").replace(".", "").strip("0")), value
