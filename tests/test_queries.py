"""Every job with expected-result SQL returns what the SQL states, on the smallest data set and on odd rows."""

import uuid
from datetime import datetime, timezone

import pytest
from pyspark.sql import functions as F

from tidemark.operators import dictionary
from tidemark.operators.table import TimeSeriesTable, clone_table
from tidemark.plans import feed, trades
from tidemark.plans.catalog import table_folder
from tidemark.session import work_root
from tidemark.sources.raw import FEED_SCHEMA, TRADES_SCHEMA

from .conftest import assert_same, duck


def test_flagship_reads_only_needed_partitions(spark, small_dir):
    df = trades.flagship_query(spark, small_dir)
    months = {f.split("_bucket=")[1][:10] for f in df.inputFiles()}
    assert months <= {"2026020100", "2026030100"}


def test_whole_period_contains_flagship(spark, small_dir):
    narrow = {r.seq for r in trades.flagship_query(spark, small_dir).collect()}
    wide = {r.seq for r in trades.flagship_whole_period(spark, small_dir).collect()}
    assert narrow <= wide


def test_batch_request_counts_equal_rows(spark, small_dir):
    counts = {r.request_id: r.n_rows for r in trades.batch_request_counts(spark, small_dir).collect()}
    rows = trades.batch_request_rows(spark, small_dir).groupBy("request_id").count().collect()
    for r in rows:
        assert counts[r.request_id] == r["count"]


def test_symbol_encode_round_trip(spark, small_dir):
    table_rows = trades.load_trades(spark, small_dir).select("seq", "symbol")
    encoded = trades.symbol_encode(spark, small_dir)
    dictionary_df = trades.symbol_dictionary(spark, small_dir).drop("first_seq")
    decoded = dictionary.decode(encoded, dictionary_df, "symbol_id", "symbol")
    assert sorted(decoded.select("seq", "symbol").collect()) == sorted(table_rows.collect())


def test_append_in_order_refuses_non_append_batches(spark, small_dir):
    got = feed.append_in_order(spark, small_dir)
    refused = {r.batch_id for r in feed.refused_batches(spark, small_dir).collect()}
    profile = {r.batch_id: r.path for r in feed.ingest_batch_profile(spark, small_dir).collect()}
    first_merge = min((b for b, p in profile.items() if p != "append"), default=None)
    assert first_merge in refused
    appended = {r.batch_id for r in got.where("batch_id is not null").select("batch_id").distinct().collect()}
    assert not appended & refused
    assert got.select("seq").distinct().count() == got.count()


def test_read_during_ingest_sees_a_prefix(spark, small_dir):
    snapshot = {r.seq for r in feed.read_during_ingest(spark, small_dir).collect()}
    base = {r.seq for r in trades.load_trades(spark, small_dir).collect()}
    final = feed.ingested_trades(spark, small_dir).read(hidden=True).select("seq", "_batch").collect()
    assert base < snapshot
    added_by = {r.seq: r._batch for r in final if r._batch is not None}
    seen = {added_by[s] for s in snapshot - base}
    for b in seen:
        assert {s for s, x in added_by.items() if x <= b} <= snapshot


def test_lag_quantiles_lie_within_one_percent(spark, small_dir):
    exact = duck(small_dir).execute(
        f"SELECT venue, quantile_disc(epoch_us(recv_ts) - epoch_us(ts), [0.5, 0.9, 0.99]) FROM ({trades.LOAD_TRADES_SQL}) GROUP BY venue"
    ).fetchall()
    got = {r.venue: (r.p50_ms, r.p90_ms, r.p99_ms) for r in trades.arrival_lag_quantiles(spark, small_dir).collect()}
    assert set(got) == {venue for venue, _ in exact}
    for venue, micros in exact:
        for value, want in zip(got[venue], micros):
            assert abs(value - want / 1000) <= 0.011 * abs(want / 1000) + 0.001


def test_symbol_estimates_lie_near_the_exact_counts(spark, small_dir):
    exact = trades.load_trades(spark, small_dir).groupBy(F.date_format("ts", "yyyyMM").alias("m")).agg(F.count_distinct("symbol").alias("n"))
    want = {int(r.m) * 10000 + 100: r.n for r in exact.collect()}
    got = {r.bucket: r.n_symbols for r in trades.symbol_cardinality_estimate(spark, small_dir).collect()}
    assert set(got) == set(want)
    assert all(abs(got[b] - n) <= 0.05 * n + 1 for b, n in want.items())


def test_merge_writes_the_folders_that_gain_rows(spark, small_dir):
    rewritten = feed.symbol_partition_rewrite(spark, small_dir)
    assert_same(rewritten.drop("written"), feed.SYMBOL_ROWS_ADDED_SQL, small_dir)
    rows = rewritten.collect()
    assert all(r.written for r in rows if r.n_added)
    assert not all(r.written for r in rows)


def test_vacuum_leaves_the_retained_months(spark, small_dir):
    report = feed.vacuum_superseded(spark, small_dir)
    assert_same(report.drop("n_removed"), feed.RETAINED_MONTHS_SQL, small_dir)
    assert all(r.n_removed >= r.dropped for r in report.collect())


def test_vacuum_loads_the_trades_once(spark, tmp_path):
    """Trades made up for the test."""
    january, june = (datetime(2026, m, 5, tzinfo=timezone.utc) for m in (1, 6))
    rows = [(i, "ZORB", 1.0, 1.0, t, "V", t) for i, t in enumerate((january, june, june))]
    spark.createDataFrame(rows + rows[:1], TRADES_SCHEMA).write.parquet(f"{tmp_path}/trades.parquet")
    late = [(100, 7, "ZORB", 1.0, 1.0, june, "V", june)]
    spark.createDataFrame(late, FEED_SCHEMA).write.parquet(f"{tmp_path}/trade_batches.parquet")
    report = {r.bucket: (r.dropped, r.n_rows) for r in feed.vacuum_superseded(spark, str(tmp_path)).collect()}
    assert report == {2026010100: (True, 0), 2026060100: (False, 3)}
    assert not TimeSeriesTable.exists(spark, table_folder(spark, str(tmp_path), "trades"))


def test_unknown_symbol_has_no_trades_by_id(spark, small_dir):
    none = trades.trades_of_symbol_id(spark, small_dir, "no such symbol")
    assert none.count() == 0 and none.columns == trades.filter_symbol_id(spark, small_dir).columns


def test_dictionary_survives_a_failed_write(spark, small_dir):
    table = clone_table(trades.stored_trades(spark, small_dir), f"{work_root(spark)}/dictionary-{uuid.uuid4().hex}")
    spark.range(3).write.parquet(f"{table.path}/_dictionary/symbol")  # left behind by a write that died
    want = trades.symbol_dictionary(spark, small_dir).collect()
    assert sorted(dictionary.stored(table, "symbol").collect()) == sorted(want)
