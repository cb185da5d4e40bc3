"""Stored tables: create, read back, pruning, order in files, clones and retention."""

import contextlib
import glob
import io
import re
import uuid
from datetime import datetime, timedelta, timezone

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tidemark.operators import filters, inventory, order
from tidemark.operators.ingest import ingest
from tidemark.operators.table import TableExistsError, TimeSeriesTable, create_table
from tidemark.session import work_root
from tidemark.sources.raw import FEED_SCHEMA, TRADES_SCHEMA
from tidemark.spec import TableSpec

UTC = timezone.utc
SPEC = TableSpec(ts_column="ts", unit="month", index_column="symbol", index_capacity=64, seq_column="seq")


def trades(spark, rows):
    return spark.createDataFrame(rows, TRADES_SCHEMA)


def trade(seq, ts, symbol="ZORB", price=50.0, amount=20.0, venue="V"):
    return (seq, symbol, price, amount, ts, venue, ts)


def fresh(spark, name="t"):
    return f"{work_root(spark)}/test-{name}-{uuid.uuid4().hex[:8]}"


def local(path):
    return path.replace("file:", "")


def sample(spark):
    base = datetime(2026, 1, 1, tzinfo=UTC)
    rows = [trade(i, base + timedelta(hours=7 * i), symbol=["ZORB", "KALM", "zorb", " ZORB"][i % 4]) for i in range(1, 400)]
    rows.append(trade(1000, None))  # null timestamp: quarantined
    rows.append(trade(5, base + timedelta(hours=35), symbol="KALM"))  # a copy of seq 5
    rows.append(trade(1001, rows[10][4], symbol="KALM", price=1.0))  # ties seq 11's timestamp
    return trades(spark, rows)


def test_create_reads_back_one_row_per_seq(spark):
    df = sample(spark)
    table = create_table(spark, fresh(spark), df, SPEC)
    got = table.read()
    assert got.columns == TRADES_SCHEMA.fieldNames()
    assert got.count() == 400
    assert got.select("seq").distinct().count() == 400
    q = table.quarantine().collect()
    assert [(r.seq, r.reason) for r in q] == [(1000, "null ts")]


def test_load_shuffles_rows_once_and_drops_copies(spark):
    table = create_table(spark, fresh(spark), sample(spark), SPEC)
    rows = table.prepare(sample(spark).where("ts IS NOT NULL").withColumn("_batch", F.lit(None).cast("long")))
    arranged = table.arrange(rows, n_rows=402, drop_copies=True)
    shown = io.StringIO()
    with contextlib.redirect_stdout(shown):
        arranged.explain()
    assert shown.getvalue().count("Exchange") == 1
    assert sorted(r.seq for r in arranged.select("seq").collect()) == [*range(1, 400), 1001]


def test_rows_are_shuffled_without_their_partition_columns(spark):
    table = create_table(spark, fresh(spark), sample(spark), SPEC)
    shown = io.StringIO()
    with contextlib.redirect_stdout(shown):
        table.arrange(table.read(hidden=True), n_rows=400).explain("formatted")
    shuffled = re.search(r"\) Exchange\nInput \[8\]: (.*)", shown.getvalue())[1]
    assert "_bucket" not in shuffled and "_sym" not in shuffled


def test_stored_files_are_compressed_with_zstd(spark):
    table = create_table(spark, fresh(spark), sample(spark), SPEC)
    files = glob.glob(f"{local(table.data_path)}/**/*.parquet", recursive=True)
    assert {pq.ParquetFile(f).metadata.row_group(0).column(0).compression for f in files} == {"ZSTD"}


def test_create_modes(spark):
    path = fresh(spark)
    df = sample(spark)
    create_table(spark, path, df, SPEC)
    files = sorted(glob.glob(local(path) + "/**/*.parquet", recursive=True))
    with pytest.raises(TableExistsError):
        create_table(spark, path, df, SPEC, mode="error")
    kept = create_table(spark, path, df.where("seq < 10"), SPEC, mode="ignore")
    assert kept.read().count() == 400
    assert sorted(glob.glob(local(path) + "/**/*.parquet", recursive=True)) == files
    with pytest.raises(ValueError):
        create_table(spark, fresh(spark), df, TableSpec(ts_column="nope"))


def test_files_are_ordered_by_time_then_seq(spark):
    table = create_table(spark, fresh(spark), sample(spark), SPEC)
    for f in glob.glob(local(table.data_path) + "/**/*.parquet", recursive=True):
        t = pq.read_table(f, columns=["ts", "seq"]).to_pylist()
        keys = [(r["ts"], r["seq"]) for r in t]
        assert keys == sorted(keys)


def test_time_range_reads_only_overlapping_partitions(spark):
    table = create_table(spark, fresh(spark), sample(spark), SPEC)
    rng = filters.between("2026-02", "2026-03")
    rows = filters.read_range(table, rng)
    scanned = table.read(lo=rng.lo, hi=rng.hi, hi_inclusive=rng.hi_inclusive).select(F.input_file_name().alias("f"))
    buckets = {f.split("_bucket=")[1][:10] for f in (r.f for r in scanned.distinct().collect())}
    assert buckets == {"2026020100", "2026030100"}
    full = table.read().where(rng.predicate(F.col("ts")))
    assert sorted(rows.collect()) == sorted(full.collect())


def test_symbol_lookup_reads_one_hash_folder(spark):
    table = create_table(spark, fresh(spark), sample(spark), SPEC)
    looked = table.lookup("ZORB")
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        looked.explain(mode="formatted")
    filters_line = [line for line in buf.getvalue().splitlines() if "PartitionFilters" in line][0]
    assert "_sym" in filters_line and "= " in filters_line
    assert sorted(looked.collect()) == sorted(table.read().where(F.col("symbol") == "ZORB").collect())
    assert table.lookup("NOPE").count() == 0
    assert table.lookup("NOPE").columns == TRADES_SCHEMA.fieldNames()


def test_latest_and_order(spark):
    table = create_table(spark, fresh(spark), sample(spark), SPEC)
    top = order.latest(table, 5).collect()
    full = sorted(table.read().collect(), key=lambda r: (r.ts, r.seq), reverse=True)[:5]
    assert [r.seq for r in top] == [r.seq for r in full]
    assert [r.rank for r in top] == [1, 2, 3, 4, 5]
    pos = {r.seq: (r.pos, r.tie_pos) for r in order.designated_order(table).collect()}
    brute = sorted(table.read().collect(), key=lambda r: (r.ts, r.seq))
    for i, r in enumerate(brute, start=1):
        assert pos[r.seq][0] == i
    assert pos[11][1] == 1 and pos[1001][1] == 2


def test_partitions_from_log_equal_a_scan(spark):
    table = create_table(spark, fresh(spark), sample(spark), SPEC)
    meta = sorted(inventory.partitions(table).collect())
    scan = sorted(inventory.inventory_by(table.read(), "ts", "month").collect())
    assert meta == scan


def test_many_index_folders_read_each_row_once(spark):
    spec = TableSpec(ts_column="ts", unit="hour", index_column="symbol", index_capacity=100_000, index_folders=100, seq_column="seq")
    t0 = datetime(2026, 1, 1, tzinfo=UTC)
    table = create_table(spark, fresh(spark), trades(spark, [trade(i, t0 + timedelta(minutes=i % 240), f"S{i % 97}") for i in range(500)]), spec)
    late = [(7, *trade(1000 + i, t0 + timedelta(minutes=i), f"S{i}")) for i in range(12)]
    ingest(table, spark.createDataFrame(late, FEED_SCHEMA))
    seqs = [r.seq for r in table.read().collect()]
    assert len(seqs) == 512 and len(set(seqs)) == 512


def test_not_a_number_passes_a_bound_whatever_the_file_statistics(spark):
    path = local(fresh(spark, "nan")) + ".parquet"
    pq.write_table(pa.table({"price": [1.0, float("nan")]}), path)
    assert spark.read.parquet(path).where(filters.above("price", 49.99)).count() == 1


def test_empty_table_keeps_schema(spark):
    table = create_table(spark, fresh(spark), sample(spark).where(F.lit(False)), SPEC)
    assert table.read().count() == 0
    assert table.read().columns == TRADES_SCHEMA.fieldNames()
    assert inventory.partitions(table).count() == 0


def test_second_timestamp_column_is_payload(spark):
    table = create_table(spark, fresh(spark), sample(spark), SPEC)
    opened = TimeSeriesTable.open(spark, table.path)
    assert opened.spec.ts_column == "ts"
    assert "recv_ts" in opened.read().columns


def test_range_starting_mid_partition_loses_no_rows(spark):
    table = create_table(spark, fresh(spark), sample(spark), SPEC)
    rng = filters.TimeRange(datetime(2026, 2, 13, 15, tzinfo=UTC), datetime(2026, 3, 2, tzinfo=UTC), True)
    got = sorted(r.seq for r in filters.read_range(table, rng).collect())
    want = sorted(r.seq for r in table.read().where(rng.predicate(F.col("ts"))).collect())
    assert got == want and got


def test_latest_of_rare_symbol_reaches_old_partitions(spark):
    base = datetime(2026, 1, 1, tzinfo=UTC)
    rows = [trade(i, base + timedelta(hours=7 * i), symbol="KALM") for i in range(1, 600)]
    rows += [trade(1000 + i, base + timedelta(hours=i), symbol="RARE") for i in range(3)]  # January only
    table = create_table(spark, fresh(spark), trades(spark, rows), SPEC)
    got = [(r.seq, r.rank) for r in order.latest(table, 5, symbol="RARE").collect()]
    assert got == [(1002, 1), (1001, 2), (1000, 3)]
