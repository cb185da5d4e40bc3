"""Stored tables built from a folder of raw inputs, created once and then reused.

Each stored table lives under the shared root at a path derived from its
source folder, so every job of a session (or of later sessions sharing the
root) loads a source once: the first caller creates the table, the others
find it and read it.
"""

from __future__ import annotations

import hashlib
import threading
from collections.abc import Callable
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession

from tidemark.operators.table import TimeSeriesTable, clone_table, create_table
from tidemark.session import configure, work_root
from tidemark.sources.raw import read_raw
from tidemark.spec import TableSpec

# Stored trades: monthly partitions, symbol index sized for 128 symbols, seq orders ties.
TRADES_SPEC = TableSpec(ts_column="ts", unit="month", index_column="symbol", index_capacity=128, seq_column="seq")
# Stored readings: hourly partitions, sensor index sized for 64 sensors, msg_id orders ties.
READINGS_SPEC = TableSpec(ts_column="ts", unit="hour", index_column="sensor", index_capacity=64, seq_column="msg_id")
# Trades with dictionary ids in place of symbol texts, indexed by id.
ENCODED_TRADES_SPEC = TableSpec(ts_column="ts", unit="month", index_column="symbol_id", index_capacity=128, seq_column="seq")
# Commits that an ingest is spread over where other work goes on between them.
SPREAD_COMMITS = 4
# Retention cutoff for stored trades.
TRADES_CUTOFF = datetime(2026, 3, 15, tzinfo=timezone.utc)

_lock = threading.RLock()


# Part of every stored table's folder name, so tables written with another
# layout are never mistaken for this one.
LAYOUT_VERSION = "4"


def table_folder(spark: SparkSession, data_dir: str, name: str) -> str:
    key = f"{LAYOUT_VERSION}:{data_dir.rstrip('/')}"
    digest = hashlib.sha1(key.encode("utf-8")).hexdigest()[:12]
    return f"{work_root(spark)}/{name}-{digest}"


def stored(spark: SparkSession, data_dir: str, source: str, spec: TableSpec, name: str | None = None) -> TimeSeriesTable:
    """The stored table loaded from raw ``source``; created when absent."""
    configure(spark)
    path = table_folder(spark, data_dir, name or source)
    with _lock:
        return create_table(spark, path, read_raw(spark, data_dir, source), spec, mode="ignore")


def stored_rows(
    spark: SparkSession, data_dir: str, name: str, rows: Callable[[], DataFrame], spec: TableSpec
) -> TimeSeriesTable:
    """The stored table ``name`` derived from a folder's inputs; ``rows`` is called only to create it."""
    path = table_folder(spark, data_dir, name)
    with _lock:
        if TimeSeriesTable.exists(spark, path):
            return TimeSeriesTable.open(spark, path)
        return create_table(spark, path, rows(), spec)


def stored_trades(spark: SparkSession, data_dir: str) -> TimeSeriesTable:
    return stored(spark, data_dir, "trades", TRADES_SPEC)


def stored_readings(spark: SparkSession, data_dir: str) -> TimeSeriesTable:
    return stored(spark, data_dir, "readings", READINGS_SPEC)


def copy_of(spark: SparkSession, data_dir: str, base: TimeSeriesTable, name: str) -> TimeSeriesTable:
    """A table named ``name`` that starts as a shallow clone of ``base``; reused when present."""
    path = table_folder(spark, data_dir, name)
    with _lock:
        if TimeSeriesTable.exists(spark, path):
            return TimeSeriesTable.open(spark, path)
        return clone_table(base, path)


def writer_lock() -> threading.RLock:
    """Held while a job writes to a shared stored table: one writer per table in this process."""
    return _lock
