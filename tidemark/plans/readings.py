"""Jobs over sensor readings: hourly load, sensor lookups, inventories, faults, retention.

"Stored readings" are the readings loaded into an hour-partitioned table with
a sensor index: rows with a null timestamp go to the quarantine and resent
messages (rows sharing a msg_id) are stored once.  The ``*_SQL`` constants
state what a job returns in DuckDB SQL over the raw tables, for tests.
"""

from __future__ import annotations

import uuid
from datetime import datetime, timezone

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions.buckets import bucket_key
from tidemark.operators import curves, filters, ingest, inventory, order, retention, series
from tidemark.operators.table import create_table
from tidemark.plans.catalog import READINGS_SPEC, SPREAD_COMMITS, copy_of, stored_readings, table_folder, writer_lock
from tidemark.session import configure
from tidemark.sources.raw import read_raw

UTC = timezone.utc

# The sensor the lookups ask for.
LOOKUP_SENSOR = "plant-000/vibration-1"
# Retention cutoff for stored readings, in the middle of an hour.
READINGS_CUTOFF = datetime(2026, 3, 20, 12, 30, tzinfo=UTC)

STORED = (
    "stored AS (SELECT DISTINCT msg_id, sensor, site, reading, unit, ts, recv_ts, raw "
    "FROM readings WHERE ts IS NOT NULL)"
)
_HOUR = "CAST(strftime(date_trunc('{u}', ts AT TIME ZONE 'UTC'), '%Y%m%d%H') AS BIGINT)"

LOAD_READINGS_SQL = f"WITH {STORED} SELECT * FROM stored"


def load_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load raw readings into the hour-partitioned stored table (once) and read it back."""
    return stored_readings(spark, data_dir).read()


SENSOR_LOOKUP_SQL = f"WITH {STORED} SELECT * FROM stored WHERE sensor = 'plant-000/vibration-1'"


def sensor_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """One sensor's stored readings, reading only the index folders that can hold it."""
    return stored_readings(spark, data_dir).lookup(LOOKUP_SENSOR)


READINGS_LATEST_SQL = (
    f"WITH {STORED} SELECT *, CAST(row_number() OVER (ORDER BY ts DESC, msg_id DESC) AS INTEGER) AS rank "
    "FROM stored ORDER BY ts DESC, msg_id DESC LIMIT 20"
)


def readings_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 newest stored readings, newest first, reading only the newest span of time."""
    return order.latest(stored_readings(spark, data_dir), 20)


READINGS_INTERVAL_QUERY_SQL = (
    f"WITH {STORED} SELECT * FROM stored WHERE sensor = 'plant-000/vibration-1' AND reading > 2.5 "
    "AND ts >= TIMESTAMPTZ '2026-03-13 00:00:00+00' AND ts < TIMESTAMPTZ '2026-03-14 00:00:00+00'"
)


def readings_interval_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """One sensor's readings above 2.5 within the whole day '2026-03-13'."""
    table = stored_readings(spark, data_dir)
    rows = filters.read_range(table, filters.in_interval("2026-03-13"), symbol=LOOKUP_SENSOR)
    return rows.where(filters.above("reading", 2.5))


READINGS_TIME_BETWEEN_SQL = (
    f"WITH {STORED} SELECT * FROM stored "
    "WHERE ts BETWEEN TIMESTAMPTZ '2026-03-10 08:00:00+00' AND TIMESTAMPTZ '2026-03-10 12:00:00+00'"
)


def readings_time_between(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored readings between '2026-03-10T08' and '2026-03-10T12', reading hours 08 to 12 only."""
    table = stored_readings(spark, data_dir)
    return filters.read_range(table, filters.between("2026-03-10T08", "2026-03-10T12"))


RETAIN_READINGS_SQL = f"WITH {STORED} SELECT * FROM stored WHERE ts >= TIMESTAMPTZ '2026-03-20 12:00:00+00'"


def retain_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop hour partitions of a stored-readings copy that end by 12:30 on 2026-03-20."""
    table = copy_of(spark, data_dir, stored_readings(spark, data_dir), f"readings-retained-{uuid.uuid4().hex[:8]}")
    retention.retain(table, READINGS_CUTOFF)
    return table.read()


SENSOR_FAULT_REPORT_SQL = (
    f"WITH {STORED} SELECT sensor, ts, count(*) AS n_rows, count(DISTINCT reading) AS n_values "
    "FROM stored GROUP BY sensor, ts HAVING count(DISTINCT reading) > 1"
)


def sensor_fault_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Instants at which one sensor reported more than one distinct reading."""
    rows = stored_readings(spark, data_dir).read().select("sensor", "ts", "reading")
    return inventory.conflicts(rows, ["sensor"], "ts", ["reading"], "n_values")


PARTITION_INVENTORY_UNITS_SQL = " UNION ALL ".join(
    f"SELECT '{u}' AS unit, {_HOUR.format(u=u)} AS bucket, count(*) AS n_rows, min(ts) AS min_ts, "
    f"max(ts) AS max_ts FROM ({LOAD_READINGS_SQL}) GROUP BY 2"
    for u in ("hour", "day", "week", "month", "year")
)


def partition_inventory_units(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored readings bucketed by hour, day, week, month and year, rolled up from hourly metadata."""
    hourly = inventory.partitions(stored_readings(spark, data_dir))
    return inventory.rollup(hourly).select("unit", "bucket", "n_rows", "min_ts", "max_ts")


READINGS_ARRIVAL_COMMITS_SQL = (
    "WITH feed AS (SELECT DISTINCT msg_id, ts, "
    "CAST(strftime(date_trunc('hour', recv_ts AT TIME ZONE 'UTC'), '%Y%m%d%H') AS BIGINT) AS arrival_hour "
    "FROM readings), "
    "firsts AS (SELECT msg_id, min(arrival_hour) AS first_h FROM feed WHERE ts IS NOT NULL GROUP BY msg_id), "
    "added AS (SELECT f.arrival_hour, f.msg_id, f.ts FROM feed f JOIN firsts USING (msg_id) "
    "WHERE f.ts IS NOT NULL AND f.arrival_hour = firsts.first_h), "
    "hours AS (SELECT arrival_hour, min(ts) AS lo FROM feed GROUP BY arrival_hour), "
    "per_hour AS (SELECT h.arrival_hour, h.lo, count(a.msg_id) AS n_rows, min(a.ts) AS min_ts, "
    "max(a.ts) AS max_ts FROM hours h LEFT JOIN added a USING (arrival_hour) GROUP BY h.arrival_hour, h.lo), "
    "maxes AS (SELECT *, max(max_ts) OVER (ORDER BY arrival_hour ROWS BETWEEN UNBOUNDED PRECEDING "
    "AND 1 PRECEDING) AS table_max FROM per_hour) "
    "SELECT arrival_hour, CASE WHEN lo IS NULL THEN NULL WHEN table_max IS NULL OR lo > table_max "
    "THEN 'append' ELSE 'merge' END AS path, n_rows, min_ts, max_ts FROM maxes"
)


def arrival_table(spark: SparkSession, data_dir: str):
    """An hour-partitioned readings table fed by the raw readings in hourly arrival batches."""
    configure(spark)
    raw = read_raw(spark, data_dir, "readings")
    path = table_folder(spark, data_dir, "readings-arrivals")
    table = create_table(spark, path, raw.where(F.lit(False)), READINGS_SPEC, mode="ignore")
    feed = raw.withColumn("arrival_hour", bucket_key(F.col("recv_ts"), "hour"))
    # Several commits, so that late rows meet partitions which already hold rows.
    size = min(-(-feed.count() // SPREAD_COMMITS), ingest.ROWS_PER_COMMIT)
    with writer_lock():
        ingest.ingest(table, feed, batch_col="arrival_hour", rows_per_commit=size)
    return table


def readings_arrival_commits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per hourly arrival batch: append or merge path, rows added and their time span."""
    table = arrival_table(spark, data_dir)
    return ingest.batch_log(table).select(
        F.col("batch_id").alias("arrival_hour"), F.col("op").alias("path"), "n_rows", "min_ts", "max_ts"
    )


def sensor_name(name: str = "sensor") -> Column:
    """A sensor's name in lower case without outer white space; gateways spell it in several ways."""
    return F.lower(F.regexp_replace(name, r"(?U)^\s+|\s+$", ""))


def named_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored readings' msg_id, ts and reading under their sensor's plain name."""
    rows = stored_readings(spark, data_dir).read()
    return rows.select("msg_id", sensor_name().alias("sensor"), "ts", "reading")


SENSOR_EVEN_SERIES_SQL = (
    f"WITH r AS (SELECT lower(trim(sensor)) AS sensor, time_bucket(INTERVAL 5 MINUTE, ts) AS slot_start, reading "
    f"FROM ({LOAD_READINGS_SQL}) WHERE reading IS NOT NULL AND NOT isnan(reading)), "
    "s AS (SELECT sensor, slot_start, count(*) AS n, avg(reading) AS m FROM r GROUP BY 1, 2), "
    "g AS (SELECT sensor, unnest(generate_series(min(slot_start), max(slot_start), INTERVAL 5 MINUTE)) AS slot_start "
    "FROM s GROUP BY sensor) "
    "SELECT g.sensor, g.slot_start, coalesce(s.n, 0) AS n_readings, "
    "last_value(s.m IGNORE NULLS) OVER (PARTITION BY g.sensor ORDER BY g.slot_start) AS mean_reading "
    "FROM g LEFT JOIN s USING (sensor, slot_start)"
)


def sensor_even_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """One gap-free five-minute series per sensor; names that differ in case or outer blanks are one sensor."""
    return series.even_series(named_readings(spark, data_dir), "sensor", "ts", "reading")


SENSOR_LEVEL_SHIFTS_SQL = (
    f"WITH r AS (SELECT lower(trim(sensor)) AS sensor, ts, reading FROM ({LOAD_READINGS_SQL}) WHERE isfinite(reading)), "
    "m AS (SELECT *, reading - avg(reading) OVER (PARTITION BY sensor) AS d, avg(reading) OVER (PARTITION BY sensor) AS mean FROM r), "
    "i AS (SELECT sensor, ts, any_value(mean) AS mean, count(*) AS n, sum(d) AS s, sum(d * d) AS q FROM m GROUP BY sensor, ts), "
    "c AS (SELECT *, sum(n) OVER b AS n1, sum(s) OVER b AS s1, sum(n) OVER a AS nn, sum(s) OVER a AS ss, sum(q) OVER a AS qq "
    "FROM i WINDOW b AS (PARTITION BY sensor ORDER BY ts ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), a AS (PARTITION BY sensor)), "
    "e AS (SELECT sensor, ts AS shifted_at, CAST(n1 AS BIGINT) AS n_before, CAST(nn - n1 AS BIGINT) AS n_after, mean + s1 / n1 AS mean_before, "
    "mean + (ss - s1) / (nn - n1) AS mean_after, least(1, pow(s1 - ss * n1 / nn, 2) * nn / n1 / (nn - n1) / qq) AS explained "
    "FROM c WHERE n1 > 0 AND qq > 0) "
    "SELECT * FROM e QUALIFY row_number() OVER (PARTITION BY sensor ORDER BY explained < "
    "(1 - 1e-6) * (SELECT max(explained) FROM e AS x WHERE x.sensor = e.sensor), shifted_at) = 1"
)


def sensor_level_shifts(spark: SparkSession, data_dir: str) -> DataFrame:
    """When each sensor's level changed for good, and how much of its variation that explains."""
    return curves.level_shifts(named_readings(spark, data_dir), "sensor", "ts", "reading")


SENSOR_CHART_POINTS_SQL = (
    f"WITH r AS (SELECT lower(trim(sensor)) AS sensor, msg_id, ts, reading, epoch_us(ts) AS t FROM ({LOAD_READINGS_SQL}) "
    "WHERE reading IS NOT NULL AND NOT isnan(reading)), "
    "s AS (SELECT *, min(t) OVER (PARTITION BY sensor) AS t0, max(t) OVER (PARTITION BY sensor) AS t1 FROM r), "
    "p AS (SELECT *, CAST(least(99, 100 * (t - t0) // greatest(t1 - t0, 1)) AS INTEGER) AS part FROM s) "
    "SELECT sensor, part, msg_id, ts, reading FROM p QUALIFY 1 IN (row_number() OVER (PARTITION BY sensor, part ORDER BY ts, msg_id), "
    "row_number() OVER (PARTITION BY sensor, part ORDER BY ts DESC, msg_id DESC), "
    "row_number() OVER (PARTITION BY sensor, part ORDER BY reading, ts, msg_id), "
    "row_number() OVER (PARTITION BY sensor, part ORDER BY reading DESC, ts, msg_id))"
)


def sensor_chart_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """At most 400 readings per sensor that draw the curve of them all, with every part's exact extremes."""
    return curves.curve_points(named_readings(spark, data_dir), "sensor", "ts", "reading", "msg_id")


REPAIR_SENSOR_FAULTS_SQL = (
    f"WITH r AS (SELECT DISTINCT lower(trim(sensor)) AS sensor, ts, reading FROM ({LOAD_READINGS_SQL}) WHERE isfinite(reading)), "
    "i AS (SELECT sensor, ts, count(*) AS n_values, min(reading) AS least FROM r GROUP BY sensor, ts), "
    "s AS (SELECT sensor, ts, least AS sound FROM i WHERE n_values = 1), "
    "f AS (SELECT sensor, arg_min(sound, ts) AS opening FROM s GROUP BY sensor), "
    "g AS (SELECT i.sensor, i.ts, i.n_values, coalesce(s.sound, f.opening) AS guide "
    "FROM i ASOF LEFT JOIN s ON i.sensor = s.sensor AND i.ts > s.ts LEFT JOIN f ON i.sensor = f.sensor) "
    "SELECT sensor, ts, reading, n_values FROM r JOIN g USING (sensor, ts) "
    "QUALIFY row_number() OVER (PARTITION BY sensor, ts ORDER BY abs(reading - guide), reading) = 1"
)


def repair_sensor_faults(spark: SparkSession, data_dir: str) -> DataFrame:
    """One believable reading per sensor and instant: where several were reported, the one nearest to the last sound reading."""
    return series.settle_conflicts(named_readings(spark, data_dir), "sensor", "ts", "reading")
