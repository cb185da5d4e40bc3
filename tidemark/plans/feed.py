"""Jobs over the trade feed: ingest the batches into stored trades and audit the ingest.

The ingested table starts as the stored trades and applies the feed's batches
in ascending batch_id, whole batches sharing commits.  Because resumption skips
committed batches, every job below shares one ingested table per session
(the first job ingests, the others find the work done) and reports from the
table and its commit log.
"""

from __future__ import annotations

import time
import uuid
from collections import Counter
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.operators import dictionary, gaps, ingest, inventory, retention, rollup, series
from tidemark.operators.positions import with_position
from tidemark.operators.table import BATCH_COL, TimeSeriesTable
from tidemark.plans.catalog import SPREAD_COMMITS, TRADES_CUTOFF, TRADES_SPEC, copy_of, stored, stored_trades, writer_lock
from tidemark.plans.trades import symbol_name
from tidemark.session import configure
from tidemark.sources.raw import TRADE_COLUMNS, read_raw

# The table after the feed: stored trades, plus each feed seq not already
# stored, taken from the first batch that carries it with a timestamp.
STORED_AND_FEED = (
    "base AS (SELECT DISTINCT seq, symbol, price, amount, ts, venue, recv_ts FROM trades WHERE ts IS NOT NULL), "
    "arrivals AS (SELECT *, min(batch_id) OVER (PARTITION BY seq) AS b0 FROM "
    "(SELECT DISTINCT * FROM trade_batches WHERE ts IS NOT NULL)), "
    "final AS (SELECT * FROM base UNION ALL SELECT seq, symbol, price, amount, ts, venue, recv_ts FROM arrivals "
    "WHERE batch_id = b0 AND seq NOT IN (SELECT seq FROM base))"
)


def feed_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    configure(spark)
    return read_raw(spark, data_dir, "trade_batches")


def ingested_trades(spark: SparkSession, data_dir: str) -> TimeSeriesTable:
    """Stored trades with every feed batch applied once."""
    table = copy_of(spark, data_dir, stored_trades(spark, data_dir), "trades-ingested")
    with writer_lock():
        ingest.ingest(table, feed_rows(spark, data_dir))
    return table


INGEST_TRADE_BATCHES_SQL = f"WITH {STORED_AND_FEED} SELECT * FROM final"

# Shared pieces of the expected-result SQL below: stored trades, the deduplicated
# feed, each feed seq's first batch, and the rows each batch added.
_FEED_CTES = (
    "stored AS (SELECT DISTINCT seq, symbol, ts FROM trades WHERE ts IS NOT NULL), "
    "feed AS (SELECT DISTINCT batch_id, seq, symbol, ts FROM trade_batches), "
    "firsts AS (SELECT seq, min(batch_id) AS first_b FROM feed WHERE ts IS NOT NULL GROUP BY seq), "
    "added AS (SELECT f.batch_id, f.seq, f.symbol, f.ts FROM feed f JOIN firsts USING (seq) "
    "WHERE f.ts IS NOT NULL AND f.batch_id = firsts.first_b AND f.seq NOT IN (SELECT seq FROM stored)), "
    "batches AS (SELECT DISTINCT batch_id FROM trade_batches)"
)
_MONTH = "CAST(strftime(date_trunc('month', ts AT TIME ZONE 'UTC'), '%Y%m%d%H') AS BIGINT)"

BATCH_COMMIT_LOG_SQL = (
    f"WITH {_FEED_CTES} SELECT b.batch_id, count(a.seq) AS n_rows, min(a.ts) AS min_ts, max(a.ts) AS max_ts "
    "FROM batches b LEFT JOIN added a USING (batch_id) GROUP BY b.batch_id"
)

INGEST_BATCH_PROFILE_SQL = (
    f"WITH {_FEED_CTES}, "
    "per_batch AS (SELECT b.batch_id, max(a.ts) AS added_max FROM batches b LEFT JOIN added a USING (batch_id) "
    "GROUP BY b.batch_id), "
    "maxes AS (SELECT batch_id, greatest((SELECT max(ts) FROM stored), max(added_max) OVER "
    "(ORDER BY batch_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)) AS table_max FROM per_batch), "
    "lows AS (SELECT batch_id, min(ts) AS lo FROM feed GROUP BY batch_id), "
    "late AS (SELECT a.batch_id, count(*) AS n_late FROM added a JOIN maxes m USING (batch_id) "
    "WHERE a.ts <= m.table_max GROUP BY a.batch_id), "
    "adds AS (SELECT batch_id, count(*) AS n_added FROM added GROUP BY batch_id), "
    "replays AS (SELECT f.batch_id, count(*) AS n_replayed FROM feed f JOIN firsts USING (seq) "
    "WHERE f.ts IS NOT NULL AND (f.seq IN (SELECT seq FROM stored) OR f.batch_id > firsts.first_b) "
    "GROUP BY f.batch_id), "
    "rejects AS (SELECT batch_id, count(DISTINCT seq) AS n_rejected FROM feed WHERE ts IS NULL GROUP BY batch_id) "
    "SELECT m.batch_id, m.table_max, CASE WHEN l.lo IS NULL THEN NULL WHEN l.lo > m.table_max THEN 'append' "
    "ELSE 'merge' END AS path, coalesce(adds.n_added, 0) AS n_added, coalesce(late.n_late, 0) AS n_late, "
    "coalesce(replays.n_replayed, 0) AS n_replayed, coalesce(rejects.n_rejected, 0) AS n_rejected "
    "FROM maxes m JOIN lows l USING (batch_id) LEFT JOIN adds USING (batch_id) LEFT JOIN late USING (batch_id) "
    "LEFT JOIN replays USING (batch_id) LEFT JOIN rejects USING (batch_id)"
)

BATCH_PARTITIONS_TOUCHED_SQL = (
    f"WITH {_FEED_CTES}, "
    f"ab AS (SELECT batch_id, {_MONTH} AS bucket FROM added), "
    f"sb AS (SELECT DISTINCT {_MONTH} AS bucket FROM stored), "
    "firstb AS (SELECT bucket, min(batch_id) AS b0 FROM ab GROUP BY bucket) "
    "SELECT ab.batch_id, ab.bucket, count(*) AS n_added, "
    "(ab.bucket NOT IN (SELECT bucket FROM sb) AND ab.batch_id = firstb.b0) AS new_partition "
    "FROM ab JOIN firstb USING (bucket) GROUP BY ab.batch_id, ab.bucket, firstb.b0"
)

REPLAYED_ROWS_SQL = (
    f"WITH {_FEED_CTES} SELECT DISTINCT f.batch_id, f.seq, "
    "CASE WHEN f.seq IN (SELECT seq FROM stored) THEN NULL ELSE firsts.first_b END AS source_batch_id "
    "FROM feed f JOIN firsts USING (seq) "
    "WHERE f.ts IS NOT NULL AND (f.seq IN (SELECT seq FROM stored) OR f.batch_id > firsts.first_b)"
)

INGESTED_PARTITION_INVENTORY_SQL = (
    f"WITH {STORED_AND_FEED} SELECT {_MONTH} AS bucket, count(*) AS n_rows, min(ts) AS min_ts, "
    "max(ts) AS max_ts FROM final GROUP BY 1"
)

MERGE_OUT_OF_ORDER_SQL = (
    f"WITH {STORED_AND_FEED} SELECT *, {_MONTH} AS bucket, "
    f"row_number() OVER (PARTITION BY {_MONTH} ORDER BY ts, seq) AS pos FROM final"
)

SYMBOL_DICTIONARY_GROW_SQL = (
    f"WITH {_FEED_CTES}, "
    "base AS (SELECT symbol, row_number() OVER (ORDER BY min(seq)) - 1 AS id FROM stored "
    "WHERE symbol IS NOT NULL GROUP BY symbol), "
    "fresh AS (SELECT symbol, batch_id, seq, row_number() OVER (PARTITION BY symbol ORDER BY batch_id, seq) AS k "
    "FROM added WHERE symbol IS NOT NULL AND symbol NOT IN (SELECT symbol FROM base)) "
    "SELECT symbol, id, CAST(NULL AS BIGINT) AS source_batch_id FROM base UNION ALL "
    "SELECT symbol, (SELECT count(*) FROM base) + row_number() OVER (ORDER BY batch_id, seq) - 1 AS id, "
    "batch_id AS source_batch_id FROM fresh WHERE k = 1"
)


def ingest_trade_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """The trades table after ingesting the whole feed."""
    return ingested_trades(spark, data_dir).read()


def batch_commit_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per feed batch: rows it added and their time span."""
    table = ingested_trades(spark, data_dir)
    return ingest.batch_log(table).select("batch_id", "n_rows", "min_ts", "max_ts")


def ingest_batch_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per feed batch: path taken and rows added, late, replayed and rejected."""
    table = ingested_trades(spark, data_dir)
    return ingest.batch_log(table).select(
        "batch_id",
        "table_max",
        F.col("op").alias("path"),
        F.col("n_rows").alias("n_added"),
        "n_late",
        "n_replayed",
        "n_rejected",
    )


# Batches in order, each accepted when its earliest timestamp is after the
# table's latest, which an accepted batch moves by the rows that it adds: those
# whose seq neither the table nor an earlier accepted batch holds.
APPEND_IN_ORDER_SQL = (
    "WITH RECURSIVE base AS (SELECT DISTINCT seq, symbol, price, amount, ts, venue, recv_ts FROM trades "
    "WHERE ts IS NOT NULL), "
    "b AS (SELECT batch_id, row_number() OVER (ORDER BY batch_id) AS i, min(ts) AS lo FROM trade_batches GROUP BY batch_id), "
    "f AS (SELECT DISTINCT * FROM trade_batches WHERE ts IS NOT NULL AND seq NOT IN (SELECT seq FROM base)), "
    "h AS (SELECT *, list(batch_id) OVER (PARTITION BY seq) AS holders FROM f), "
    "r(i, tmax, taken) AS (SELECT 0, (SELECT max(ts) FROM base), CAST([] AS BIGINT[]) UNION ALL "
    "SELECT b.i, CASE WHEN b.lo > r.tmax THEN greatest(r.tmax, max(h.ts)) ELSE r.tmax END, "
    "CASE WHEN b.lo > r.tmax THEN list_append(r.taken, b.batch_id) ELSE r.taken END "
    "FROM r JOIN b ON b.i = r.i + 1 LEFT JOIN h ON h.batch_id = b.batch_id AND NOT list_has_any(h.holders, r.taken) "
    "GROUP BY b.i, b.lo, b.batch_id, r.tmax, r.taken), "
    "a AS (SELECT unnest(taken) AS batch_id FROM (SELECT taken FROM r ORDER BY i DESC LIMIT 1)) "
    "SELECT *, CAST(NULL AS BIGINT) AS batch_id FROM base UNION ALL "
    "SELECT seq, symbol, price, amount, ts, venue, recv_ts, batch_id FROM f JOIN a USING (batch_id) "
    "QUALIFY row_number() OVER (PARTITION BY seq ORDER BY batch_id) = 1"
)


def append_in_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply only feed batches strictly newer than the table; refused batches change nothing.

    The table keeps the appending batch's id per row (null for the stored
    trades); the log lists each refused batch with path 'refused'.
    """
    table = copy_of(spark, data_dir, stored_trades(spark, data_dir), "trades-append-only")
    with writer_lock():
        ingest.ingest(table, feed_rows(spark, data_dir), append_only=True)
    return table.read(hidden=True).select(*TRADE_COLUMNS, F.col(BATCH_COL).alias("batch_id"))


def refused_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Batch ids the append-only ingest refused."""
    table = copy_of(spark, data_dir, stored_trades(spark, data_dir), "trades-append-only")
    with writer_lock():
        ingest.ingest(table, feed_rows(spark, data_dir), append_only=True)
    return ingest.batch_log(table).where(F.col("op") == "refused").select("batch_id")


def merge_out_of_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ingested table with each row's month bucket and 1-based position inside it by (ts, seq)."""
    rows = ingested_trades(spark, data_dir).read(hidden=True)
    # Only the columns that give the position are sorted and written; seq names one row.
    placed = with_position(rows.select("_bucket", "ts", "seq"), ["_bucket", "ts", "seq"], "pos", group="_bucket")
    return rows.join(placed.select("seq", "pos"), "seq").select(*TRADE_COLUMNS, F.col("_bucket").alias("bucket"), "pos")


def batch_partitions_touched(spark: SparkSession, data_dir: str) -> DataFrame:
    """(batch_id, bucket) pairs where the batch added rows, and whether it created the partition."""
    table = ingested_trades(spark, data_dir)
    adds = table.log().where(F.col("kind") == "add")
    return adds.select("batch_id", "bucket", F.col("n_rows").alias("n_added"), "new_partition")


def replayed_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Feed rows whose seq the table already held before their batch, with the seq's source batch."""
    table = ingested_trades(spark, data_dir)
    feed = feed_rows(spark, data_dir).where(F.col("ts").isNotNull()).select("batch_id", "seq").distinct()
    held = table.read(hidden=True).select("seq", F.col(BATCH_COL).alias("source_batch_id"))
    joined = feed.join(held, "seq")
    before = F.col("source_batch_id").isNull() | (F.col("source_batch_id") < F.col("batch_id"))
    return joined.where(before).select("batch_id", "seq", "source_batch_id")


def ingested_partition_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Month partitions of the ingested table: rows and time span (from the commit log)."""
    return inventory.partitions(ingested_trades(spark, data_dir))


def symbol_dictionary_grow(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored trades' symbol dictionary extended by symbols the feed added, ids fixed."""
    rows = ingested_trades(spark, data_dir).read(hidden=True).select("symbol", "seq", BATCH_COL)
    base = dictionary.build(rows.where(F.col(BATCH_COL).isNull()), "symbol", "seq").drop("first_seq")
    added = rows.where(F.col(BATCH_COL).isNotNull())
    return dictionary.grow(base, added, "symbol", "seq", BATCH_COL)


def read_during_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """A full read of a table taken while the feed ingest runs on it.

    The read starts once the first feed commit has landed and is stored while
    later ones are being written.  It resolves the committed folders at that
    moment, so it holds the table after some prefix of the batches, never part
    of one.
    """
    name = f"trades-live-{uuid.uuid4().hex[:8]}"
    table = copy_of(spark, data_dir, stored_trades(spark, data_dir), name)
    feed = feed_rows(spark, data_dir)
    size = min(-(-feed.count() // SPREAD_COMMITS), ingest.ROWS_PER_COMMIT)
    start = table.next_commit()
    with ThreadPoolExecutor(1) as pool:
        writer = pool.submit(ingest.ingest, table, feed, rows_per_commit=size)
        while table.next_commit() == start and not writer.done():
            time.sleep(0.05)
        snapshot = f"{table.path}-snapshot"
        table.read().write.parquet(snapshot)
        writer.result()
    return spark.read.parquet(snapshot)


HOURLY_TRADE_BARS_SQL = (
    f"WITH {STORED_AND_FEED} SELECT symbol, date_trunc('hour', ts) AS bar_start, arg_min(price, (ts, seq)) AS open, "
    "max(price) AS high, min(price) AS low, arg_max(price, (ts, seq)) AS close, sum(amount) AS volume, count(*) AS n_trades "
    "FROM final WHERE symbol IS NOT NULL AND price IS NOT NULL AND NOT isnan(price) AND amount IS NOT NULL "
    "AND NOT isnan(amount) GROUP BY 1, 2"
)


def hourly_trade_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored hourly price bars: built from the stored trades, then brought up to date with the ingested feed."""
    table = copy_of(spark, data_dir, stored_trades(spark, data_dir), "trades-ingested")
    bars = rollup.Rollup(table, f"{table.path}-bars", rollup.price_bars, rollup.merge_price_bars)
    with writer_lock():
        bars.refresh(through=0)
        ingested_trades(spark, data_dir)
        bars.refresh()
    return bars.read().select(
        "symbol", "bar_start", F.col("first.price").alias("open"), "high", "low", F.col("last.price").alias("close"), "volume", "n_trades"
    )


# Which symbols share an index folder is the storage's own choice, so the SQL leaves ``written`` out.
SYMBOL_ROWS_ADDED_SQL = (
    f"WITH {STORED_AND_FEED} SELECT {_MONTH} AS bucket, symbol, "
    "count(*) FILTER (WHERE seq IN (SELECT seq FROM base)) AS n_before, "
    "count(*) FILTER (WHERE seq NOT IN (SELECT seq FROM base)) AS n_added FROM final GROUP BY 1, 2"
)


def symbol_partition_rewrite(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per month and symbol: rows before the feed, rows it added, and whether the merge wrote to the symbol's folder."""
    table = ingested_trades(spark, data_dir)
    # Folders shared with the stored trades carry a location; the merge's own do not.
    wrote = {p.folder for p in table.parts(live_only=False) if p.location is None}
    folders = spark.createDataFrame([(*f, True) for f in sorted(wrote)], "_bucket long, _sym int, _wrote boolean")
    counts = table.read(hidden=True).groupBy("_bucket", "_sym", "symbol").agg(
        F.count(F.when(F.col(BATCH_COL).isNull(), 1)).alias("n_before"), F.count(BATCH_COL).alias("n_added")
    )
    return counts.join(F.broadcast(folders), ["_bucket", "_sym"], "left").select(
        F.col("_bucket").alias("bucket"), "symbol", "n_before", "n_added", F.coalesce("_wrote", F.lit(False)).alias("written")
    )


RETAINED_MONTHS_SQL = (
    f"WITH {STORED_AND_FEED} SELECT {_MONTH} AS bucket, {_MONTH} < 2026030100 AS dropped, "
    f"CASE WHEN {_MONTH} < 2026030100 THEN 0 ELSE count(*) END AS n_rows FROM final GROUP BY 1, 2"
)


def vacuum_superseded(spark: SparkSession, data_dir: str) -> DataFrame:
    """Months of an ingested table after retention: rows left, and data folders removed from disk.

    The trades are loaded into a table of this run's own, so no one else reads
    the folders that it removes.
    """
    table = stored(spark, data_dir, "trades", TRADES_SPEC, f"trades-vacuumed-{uuid.uuid4().hex[:8]}")
    ingest.ingest(table, feed_rows(spark, data_dir))
    months = sorted({p.bucket for p in table.parts()})
    dropped = set(retention.retain(table, TRADES_CUTOFF))
    removed = Counter(s.bucket for s in retention.vacuum(table))
    report = spark.createDataFrame([(m, m in dropped, removed[m]) for m in months], "bucket long, dropped boolean, n_removed long")
    left = table.read(hidden=True).groupBy(F.col("_bucket").alias("bucket")).agg(F.count(F.lit(1)).alias("n_rows"))
    return report.join(left, "bucket", "left").select("bucket", "dropped", F.coalesce("n_rows", F.lit(0)).alias("n_rows"), "n_removed")


FEED_GAP_RANGES_SQL = (
    "WITH d AS (SELECT seq FROM trades UNION SELECT seq FROM trade_batches), "
    "n AS (SELECT seq, lead(seq) OVER (ORDER BY seq) AS following FROM d) "
    "SELECT seq + 1 AS first_seq, following - 1 AS last_seq FROM n WHERE following - seq > 1"
)


def feed_gap_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ranges of trade numbers that neither history nor feed delivered, to be requested again."""
    history = read_raw(spark, data_dir, "trades").select("seq")
    return gaps.missing_ranges(history.unionByName(feed_rows(spark, data_dir).select("seq")), "seq", "first_seq", "last_seq")


PRICES_AS_KNOWN_SQL = (
    f"WITH {STORED_AND_FEED}, c AS (SELECT seq, upper(trim(symbol)) AS symbol, ts, price, recv_ts FROM final "
    "WHERE symbol IS NOT NULL AND price IS NOT NULL AND NOT isnan(price)), "
    "d AS (SELECT unnest(generate_series(date_trunc('day', min(recv_ts)), date_trunc('day', max(recv_ts)), INTERVAL 1 DAY)) AS as_of FROM c) "
    "SELECT symbol, as_of, arg_max(seq, (ts, seq)) AS seq, max(ts) AS ts, arg_max(price, (ts, seq)) AS price "
    "FROM d JOIN c ON recv_ts <= as_of GROUP BY symbol, as_of"
)


def prices_as_known(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each symbol's latest price at every midnight, late trades counting only from their arrival."""
    rows = ingested_trades(spark, data_dir).read().select("seq", symbol_name().alias("symbol"), "ts", "price", "recv_ts")
    counted = rows.where(F.col("symbol").isNotNull() & F.col("price").isNotNull() & ~F.isnan("price"))
    return series.values_as_known(counted, "symbol", "ts", "seq", "price", "recv_ts")
