"""Jobs over the trades history: load, filter, order, inventory, index and dictionary.

Every job takes (spark, data_dir), where ``data_dir`` holds the raw Parquet
inputs.  "Stored trades" are the trades loaded into a monthly-partitioned
table: rows with a null timestamp go to the quarantine, and rows sharing a
sequence number (copies) are stored once.  The ``*_SQL`` constants state what
a job returns in DuckDB SQL over the raw tables, for tests.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions.buckets import bucket_key
from tidemark.functions.periods import period_end, period_start
from tidemark.functions.render import trade_line
from tidemark.operators import correlation, dictionary, filters, inventory, order, requests, retention, series, sketches
from tidemark.operators.table import create_table
from tidemark.plans.catalog import ENCODED_TRADES_SPEC, TRADES_CUTOFF, TRADES_SPEC, copy_of, stored_rows, stored_trades
from tidemark.session import configure, work_root
from tidemark.sources.generate import synthetic_trades as generate_trades
from tidemark.sources.raw import TRADE_COLUMNS, read_raw
from tidemark.spec import TableSpec

# The flagship lookup's parameters.
FLAGSHIP_SYMBOL = "ZORB"
FLAGSHIP_MIN_PRICE = 49.99
FLAGSHIP_MIN_AMOUNT = 15.0
FLAGSHIP_FROM, FLAGSHIP_TO = "2026-02", "2026-03"
# Notional bound for the arithmetic filter.
NOTIONAL_BOUND = 10000.0

STORED = "stored AS (SELECT DISTINCT seq, symbol, price, amount, ts, venue, recv_ts FROM trades WHERE ts IS NOT NULL)"
COLS = "seq, symbol, price, amount, ts, venue, recv_ts"


def _raw(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    configure(spark)
    return read_raw(spark, data_dir, name)


# ------------------------------------------------------------------ loading
LOAD_TRADES_SQL = f"WITH {STORED} SELECT * FROM stored"


def load_trades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load raw trades into the stored table (once) and read it back."""
    return stored_trades(spark, data_dir).read()


QUARANTINE_TRADES_SQL = f"SELECT DISTINCT {COLS}, 'null ts' AS reason FROM trades WHERE ts IS NULL"


def quarantine_trades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw trades the load rejected because their designated timestamp is null."""
    return stored_trades(spark, data_dir).quarantine().select(*TRADE_COLUMNS, "reason")


CREATE_IF_ABSENT_SQL = LOAD_TRADES_SQL


def create_if_absent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load trades, then load the feed into the same table name: the second load keeps the first table."""
    table = stored_trades(spark, data_dir)
    feed = _raw(spark, data_dir, "trade_batches").drop("batch_id")
    again = create_table(spark, table.path, feed, TRADES_SPEC, mode="ignore")
    return again.read()


CREATE_TABLE_AS_SQL = (
    f"WITH {STORED} SELECT * FROM stored "
    "WHERE ts >= TIMESTAMPTZ '2026-03-01 00:00:00+00' AND ts < TIMESTAMPTZ '2026-04-01 00:00:00+00'"
)


def create_table_as(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the March 2026 stored trades as a new day-partitioned table and read it back."""
    source = stored_trades(spark, data_dir)
    march = filters.read_range(source, filters.in_interval("2026-03"))
    path = f"{work_root(spark)}/march-{uuid.uuid4().hex[:12]}"
    spec = TableSpec(ts_column="ts", unit="day", seq_column="seq")
    return create_table(spark, path, march, spec, mode="error").read()


# ------------------------------------------------------------------ lookups
FLAGSHIP_QUERY_SQL = (
    f"WITH {STORED} SELECT * FROM stored WHERE symbol = 'ZORB' AND price > 49.99 AND amount > 15.0 "
    "AND ts BETWEEN TIMESTAMPTZ '2026-02-01 00:00:00+00' AND TIMESTAMPTZ '2026-03-01 00:00:00+00'"
)


def flagship(spark: SparkSession, data_dir: str, whole_period: bool = False) -> DataFrame:
    table = stored_trades(spark, data_dir)
    rng = filters.between(FLAGSHIP_FROM, FLAGSHIP_TO, whole_period=whole_period)
    rows = filters.read_range(table, rng, symbol=FLAGSHIP_SYMBOL)
    return rows.where(filters.trade_filter(FLAGSHIP_SYMBOL, FLAGSHIP_MIN_PRICE, FLAGSHIP_MIN_AMOUNT))


def flagship_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """ZORB trades above 49.99 and 15.0 between '2026-02' and '2026-03' (both first instants)."""
    return flagship(spark, data_dir)


FLAGSHIP_WHOLE_PERIOD_SQL = (
    f"WITH {STORED} SELECT * FROM stored WHERE symbol = 'ZORB' AND price > 49.99 AND amount > 15.0 "
    "AND ts >= TIMESTAMPTZ '2026-02-01 00:00:00+00' AND ts < TIMESTAMPTZ '2026-04-01 00:00:00+00'"
)


def flagship_whole_period(spark: SparkSession, data_dir: str) -> DataFrame:
    """The flagship lookup with March covered in full."""
    return flagship(spark, data_dir, whole_period=True)


def _duck_text(col: str) -> str:
    return f"CASE WHEN isnan({col}) THEN 'NaN' ELSE CAST({col} AS VARCHAR) END"


RENDER_TRADE_ROWS_SQL = (
    f"SELECT seq, symbol || ' [price=' || {_duck_text('price')} || ', amount=' || {_duck_text('amount')} "
    "|| ', timestamp=' || strftime(ts AT TIME ZONE 'UTC', '%Y-%m-%dT%H:%M:%S.%fZ') || ']' AS line "
    f"FROM ({FLAGSHIP_QUERY_SQL})"
)


def render_trade_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each flagship row as one log line: 'SYM [price=P, amount=A, timestamp=T]'."""
    rows = flagship(spark, data_dir)
    return rows.select("seq", trade_line(F.col("symbol"), F.col("price"), F.col("amount"), F.col("ts")).alias("line"))


FILTER_SYMBOL_SQL = "SELECT * FROM trades WHERE symbol = 'ZORB'"


def filter_symbol(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw trades of symbol ZORB, compared as exact text."""
    return _raw(spark, data_dir, "trades").where(filters.symbol_is(FLAGSHIP_SYMBOL))


FILTER_COMPARE_SQL = "SELECT * FROM trades WHERE price > 49.99"


def filter_compare(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw trades priced strictly above 49.99 (NaN passes, null fails)."""
    return _raw(spark, data_dir, "trades").where(filters.above("price", FLAGSHIP_MIN_PRICE))


FILTER_AND_SQL = "SELECT * FROM trades WHERE symbol = 'ZORB' AND price > 49.99 AND amount > 15.0"


def filter_and(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw trades meeting the symbol, price and amount predicates together."""
    pred = filters.trade_filter(FLAGSHIP_SYMBOL, FLAGSHIP_MIN_PRICE, FLAGSHIP_MIN_AMOUNT)
    return _raw(spark, data_dir, "trades").where(pred)


FILTER_ARITHMETIC_SQL = "SELECT * FROM trades WHERE price * amount > 10000.0"


def filter_arithmetic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw trades whose notional, price times amount, exceeds 10000."""
    return _raw(spark, data_dir, "trades").where(F.col("price") * F.col("amount") > F.lit(NOTIONAL_BOUND))


NOTIONAL_PROJECTION_SQL = f"WITH {STORED} SELECT seq, symbol, ts, price * amount AS notional FROM stored"


def notional_projection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every stored trade with its notional value, price times amount."""
    rows = stored_trades(spark, data_dir).read()
    return rows.select("seq", "symbol", "ts", (F.col("price") * F.col("amount")).alias("notional"))


TIME_BETWEEN_SQL = (
    f"WITH {STORED} SELECT * FROM stored "
    "WHERE ts BETWEEN TIMESTAMPTZ '2026-05-01 00:00:00+00' AND TIMESTAMPTZ '2026-06-01 00:00:00+00'"
)


def time_between(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored trades between '2026-05' and '2026-06', reading only those two partitions."""
    table = stored_trades(spark, data_dir)
    return filters.read_range(table, filters.between("2026-05", "2026-06"))


TIME_IN_INTERVAL_SQL = (
    f"WITH {STORED} SELECT * FROM stored WHERE price > 0.1 "
    "AND ts >= TIMESTAMPTZ '2026-02-13 15:00:00+00' AND ts < TIMESTAMPTZ '2026-02-13 16:00:00+00'"
)


def time_in_interval(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored trades above 0.1 within the whole hour '2026-02-13T15'."""
    table = stored_trades(spark, data_dir)
    return filters.read_range(table, filters.in_interval("2026-02-13T15")).where(filters.above("price", 0.1))


SYMBOL_LOOKUP_SQL = f"WITH {STORED} SELECT * FROM stored WHERE symbol = 'ZORB'"


def symbol_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """ZORB's stored trades, reading only the index folders that can hold ZORB."""
    return stored_trades(spark, data_dir).lookup(FLAGSHIP_SYMBOL)


# ------------------------------------------------------------------- order
DESIGNATED_ORDER_SQL = (
    f"WITH {STORED} SELECT seq, ts, row_number() OVER (ORDER BY ts, seq) AS pos, "
    "CAST(row_number() OVER (PARTITION BY ts ORDER BY seq) AS INTEGER) AS tie_pos FROM stored"
)


def designated_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each stored trade's position in (ts, seq) order and among its ts ties."""
    return order.designated_order(stored_trades(spark, data_dir))


SCAN_LATEST_SQL = (
    f"WITH {STORED} SELECT *, CAST(row_number() OVER (ORDER BY ts DESC, seq DESC) AS INTEGER) AS rank "
    "FROM stored ORDER BY ts DESC, seq DESC LIMIT 20"
)


def scan_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 newest stored trades, newest first."""
    return order.latest(stored_trades(spark, data_dir), 20)


LATEST_OF_SYMBOL_SQL = (
    f"WITH {STORED} SELECT *, CAST(row_number() OVER (ORDER BY ts DESC, seq DESC) AS INTEGER) AS rank "
    "FROM stored WHERE symbol = 'ZORB' ORDER BY ts DESC, seq DESC LIMIT 20"
)


def latest_of_symbol(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 newest ZORB trades, newest first."""
    return order.latest(stored_trades(spark, data_dir), 20, symbol=FLAGSHIP_SYMBOL)


# --------------------------------------------------------------- inventory
_MONTH_KEY = "CAST(strftime(date_trunc('month', ts AT TIME ZONE 'UTC'), '%Y%m%d%H') AS BIGINT)"
_WEEK_KEY = "CAST(strftime(date_trunc('week', ts AT TIME ZONE 'UTC'), '%Y%m%d%H') AS BIGINT)"

PARTITION_INVENTORY_SQL = (
    f"WITH {STORED} SELECT {_MONTH_KEY} AS bucket, count(*) AS n_rows, min(ts) AS min_ts, max(ts) AS max_ts "
    "FROM stored GROUP BY 1"
)


def partition_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Month partitions of stored trades with row count and time span (from table metadata)."""
    return inventory.partitions(stored_trades(spark, data_dir))


TRADES_WEEK_INVENTORY_SQL = (
    f"WITH {STORED} SELECT {_WEEK_KEY} AS bucket, count(*) AS n_rows, min(ts) AS min_ts, max(ts) AS max_ts "
    "FROM stored GROUP BY 1"
)


def trades_week_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored trades by Monday-start week: row count and time span."""
    rows = stored_trades(spark, data_dir).read().select("ts")
    return inventory.inventory_by(rows, "ts", "week")


TRADE_TIMESTAMP_CONFLICTS_SQL = (
    f"WITH {STORED} SELECT symbol, ts, count(*) AS n_rows, "
    "count(DISTINCT CASE WHEN price IS NOT NULL AND amount IS NOT NULL THEN (price, amount) END) AS n_pairs "
    "FROM stored GROUP BY symbol, ts "
    "HAVING count(DISTINCT CASE WHEN price IS NOT NULL AND amount IS NOT NULL THEN (price, amount) END) > 1"
)


def trade_timestamp_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Instants where one symbol traded at more than one distinct (price, amount) pair."""
    rows = stored_trades(spark, data_dir).read()
    return inventory.conflicts(rows, ["symbol"], "ts", ["price", "amount"], "n_pairs")


# -------------------------------------------------------------- dictionary
SYMBOL_DICTIONARY_SQL = (
    f"WITH {STORED}, firsts AS (SELECT symbol, min(seq) AS first_seq FROM stored "
    "WHERE symbol IS NOT NULL GROUP BY symbol) "
    "SELECT symbol, row_number() OVER (ORDER BY first_seq) - 1 AS id, first_seq FROM firsts"
)


def symbol_dictionary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Integer id per distinct symbol text, in order of each symbol's least seq."""
    return dictionary.build(stored_trades(spark, data_dir).read(), "symbol", "seq")


SYMBOL_ENCODE_SQL = (
    f"WITH {STORED}, firsts AS (SELECT symbol, min(seq) AS first_seq FROM stored "
    "WHERE symbol IS NOT NULL GROUP BY symbol), "
    "dict AS (SELECT symbol, row_number() OVER (ORDER BY first_seq) - 1 AS id FROM firsts) "
    "SELECT s.seq, d.id AS symbol_id FROM stored s LEFT JOIN dict d ON s.symbol = d.symbol"
)


def symbol_encode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored trades' symbols as dictionary ids; the dictionary is stored beside the table."""
    table = stored_trades(spark, data_dir)
    symbols = dictionary.stored(table, "symbol")
    return dictionary.encode(table.read().select("seq", "symbol"), symbols, "symbol", "symbol_id")


FILTER_SYMBOL_ID_SQL = (
    f"WITH {STORED}, firsts AS (SELECT symbol, min(seq) AS first_seq FROM stored "
    "WHERE symbol IS NOT NULL GROUP BY symbol), "
    "dict AS (SELECT symbol, row_number() OVER (ORDER BY first_seq) - 1 AS id FROM firsts) "
    "SELECT s.seq, d.id AS symbol_id, s.symbol, s.price, s.amount, s.ts, s.venue, s.recv_ts "
    "FROM stored s JOIN dict d USING (symbol) WHERE s.symbol = 'ZORB'"
)


def trades_of_symbol_id(spark: SparkSession, data_dir: str, symbol: str) -> DataFrame:
    """Trades of ``symbol`` from a table that stores dictionary ids, found by id; none for an unknown symbol."""
    source = stored_trades(spark, data_dir)
    symbols = dictionary.stored(source, "symbol")
    encoded = stored_rows(
        spark, data_dir, "trades-encoded", lambda: dictionary.encode(source.read(), symbols, "symbol", "symbol_id"), ENCODED_TRADES_SPEC
    )
    known = symbols.where(F.col("symbol") == symbol).collect()
    rows = encoded.lookup(known[0]["id"]) if known else encoded.read(buckets=set())
    named = dictionary.decode(rows.withColumn("_coded", F.col("symbol_id")), symbols, "_coded", "symbol")
    return named.select("seq", "symbol_id", "symbol", "price", "amount", "ts", "venue", "recv_ts")


def filter_symbol_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """ZORB's stored trades, filtered by its dictionary id and decoded."""
    return trades_of_symbol_id(spark, data_dir, FLAGSHIP_SYMBOL)


CROSS_VENUE_PRICE_CHECK_SQL = (
    f"WITH {STORED}, c AS (SELECT * FROM stored WHERE symbol IS NOT NULL AND venue IS NOT NULL AND price IS NOT NULL "
    "AND NOT isnan(price)), "
    "refs AS (SELECT a.seq, arg_max(b.seq, (b.ts, b.seq)) AS ref_seq, arg_max(b.price, (b.ts, b.seq)) AS ref_price "
    "FROM c a JOIN c b ON a.symbol = b.symbol AND a.venue <> b.venue AND (b.ts < a.ts OR (b.ts = a.ts AND b.seq < a.seq)) "
    "GROUP BY a.seq) "
    "SELECT c.seq, c.symbol, c.venue, c.ts, c.price, r.ref_seq, r.ref_price, c.price - r.ref_price AS diff "
    "FROM c LEFT JOIN refs r USING (seq)"
)


def cross_venue_price_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each stored trade beside the latest earlier price of its symbol at any other venue."""
    rows = stored_trades(spark, data_dir).read().select("seq", "symbol", "venue", "ts", "price")
    counted = rows.where(F.col("symbol").isNotNull() & F.col("venue").isNotNull() & F.col("price").isNotNull() & ~F.isnan("price"))
    found = series.latest_elsewhere(counted, "symbol", "venue", "ts", "seq", "price")
    return found.select(
        "seq", "symbol", "venue", "ts", "price", "ref_seq", F.col("ref_value").alias("ref_price"),
        (F.col("price") - F.col("ref_value")).alias("diff"),
    )


def symbol_name(name: str = "symbol") -> Column:
    """A symbol in upper case without outer white space; venues spell it in several ways."""
    return F.upper(F.regexp_replace(name, r"(?U)^\s+|\s+$", ""))


SYMBOL_CORRELATIONS_SQL = (
    f"WITH {STORED}, c AS (SELECT upper(trim(symbol)) AS symbol, CAST(ts AT TIME ZONE 'UTC' AS DATE) AS day, "
    "arg_max(price, (ts, seq)) AS price FROM stored WHERE symbol IS NOT NULL AND isfinite(price) AND price > 0 GROUP BY 1, 2), "
    "d AS (SELECT symbol, CAST(unnest(generate_series(min(day), (SELECT max(day) FROM c), INTERVAL 1 DAY)) AS DATE) AS day FROM c GROUP BY symbol), "
    "f AS (SELECT d.symbol, d.day, c.price FROM d ASOF JOIN c ON d.symbol = c.symbol AND d.day >= c.day), "
    "r AS (SELECT symbol, day, price / lag(price) OVER (PARTITION BY symbol ORDER BY day) - 1 AS r FROM f), "
    "p AS (SELECT a.symbol AS symbol_a, b.symbol AS symbol_b, count(a.r + b.r) AS n_days, "
    "min(a.r) FILTER (WHERE b.r IS NOT NULL) < max(a.r) FILTER (WHERE b.r IS NOT NULL) AND "
    "min(b.r) FILTER (WHERE a.r IS NOT NULL) < max(b.r) FILTER (WHERE a.r IS NOT NULL) AS varied, corr(a.r, b.r) AS correlation "
    "FROM r AS a JOIN r AS b ON a.day = b.day AND a.symbol < b.symbol GROUP BY 1, 2) "
    "SELECT symbol_a, symbol_b, n_days, CASE WHEN varied THEN correlation END AS correlation FROM p"
)


def symbol_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """How closely the daily returns of every two symbols move together."""
    rows = stored_trades(spark, data_dir).read().select("seq", symbol_name().alias("symbol"), "ts", "price")
    counted = rows.where(F.col("symbol").isNotNull() & (F.col("price") > 0) & (F.col("price") < float("inf")))
    return correlation.return_correlations(counted, "symbol", "ts", "seq", "price")


# ---------------------------------------------------------------- sketches
def arrival_lag_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Arrival lag (recv_ts - ts, ms) percentiles per venue, each within 1% of the exact value."""
    rows = stored_trades(spark, data_dir).read().select("venue", "ts", "recv_ts")
    lag = (F.unix_micros("recv_ts") - F.unix_micros("ts")) / F.lit(1000.0)
    return sketches.quantiles(rows, ["venue"], lag, {"p50_ms": 0.5, "p90_ms": 0.9, "p99_ms": 0.99})


def symbol_cardinality_estimate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct symbols per month partition, estimated by HyperLogLog++ at 1% standard error."""
    rows = stored_trades(spark, data_dir).read().select("symbol", bucket_key(F.col("ts"), "month").alias("bucket"))
    return sketches.distinct_estimate(rows, ["bucket"], "symbol").withColumnRenamed("n_distinct", "n_symbols")


# ---------------------------------------------------------------- requests
def _duck_bounds(col: str, prefix: str) -> str:
    """DuckDB expressions for a partial date's start and end (null when malformed)."""
    x = f"trim({col})"
    ok = f"regexp_full_match({x}, '[0-9]{{4}}(-[0-9]{{2}}(-[0-9]{{2}}(T[0-9]{{2}}(:[0-9]{{2}}(:[0-9]{{2}})?)?)?)?)?')"
    fmts = [(4, "%Y", "1 YEAR"), (7, "%Y-%m", "1 MONTH"), (10, "%Y-%m-%d", "1 DAY"),
            (13, "%Y-%m-%dT%H", "1 HOUR"), (16, "%Y-%m-%dT%H:%M", "1 MINUTE"), (19, "%Y-%m-%dT%H:%M:%S", "1 SECOND")]
    start = "CASE " + " ".join(f"WHEN length({x}) = {n} THEN try_strptime({x}, '{f}')" for n, f, _ in fmts) + " END"
    step = "CASE " + " ".join(f"WHEN length({x}) = {n} THEN INTERVAL {i}" for n, _, i in fmts) + " END"
    return (
        f"timezone('UTC', CASE WHEN {ok} THEN {start} END) AS {prefix}_start, "
        f"timezone('UTC', CASE WHEN {ok} THEN {start} + {step} END) AS {prefix}_end"
    )


PARSE_PERIOD_BOUNDS_SQL = (
    f"SELECT request_id, {_duck_bounds('period_from', 'from')}, {_duck_bounds('period_to', 'to')} "
    "FROM filter_requests"
)

_REQUEST_MATCHES = (
    f"{STORED}, req AS (SELECT request_id, symbol, min_price, min_amount, coalesce(whole_period, false) AS w, "
    f"{_duck_bounds('period_from', 'from')}, {_duck_bounds('period_to', 'to')} FROM filter_requests), "
    "m AS (SELECT r.request_id, s.seq, s.ts FROM req r JOIN stored s ON s.symbol = r.symbol "
    "AND s.price > r.min_price AND s.amount > r.min_amount AND s.ts >= r.from_start "
    "AND ((r.w AND s.ts < r.to_end) OR (NOT r.w AND s.ts <= r.to_start)))"
)

BATCH_REQUEST_ROWS_SQL = f"WITH {_REQUEST_MATCHES} SELECT request_id, seq, ts FROM m"

BATCH_REQUEST_COUNTS_SQL = (
    f"WITH {_REQUEST_MATCHES}, c AS (SELECT request_id, count(*) AS n FROM m GROUP BY request_id) "
    "SELECT r.request_id, CASE WHEN r.from_start IS NULL OR r.to_start IS NULL THEN NULL "
    "ELSE coalesce(c.n, 0) END AS n_rows FROM req r LEFT JOIN c USING (request_id)"
)


def parse_period_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each saved request's partial dates as period start and end instants (null when malformed)."""
    reqs = _raw(spark, data_dir, "filter_requests")
    return reqs.select(
        "request_id",
        period_start(F.col("period_from")).alias("from_start"),
        period_end(F.col("period_from")).alias("from_end"),
        period_start(F.col("period_to")).alias("to_start"),
        period_end(F.col("period_to")).alias("to_end"),
    )


def batch_request_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every saved request answered at once: (request_id, seq, ts) per matching stored trade."""
    return requests.match(stored_trades(spark, data_dir), _raw(spark, data_dir, "filter_requests"))


def batch_request_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Matching stored trades per saved request; null when a period fails to parse."""
    return requests.count_matches(stored_trades(spark, data_dir), _raw(spark, data_dir, "filter_requests"))


# --------------------------------------------------------------- retention
RETAIN_TRADES_SQL = f"WITH {STORED} SELECT * FROM stored WHERE ts >= TIMESTAMPTZ '2026-03-01 00:00:00+00'"


def retain_trades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop month partitions of a stored-trades copy that end by 2026-03-15, then read what remains."""
    table = copy_of(spark, data_dir, stored_trades(spark, data_dir), f"trades-retained-{uuid.uuid4().hex[:8]}")
    retention.retain(table, TRADES_CUTOFF)
    return table.read()


# -------------------------------------------------------------- generation
SYNTHETIC_TRADES_SQL = (
    "WITH n AS (SELECT count(*) AS n, date_trunc('day', min(ts) AT TIME ZONE 'UTC') AS d FROM trades), "
    "u AS (SELECT x, d, "
    "('0x' || substr(md5('42:symbol:' || x), 1, 13))::BIGINT / 4503599627370496.0 AS us, "
    "('0x' || substr(md5('42:price:' || x), 1, 13))::BIGINT / 4503599627370496.0 AS up, "
    "('0x' || substr(md5('42:amount:' || x), 1, 13))::BIGINT / 4503599627370496.0 AS ua "
    "FROM n, range(1, n.n + 1) t(x)) "
    "SELECT x, ['EURO', 'USD', 'OTHER'][CAST(floor(us * 3) AS INTEGER) + 1] AS symbol, up * 50.0 AS price, "
    "ua * 20.0 AS amount, timezone('UTC', d + to_microseconds(x * 6000000)) AS timestamp FROM u"
)


def synthetic_trades(spark: SparkSession, data_dir: str) -> DataFrame:
    """A generated trades table as large as the trades history, starting on its first day.

    Symbols EURO, USD and OTHER; price and amount are seeded hash-uniform
    values times 50 and 20; rows are 6 seconds apart.  Sized by the real
    table, so load tests grow with it.
    """
    raw = _raw(spark, data_dir, "trades")
    row = raw.agg(F.count(F.lit(1)).alias("n"), F.date_trunc("day", F.min("ts")).alias("d")).collect()[0]
    return generate_trades(spark, int(row["n"]), row["d"])
