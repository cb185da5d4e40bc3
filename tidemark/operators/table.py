"""Stored time-series tables: partitioned Parquet plus a commit log.

Layout under a table folder::

    _spec.json                      table spec and column schema
    data/_v=<dir>/_bucket=<B>/[_sym=<k>/]part-*.parquet
    _quarantine/_v=<dir>/part-*.parquet
    _log/<commit>.json              one JSON-lines file per commit
    _clones/<id>.txt                path of a clone that reads this table's folders

Every commit writes a fresh ``data/_v=<dir>`` folder and never touches an
existing file.  Its log file, published last by an atomic rename, is the commit point:
readers resolve the live folders from committed log rows only, so they see
whole commits or nothing, and a write that dies before its log file leaves
the previous state readable.  Partitions are ``_bucket`` (the UTC start of the
designated timestamp's period as yyyyMMddHH); ``_sym`` hash folders inside them
let a one-symbol lookup skip the other symbols' files.  Inside a folder the
rows are ordered by the designated timestamp, ties by the sequence column.

The log describes folders per (partition, index folder).  A merge rewrites
only the index folders that gain rows, into a new folder (op ``base``); an
in-order append adds a folder beside them (op ``delta``).  An index folder's
live files are its last ``base`` and every ``delta`` after it; a ``drop``
ends a whole partition.
One writer per table is assumed; any number of readers may run alongside.
"""

from __future__ import annotations

import json
import uuid
from dataclasses import dataclass
from datetime import datetime, timedelta, timezone

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark.functions.buckets import bucket_key, overlapping
from tidemark.session import configure
from tidemark.sources import fs
from tidemark.spec import TableSpec

LOG_SCHEMA = T.StructType(
    [
        T.StructField("commit", T.LongType()),
        T.StructField("kind", T.StringType()),
        T.StructField("epoch", T.LongType()),
        T.StructField("batch_id", T.LongType()),
        T.StructField("bucket", T.LongType()),
        T.StructField("op", T.StringType()),
        T.StructField("dir_id", T.LongType()),
        T.StructField("n_rows", T.LongType()),
        T.StructField("min_ts", T.TimestampType()),
        T.StructField("max_ts", T.TimestampType()),
        T.StructField("table_max", T.TimestampType()),
        T.StructField("lo_ts", T.TimestampType()),
        T.StructField("n_late", T.LongType()),
        T.StructField("n_replayed", T.LongType()),
        T.StructField("n_rejected", T.LongType()),
        T.StructField("new_partition", T.BooleanType()),
        T.StructField("location", T.StringType()),
        T.StructField("sym", T.IntegerType()),
        T.StructField("stream", T.StringType()),
    ]
)
LOG_FIELDS = LOG_SCHEMA.fieldNames()

# Write sizing: rows per write task, and folders (files) per write task.
ROWS_PER_TASK = 2_000_000
FOLDERS_PER_TASK = 8

# Storage-only columns: never part of a user-facing read.
BATCH_COL = "_batch"
HIDDEN_COLUMNS = ("_v", "_bucket", "_sym", BATCH_COL)


class TableExistsError(Exception):
    """Raised when creating a table whose folder already holds a committed table."""


@dataclass(frozen=True)
class Part:
    """One live folder of one partition."""

    bucket: int
    dir_id: int
    op: str
    commit: int
    n_rows: int
    min_ts: datetime | None
    max_ts: datetime | None
    location: str | None = None
    sym: int | None = None

    @property
    def folder(self) -> tuple:
        """(partition, index folder): the unit a merge rewrites."""
        return (self.bucket, self.sym)


@dataclass(frozen=True)
class TableState:
    """A committed snapshot of the log: live and all folders, next commit, applied batches and epochs."""

    live: list
    every: list
    next_commit: int
    batches: set
    epochs: set
    quarantine: list = ()


_STATE_CACHE: dict[str, tuple] = {}
_LOG_CACHE: dict[str, dict] = {}


class _Row:
    """Attribute access to a log row tuple."""

    __slots__ = ("_values", "_index")

    def __init__(self, values: tuple, index: dict):
        self._values = values
        self._index = index

    def __getattr__(self, name):
        return self._values[self._index[name]]


def new_dir_id() -> int:
    """A fresh positive 63-bit folder id; never reused, even after a failed write."""
    return uuid.uuid4().int >> 65


def log_row(**values) -> tuple:
    return tuple(values.get(name) for name in LOG_FIELDS)


_UNIX_EPOCH = datetime(1970, 1, 1, tzinfo=timezone.utc)
_TS_FIELDS = {f.name for f in LOG_SCHEMA.fields if isinstance(f.dataType, T.TimestampType)}


def to_micros(value: datetime) -> int:
    # Naive datetimes are local wall time, as PySpark returns them.
    aware = value if value.tzinfo is not None else value.astimezone()
    return (aware - _UNIX_EPOCH) // timedelta(microseconds=1)


def _from_micros(us: int) -> datetime:
    # Local naive wall time, matching what PySpark's collect() returns.
    return (_UNIX_EPOCH + timedelta(microseconds=us)).astimezone().replace(tzinfo=None)


def encode_log(rows: list[tuple]) -> str:
    lines = []
    for row in rows:
        item = {}
        for name, value in zip(LOG_FIELDS, row):
            if value is None:
                continue
            item[name] = to_micros(value) if name in _TS_FIELDS else value
        lines.append(json.dumps(item, sort_keys=True))
    return "\n".join(lines) + "\n"


def decode_log(text: str) -> list[tuple]:
    rows = []
    for line in text.splitlines():
        if not line.strip():
            continue
        item = json.loads(line)
        rows.append(
            tuple(
                (_from_micros(item[n]) if n in _TS_FIELDS else item[n]) if n in item else None for n in LOG_FIELDS
            )
        )
    return rows


class TimeSeriesTable:
    """Handle on a stored table: its folder, spec and user column schema."""

    def __init__(self, spark: SparkSession, path: str, spec: TableSpec, schema: T.StructType):
        self.spark = spark
        self.path = path.rstrip("/")
        self.spec = spec
        self.schema = schema

    # ----------------------------------------------------------------- paths
    @property
    def data_path(self) -> str:
        return self.path + "/data"

    @property
    def log_path(self) -> str:
        return self.path + "/_log"

    @property
    def quarantine_path(self) -> str:
        return self.path + "/_quarantine"

    @property
    def spec_path(self) -> str:
        return self.path + "/_spec.json"

    @property
    def indexed(self) -> bool:
        return bool(self.spec.index_column)

    @property
    def columns(self) -> list[str]:
        return self.schema.fieldNames()

    @property
    def partition_columns(self) -> list[str]:
        return ["_bucket"] + (["_sym"] if self.indexed else [])

    def _stored_schema(self, with_version: bool) -> T.StructType:
        fields = list(self.schema.fields) + [T.StructField(BATCH_COL, T.LongType())]
        if with_version:
            fields.append(T.StructField("_v", T.LongType()))
        fields.append(T.StructField("_bucket", T.LongType()))
        if self.indexed:
            fields.append(T.StructField("_sym", T.IntegerType()))
        return T.StructType(fields)

    # ------------------------------------------------------------- open/exists
    @staticmethod
    def exists(spark: SparkSession, path: str) -> bool:
        """A table exists once its first commit is durable."""
        return any(name.endswith(".json") for name, _ in fs.listing(spark, path.rstrip("/") + "/_log"))

    @classmethod
    def open(cls, spark: SparkSession, path: str) -> "TimeSeriesTable":
        configure(spark)
        meta = json.loads(fs.read_text(spark, path.rstrip("/") + "/_spec.json"))
        spec = TableSpec(**meta["spec"])
        schema = T.StructType.fromJson(meta["schema"])
        return cls(spark, path, spec, schema)

    # ----------------------------------------------------------------- index
    def sym_expr(self, value: Column) -> Column:
        """Hash folder of an index value; the same rule on write and on lookup."""
        return F.pmod(F.xxhash64(value), F.lit(self.spec.index_buckets)).cast("int")

    def bucket_expr(self, ts: Column | None = None) -> Column:
        return bucket_key(F.col(self.spec.ts_column) if ts is None else ts, self.spec.unit)

    # ------------------------------------------------------------------- log
    def log_rows(self) -> list[tuple]:
        """All committed log rows, in commit order; files already parsed are not read again."""
        names = [n for n, _ in fs.listing(self.spark, self.log_path) if n.endswith(".json")]
        cache = _LOG_CACHE.setdefault(self.log_path, {})
        rows: list[tuple] = []
        for name in sorted(names):
            if name not in cache:
                cache[name] = decode_log(fs.read_text(self.spark, f"{self.log_path}/{name}"))
            rows.extend(cache[name])
        return rows

    def log(self) -> DataFrame:
        """All committed log rows as a DataFrame (metadata: one row per partition or batch per commit)."""
        return self.spark.createDataFrame(self.log_rows(), LOG_SCHEMA)

    def next_commit(self) -> int:
        return self.state().next_commit

    def append_log(self, rows: list[tuple]) -> None:
        """Publish one commit's log rows as one file: the commit point."""
        commit = rows[0][LOG_FIELDS.index("commit")]
        fs.write_atomic(self.spark, f"{self.log_path}/{commit:020d}.json", encode_log(rows))

    def state(self) -> "TableState":
        """Everything readers and writers need from the log, from one read of it.

        The parsed log is cached per table and reused while the log folder's
        listing (file names and sizes) is unchanged, so repeated reads of an
        unchanged table run no Spark job for their metadata.
        """
        key = fs.listing(self.spark, self.log_path)
        cached = _STATE_CACHE.get(self.log_path)
        if cached is not None and cached[0] == key:
            return cached[1]
        if not any(name.endswith(".json") for name, _ in key):
            return TableState([], [], 0, set(), set())
        index = {n: i for i, n in enumerate(LOG_FIELDS)}
        rows = [_Row(r, index) for r in self.log_rows()]
        base_at: dict[tuple, int] = {}
        drop_at: dict[int, int] = {}
        for r in rows:
            if r.kind == "drop":
                drop_at[r.bucket] = max(drop_at.get(r.bucket, -1), r.commit)
            elif r.kind == "part" and r.op == "base":
                folder = (r.bucket, r.sym)
                base_at[folder] = max(base_at.get(folder, -1), r.commit)
        every = [
            Part(r.bucket, r.dir_id, r.op, r.commit, r.n_rows, r.min_ts, r.max_ts, r.location, r.sym)
            for r in rows
            if r.kind == "part"
        ]
        live = [
            p for p in every if p.commit >= max(base_at.get(p.folder, -1), drop_at.get(p.bucket, -1))
        ]
        commits = [r.commit for r in rows]
        state = TableState(
            sorted(live, key=lambda p: (p.bucket, p.commit)),
            sorted(every, key=lambda p: (p.bucket, p.commit)),
            (max(commits) + 1) if commits else 0,
            {r.batch_id for r in rows if r.kind == "batch"},
            {(r.stream, r.epoch) for r in rows if r.epoch is not None},
            [(r.dir_id, r.location) for r in rows if r.kind == "quarantine"],
        )
        _STATE_CACHE[self.log_path] = (key, state)
        return state

    def parts(self, live_only: bool = True) -> list[Part]:
        """Folders of each partition (live ones by default), from the log."""
        st = self.state()
        return st.live if live_only else st.every

    def max_ts(self) -> datetime | None:
        values = [p.max_ts for p in self.parts() if p.max_ts is not None]
        return max(values) if values else None

    # ------------------------------------------------------------------ read
    def read(
        self,
        lo: datetime | None = None,
        hi: datetime | None = None,
        hi_inclusive: bool = True,
        buckets: set[int] | None = None,
        hidden: bool = False,
        parts: list[Part] | None = None,
        folders: set[tuple] | None = None,
    ) -> DataFrame:
        """The table's rows in partitions overlapping [lo, hi] (or [lo, hi)).

        Only the live folders of those partitions (or of the given (partition,
        index folder) pairs) are listed and read; the caller still filters rows
        on the timestamp itself.
        """
        state = self.state()
        live = state.live if parts is None else parts
        wanted = [
            p
            for p in live
            if (buckets is None or p.bucket in buckets)
            and (folders is None or p.folder in folders)
            and overlapping(p.bucket, self.spec.unit, lo, hi, hi_inclusive)
        ]
        schema = self._stored_schema(with_version=True)
        if not wanted:
            df = self.spark.createDataFrame([], schema)
        else:
            # Exactly the live folders are named, so superseded ones are never
            # read and one that is missing fails the read.  Folders shared from
            # a cloned source are read from its root.
            by_root: dict[str, set[str]] = {}
            for p in wanted:
                root = p.location or self.data_path
                index = f"/_sym={p.sym}" if self.indexed else ""
                by_root.setdefault(root, set()).add(f"{root}/_v={p.dir_id}/_bucket={p.bucket}{index}")
            frames = [
                self.spark.read.schema(schema).option("basePath", root).parquet(*sorted(paths))
                for root, paths in sorted(by_root.items())
            ]
            df = frames[0]
            for extra in frames[1:]:
                df = df.unionByName(extra)
        if hidden:
            return df
        return df.select(*self.columns)

    def lookup(self, value, lo=None, hi=None, hi_inclusive: bool = True, buckets: set[int] | None = None) -> DataFrame:
        """Rows whose index column equals ``value`` exactly, reading one hash folder.

        The folder predicate folds to a constant, so Spark prunes the other
        hash folders before listing files.
        """
        if not self.indexed:
            raise ValueError("table has no index column")
        col = F.col(self.spec.index_column)
        wanted = F.lit(value).cast(self.schema[self.spec.index_column].dataType)
        df = self.read(lo=lo, hi=hi, hi_inclusive=hi_inclusive, buckets=buckets, hidden=True)
        df = df.where((F.col("_sym") == self.sym_expr(wanted)) & (col == wanted))
        return df.select(*self.columns)

    def quarantine(self) -> DataFrame:
        """Committed quarantined rows: those whose designated timestamp was null."""
        dirs = self.state().quarantine
        schema = T.StructType(
            list(self.schema.fields)
            + [T.StructField(BATCH_COL, T.LongType()), T.StructField("reason", T.StringType())]
        )
        if not dirs:
            return self.spark.createDataFrame([], schema)
        paths = [f"{loc or self.quarantine_path}/_v={d}" for d, loc in dirs]
        return self.spark.read.schema(schema).parquet(*paths)

    # ----------------------------------------------------------------- write
    def prepare(self, df: DataFrame) -> DataFrame:
        """Add the partition and index columns to rows with the user schema."""
        out = df.withColumn("_bucket", self.bucket_expr())
        if self.indexed:
            out = out.withColumn("_sym", self.sym_expr(F.col(self.spec.index_column)))
        return out

    def write_width(self, n_rows: int, n_folders: int | None) -> int:
        """Tasks for a write: enough for the rows and for the folders, at most the shuffle width.

        Each task writes one file per folder its range covers, so a write of
        many small folders needs tasks as much as a write of many rows does.
        """
        cap = max(int(self.spark.conf.get("spark.sql.shuffle.partitions")), self.spark.sparkContext.defaultParallelism)
        need = max(-(-n_rows // ROWS_PER_TASK), 1)
        if n_folders is None:
            return max(cap, need)
        need = max(need, -(-n_folders // FOLDERS_PER_TASK))
        return min(cap, need) if n_rows < ROWS_PER_TASK * cap else max(cap, need)

    def arrange(self, rows: DataFrame, n_rows: int, n_folders: int | None = None, drop_copies: bool = False) -> DataFrame:
        """Prepared rows in storage order, split into tasks.

        Range partitioning on (partition, hash folder, time, sequence) keeps
        every task's files ordered and splits a hot partition or symbol over
        many tasks instead of one.  Rows equal in all of these land in one task,
        so ``drop_copies`` keeps one of each without another shuffle.  The
        partition columns follow from a row's other values, so they are computed
        again after the shuffle instead of taking part in it.
        """
        order = self.partition_columns + self.spec.order_columns
        places = [self.bucket_expr()] + ([self.sym_expr(F.col(self.spec.index_column))] if self.indexed else [])
        # An explicit task count: adaptive coalescing would otherwise fold a
        # small input of many folders into one task that writes them serially.
        # The batch, alike in most rows, goes first: rows compress best that way.
        spread = rows.select(BATCH_COL, *self.columns).repartitionByRange(
            self.write_width(n_rows, n_folders), *places, *self.spec.order_columns
        )
        spread = self.prepare(spread)
        if drop_copies:
            spread = spread.dropDuplicates(order)
        return spread.sortWithinPartitions(*order)

    def write_folder(
        self,
        rows: DataFrame,
        dir_id: int,
        n_rows: int,
        n_folders: int | None = None,
        drop_copies: bool = False,
    ) -> None:
        """Write prepared rows, arranged in storage order, to a new commit folder."""
        out = f"{self.data_path}/_v={dir_id}"
        arranged = self.arrange(rows, n_rows, n_folders, drop_copies)
        arranged.write.mode("errorifexists").partitionBy(*self.partition_columns).parquet(out, compression="zstd")
        fs.mark_made(out)

    def write_quarantine(self, rows: DataFrame, dir_id: int, reason: str, count: bool = True) -> int:
        out = f"{self.quarantine_path}/_v={dir_id}"
        cols = self.columns + [BATCH_COL]
        rows.select(*cols).withColumn("reason", F.lit(reason)).write.mode("errorifexists").parquet(out)
        fs.mark_made(out)
        return self.spark.read.parquet(out).count() if count else -1


def create_table(
    spark: SparkSession,
    path: str,
    df: DataFrame,
    spec: TableSpec,
    mode: str = "error",
) -> TimeSeriesTable:
    """Store ``df`` as a new time-series table at ``path``.

    Rows whose designated timestamp is null go to the quarantine, not the
    table.  With a sequence column, rows sharing a sequence number are one row
    and stored once (they must be copies).  ``mode='error'`` fails when the
    table exists; ``mode='ignore'`` keeps an existing table untouched and
    returns it.  Any other failure is raised.
    """
    configure(spark)
    if mode not in ("error", "ignore"):
        raise ValueError("mode must be 'error' or 'ignore'")
    if TimeSeriesTable.exists(spark, path):
        if mode == "ignore":
            return TimeSeriesTable.open(spark, path)
        raise TableExistsError(path)
    user = df.drop(*[c for c in HIDDEN_COLUMNS if c in df.columns])
    if spec.ts_column not in user.columns:
        raise ValueError(f"no column {spec.ts_column!r}")
    for extra in (spec.index_column, spec.seq_column):
        if extra and extra not in user.columns:
            raise ValueError(f"no column {extra!r}")
    spec = spec.resolved()
    table = TimeSeriesTable(spark, path, spec, user.schema)
    meta = {"spec": json.loads(spec.to_json()), "schema": json.loads(user.schema.json())}
    # A spec left by a create that never committed is overwritten; the
    # folders that create wrote are unreferenced by any log row.
    fs.write_text(spark, table.spec_path, json.dumps(meta), overwrite=True)

    ts = F.col(spec.ts_column)
    batch = F.lit(None).cast("long").alias(BATCH_COL)
    rows = table.prepare(user.where(ts.isNotNull()).select("*", batch))
    dir_id = new_dir_id()
    table.write_folder(rows, dir_id, n_rows=user.count(), drop_copies=bool(spec.seq_column))
    # Statistics per folder come from the files just written, timestamps alone.
    stored = spark.read.schema(table._stored_schema(with_version=False)).parquet(f"{table.data_path}/_v={dir_id}")
    sym = F.col("_sym") if table.indexed else F.lit(None).cast("int")
    cells = stored.groupBy("_bucket", sym.alias("_k")).agg(F.count(F.lit(1)), F.min(ts), F.max(ts)).collect()

    commit = 0
    log = [
        log_row(commit=commit, kind="part", bucket=r[0], sym=r[1], op="base", dir_id=dir_id, n_rows=r[2], min_ts=r[3], max_ts=r[4])
        for r in cells
    ]
    bad = user.where(ts.isNull()).select("*", batch)
    if spec.seq_column:
        bad = bad.dropDuplicates([spec.seq_column])
    qdir = new_dir_id()
    n_bad = table.write_quarantine(bad, qdir, "null ts")
    if n_bad:
        log.append(log_row(commit=commit, kind="quarantine", dir_id=qdir, n_rows=n_bad))
    total = sum(r[2] for r in cells)
    lo = min((r[3] for r in cells), default=None)
    hi = max((r[4] for r in cells), default=None)
    log.append(log_row(commit=commit, kind="commit", op="create", n_rows=total, min_ts=lo, max_ts=hi, n_rejected=n_bad))
    table.append_log(log)
    return table


def clone_table(source: TimeSeriesTable, path: str) -> TimeSeriesTable:
    """A new table at ``path`` whose first commit shares ``source``'s current folders.

    No data is copied: folders are immutable, so the clone reads them in
    place, and every later write of the clone goes to its own folders.
    Retention on the clone never deletes the shared folders.
    """
    spark = source.spark
    if TimeSeriesTable.exists(spark, path):
        raise TableExistsError(path)
    table = TimeSeriesTable(spark, path, source.spec, source.schema)
    meta = {"spec": json.loads(source.spec.to_json()), "schema": json.loads(source.schema.json())}
    fs.write_text(spark, table.spec_path, json.dumps(meta), overwrite=True)
    state = source.state()
    # Registered with every table whose folders it shares, before it reads them.
    for root in {p.location or source.data_path for p in state.live}:
        owner = root.removesuffix("/data")
        fs.write_text(spark, f"{owner}/_clones/{new_dir_id()}.txt", table.path)
    log = [
        log_row(commit=0, kind="part", bucket=p.bucket, sym=p.sym, op=p.op, dir_id=p.dir_id, n_rows=p.n_rows,
                min_ts=p.min_ts, max_ts=p.max_ts, location=p.location or source.data_path)
        for p in state.live
    ]
    log += [
        log_row(commit=0, kind="quarantine", dir_id=d, location=loc or source.quarantine_path)
        for d, loc in state.quarantine
    ]
    lows = [p.min_ts for p in state.live if p.min_ts is not None]
    highs = [p.max_ts for p in state.live if p.max_ts is not None]
    log.append(log_row(commit=0, kind="commit", op="clone", n_rows=sum(p.n_rows for p in state.live),
                       min_ts=min(lows, default=None), max_ts=max(highs, default=None), location=source.path))
    table.append_log(log)
    return table
