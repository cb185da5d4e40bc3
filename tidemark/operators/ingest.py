"""Ingest feed batches into a stored table in arrival order.

A batch is applied as if batches were applied one at a time in ascending
batch order: a row joins the table unless its timestamp is null (it goes to
the quarantine) or its sequence number is already held (a replay, ignored).
A batch whose earliest timestamp is after the table's latest takes the
append path; any other merges, and only the partitions that gain rows are
rewritten.  Laws: any split of the feed into batches, in any order, gives the
same table; a batch delivered again changes nothing; stopping and resuming
changes nothing, because each commit records its batch ids and resumption
skips them.

Whole batches share a commit up to ``rows_per_commit`` rows, so the number of
commits follows the feed's size, not its number of batches.  The per-batch
decisions and statistics are still computed batch by batch, and the commit
writes each touched partition once.  The replay check reads the sequence column
alone, within the range of the commit's own sequence numbers, and keeps only
the numbers that the commit holds too.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.operators.table import BATCH_COL, TimeSeriesTable, log_row, new_dir_id, to_micros

# Rows of whole batches that one commit takes (a larger batch has a commit of its own).
ROWS_PER_COMMIT = 50_000_000
# Files of late rows that a folder gathers, while more commits follow, before one of them rewrites it.
LATE_FILES = 16
# Rows per task in a commit that is too small to fill the usual number of tasks.
ROWS_PER_SMALL_TASK = 20_000


@dataclass
class BatchStats:
    batch_id: int
    path: str | None
    table_max: datetime | None
    lo_ts: datetime | None
    n_added: int = 0
    n_late: int = 0
    n_replayed: int = 0
    n_rejected: int = 0
    min_ts: datetime | None = None
    max_ts: datetime | None = None
    buckets: dict = field(default_factory=dict)


def committed_batches(table: TimeSeriesTable) -> set[int]:
    """Batch ids the table's log records as applied (or refused)."""
    return table.state().batches


def ingest(
    table: TimeSeriesTable,
    feed: DataFrame,
    batch_col: str = "batch_id",
    rows_per_commit: int = ROWS_PER_COMMIT,
    append_only: bool = False,
) -> list[BatchStats]:
    """Apply every batch of ``feed`` not yet committed, in ascending batch order.

    With ``append_only`` a batch that does not start after the table's latest
    timestamp is refused whole (logged with path 'refused') and the table is
    unchanged by it; accepted batches only ever add new folders.
    """
    ts, key = table.spec.ts_column, table.spec.seq_column
    done = committed_batches(table)
    sizes = [F.count(F.lit(1)).alias("n")]
    if append_only:
        sizes += [F.min(ts).alias("lo"), F.count_distinct(F.when(F.col(ts).isNull(), F.col(key))).alias("bad")]
    batches = feed.where(F.col(batch_col).isNotNull()).groupBy(F.col(batch_col).alias("id")).agg(*sizes).collect()
    pending = sorted((r for r in batches if r["id"] not in done), key=lambda r: r["id"])
    out: list[BatchStats] = []
    if append_only:
        taken, met = _in_order(table, feed, batch_col, pending)
        out = [BatchStats(r["id"], "refused", met[r["id"]], r["lo"], n_rejected=r["bad"]) for r in pending if r["id"] not in taken]
        if out:
            _refuse(table, out)
        pending = [r for r in pending if r["id"] in taken]
    groups = whole_batches([(r["id"], r["n"]) for r in pending], rows_per_commit)
    for group in groups:
        skipped = sorted({r["id"] for r in batches if group[0] < r["id"] < group[-1]} - set(group))
        rows = feed.where(F.col(batch_col).between(group[0], group[-1]))
        if skipped:
            rows = rows.where(~F.col(batch_col).isin(skipped))
        out.extend(ingest_group(table, rows, batch_col=batch_col, late_files=LATE_FILES if len(groups) > 1 else 0))
    if not append_only:
        put_in_order(table)
    return sorted(out, key=lambda s: s.batch_id)


def _in_order(table: TimeSeriesTable, feed: DataFrame, batch_col: str, pending: list) -> tuple[set[int], dict]:
    """The pending batches that start after the table's latest time when their turn comes, and the time each one met.

    An accepted batch moves the latest time only by rows that it adds: those
    whose sequence number neither the table nor an earlier accepted batch holds.
    Which batches are accepted therefore decides which rows count, and those
    decide in turn.  Each pass settles at least the first batch that the last
    one had wrong; without numbers shared between batches two passes do.
    """
    ts, key = table.spec.ts_column, table.spec.seq_column
    start = table.max_ts()

    def decide(tops: dict) -> tuple[set[int], dict]:
        latest, taken, met = start, set(), {}
        for r in pending:
            met[r["id"]] = latest
            if r["lo"] is not None and (latest is None or r["lo"] > latest):
                taken.add(r["id"])
                latest = max((t for t in (latest, tops.get(r["id"])) if t is not None), default=None)
        return taken, met

    taken, met = decide({})
    if not taken:
        return taken, met

    def of(ids: set[int]) -> DataFrame:
        # One row per batch of the feed.
        return F.broadcast(table.spark.createDataFrame([(i,) for i in sorted(ids)], f"`{batch_col}` long"))

    rows = feed.where(F.col(ts).isNotNull()).join(of(taken), batch_col, "left_semi").select(batch_col, key, ts)
    fresh = rows.join(table.read().select(key), key, "left_anti").persist()
    try:
        while True:
            owned = fresh.join(of(taken), batch_col, "left_semi").groupBy(key).agg(
                F.min(batch_col).alias("_first"), F.min_by(ts, batch_col).alias("_ts")
            )
            again, met = decide({r[0]: r[1] for r in owned.groupBy("_first").agg(F.max("_ts")).collect()})
            if again == taken:
                return taken, met
            taken = again
    finally:
        fresh.unpersist()


def whole_batches(batches: list[tuple[int, int]], rows_per_commit: int) -> list[list[int]]:
    """Runs of batch ids, given as (id, rows), that together hold at most ``rows_per_commit`` rows."""
    groups: list[list[int]] = []
    held = 0
    for batch, n in batches:
        if not groups or held + n > rows_per_commit:
            groups.append([])
            held = 0
        groups[-1].append(batch)
        held += n
    return groups


def ingest_group(
    table: TimeSeriesTable,
    rows: DataFrame,
    batch_col: str = "batch_id",
    epoch: int | None = None,
    stream: str | None = None,
    late_files: int = 0,
) -> list[BatchStats]:
    """Apply the batches in ``rows`` as one commit; return per-batch statistics.

    Rows whose sequence number the table holds are replays and add nothing, so
    a batch may arrive in several parts.  ``stream`` and ``epoch`` name the
    micro-batch in the log.  The commit point is the log file written last.
    A folder may gather up to ``late_files`` files of late rows before it is
    rewritten in order; :func:`put_in_order` rewrites those that still hold some.
    """
    if not table.spec.seq_column:
        raise ValueError("ingest needs a table with a sequence column")
    state = table.state()
    key = table.spec.seq_column
    shape = rows.groupBy(F.col(batch_col).cast("long")).agg(F.min(key), F.max(key), F.count(F.lit(1))).collect()
    # The group is kept in memory for the steps below; a lost executor
    # recomputes it from the feed.
    prepared = _by_number(table, rows, batch_col, sum(r[3] for r in shape)).persist()
    try:
        return _apply(table, state, prepared, shape, batch_col, (stream, epoch), late_files)
    finally:
        prepared.unpersist()


def _by_number(table: TimeSeriesTable, rows: DataFrame, batch_col: str, n_rows: int | None = None) -> DataFrame:
    """The rows once per batch, shuffled by sequence number.

    Identical deliveries, first batches and replays are then all found inside a task.
    Few rows (``n_rows``) get few tasks, as each step of a commit runs that many.
    """
    key = table.spec.seq_column
    rows = rows.select(F.col(batch_col).cast("long").alias(batch_col), *table.columns)
    tasks = None if n_rows is None else max(-(-n_rows // ROWS_PER_SMALL_TASK), 1)
    if tasks is None or tasks >= int(table.spark.conf.get("spark.sql.shuffle.partitions")):
        spread = rows.repartition(key)
    else:
        spread = rows.repartition(tasks, key)
    # Partition columns are computed after the shuffle, which is smaller without them.
    return table.prepare(spread).dropDuplicates([batch_col, key])


def _apply(table, state, prepared, shape, batch_col, epoch, late_files) -> list[BatchStats]:
    spec = table.spec
    ts, key = spec.ts_column, spec.seq_column
    ids = sorted(r[0] for r in shape)
    if not ids:
        return []

    parts = state.live
    live = {p.bucket for p in parts}
    folder_max: dict[tuple, datetime] = {}
    for p in parts:
        if p.max_ts is not None:
            folder_max[p.folder] = max(folder_max.get(p.folder, p.max_ts), p.max_ts)
    table_max = max(folder_max.values()) if folder_max else None

    valid = prepared.where(F.col(ts).isNotNull())
    firsts = _first_rows(table, valid, batch_col)
    # The table's side keeps only numbers that the commit holds, so what is
    # joined back is never larger than the commit.
    held = (
        table.read(parts=parts)
        .select(key)
        .where(F.col(key).between(min(r[1] for r in shape), max(r[2] for r in shape)))
        .join(valid.select(key), key, "left_semi")
        .withColumn("_held", F.lit(True))
    )
    flagged = firsts.join(held, key, "left").withColumn("_held", F.coalesce("_held", F.lit(False)))
    # Group-sized; kept so the statistics pass and the write share one join.
    flagged = flagged.persist()
    try:
        return _commit(table, state, prepared, flagged, batch_col, epoch, late_files, ids, parts, live, folder_max, table_max)
    finally:
        flagged.unpersist()


def _first_rows(table: TimeSeriesTable, valid: DataFrame, batch_col: str) -> DataFrame:
    """Each sequence number's row from the lowest batch that carries it, which ``_first`` names."""
    key = table.spec.seq_column
    payload = [c for c in table.columns if c != key] + ["_bucket"] + (["_sym"] if table.indexed else [])
    grouped = valid.groupBy(key).agg(
        F.min(batch_col).alias("_first"), F.min_by(F.struct(*payload), F.col(batch_col)).alias("_row")
    )
    return grouped.select(key, "_first", "_row.*")


def _commit(table, state, prepared, flagged, batch_col, epoch, late_files, ids, parts, live, folder_max, table_max):
    spec = table.spec
    ts, key = spec.ts_column, spec.seq_column
    added = flagged.where(~F.col("_held")).drop("_held")

    # One pass over the group's rows gives, per (batch, partition): earliest
    # timestamp (replays included), replayed, rejected and added rows, and
    # the added rows' span and lateness against the table before the commit.
    sym = F.col("_sym") if table.indexed else F.lit(None).cast("int")
    per_row = prepared.select(batch_col, key, ts, "_bucket", sym.alias("_k")).join(
        flagged.select(key, "_first", "_held"), key, "left"
    )
    has_ts = F.col(ts).isNotNull()
    is_added = has_ts & ~F.col("_held") & (F.col(batch_col) == F.col("_first"))
    replay = has_ts & (F.col("_held") | (F.col(batch_col) > F.col("_first")))
    late = F.lit(False) if table_max is None else F.col(ts) <= F.lit(table_max)
    cells = (
        per_row.groupBy(batch_col, "_bucket", "_k")
        .agg(
            F.min(ts).alias("lo"),
            F.count(F.when(replay, 1)).alias("rep"),
            F.count(F.when(~has_ts, 1)).alias("bad"),
            F.count(F.when(is_added, 1)).alias("n"),
            F.min(F.when(is_added, F.col(ts))).alias("alo"),
            F.max(F.when(is_added, F.col(ts))).alias("ahi"),
            F.count(F.when(is_added & late, 1)).alias("late"),
        )
        .collect()
    )

    stats = {b: BatchStats(b, None, None, None) for b in ids}
    new_rows: dict[tuple, list] = {}
    for r in cells:
        s = stats[r[batch_col]]
        if r["lo"] is not None:
            s.lo_ts = r["lo"] if s.lo_ts is None else min(s.lo_ts, r["lo"])
        s.n_replayed += r["rep"]
        s.n_rejected += r["bad"]
        if r["n"]:
            n, lo, hi = s.buckets.get(r["_bucket"], (0, r["alo"], r["ahi"]))
            s.buckets[r["_bucket"]] = (n + r["n"], min(lo, r["alo"]), max(hi, r["ahi"]))
            s.n_added += r["n"]
            s.n_late += r["late"]
            s.min_ts = r["alo"] if s.min_ts is None else min(s.min_ts, r["alo"])
            s.max_ts = r["ahi"] if s.max_ts is None else max(s.max_ts, r["ahi"])
            acc = new_rows.setdefault((r["_bucket"], r["_k"]), [0, r["alo"], r["ahi"]])
            acc[0] += r["n"]
            acc[1], acc[2] = min(acc[1], r["alo"]), max(acc[2], r["ahi"])

    # Table maximum before each batch: a running maximum over the commit's
    # batches, which are few per commit.
    running = table_max
    for b in ids:
        s = stats[b]
        s.table_max = running
        if s.lo_ts is not None:
            s.path = "append" if running is None or s.lo_ts > running else "merge"
        if s.max_ts is not None:
            running = s.max_ts if running is None else max(running, s.max_ts)

    # Later batches of a multi-batch commit are late against a maximum that
    # includes earlier batches of the same commit: count those exactly.
    later = [(b, to_micros(stats[b].table_max)) for b in ids[1:] if stats[b].n_added and stats[b].table_max is not None]
    if later:
        # One row per batch of this commit.
        limits = F.broadcast(table.spark.createDataFrame(later, "_first long, _limit long"))
        overdue = added.join(limits, "_first").where(F.unix_micros(ts) <= F.col("_limit"))
        for r in overdue.groupBy("_first").count().collect():
            stats[r[0]].n_late = r["count"]

    # Physical plan per touched (partition, index folder): one whose new rows
    # all follow its current rows gains a file, as does one that may gather late
    # files; any other is rewritten, and the partition's other index folders keep
    # their files.
    gathered = _late_files(parts)
    rewrite = {
        f for f, (_, lo, _) in new_rows.items() if f in folder_max and lo <= folder_max[f] and gathered.get(f, 0) >= late_files
    }

    commit = state.next_commit
    log = []
    if new_rows:
        fresh = added.withColumn(BATCH_COL, F.col("_first")).drop("_first")
        if rewrite:
            old = table.read(folders=rewrite, hidden=True, parts=parts).drop("_v")
            fresh = fresh.unionByName(old)
        dir_id = new_dir_id()
        n_old = sum(p.n_rows for p in parts if p.folder in rewrite)
        n_new = sum(v[0] for v in new_rows.values())
        table.write_folder(fresh, dir_id, n_rows=n_old + n_new, n_folders=len(new_rows))
        for folder, (n, lo, hi) in sorted(new_rows.items(), key=lambda kv: (kv[0][0], -1 if kv[0][1] is None else kv[0][1])):
            op = "delta"
            if folder in rewrite:
                op = "base"
                for p in parts:
                    if p.folder == folder:
                        n += p.n_rows
                        lo = min(lo, p.min_ts) if p.min_ts is not None else lo
                        hi = max(hi, p.max_ts) if p.max_ts is not None else hi
            log.append(log_row(commit=commit, kind="part", bucket=folder[0], sym=folder[1], op=op, dir_id=dir_id,
                               n_rows=n, min_ts=lo, max_ts=hi))

    n_rejected = sum(s.n_rejected for s in stats.values())
    if n_rejected:
        qdir = new_dir_id()
        bad = prepared.where(F.col(ts).isNull()).withColumn(BATCH_COL, F.col(batch_col))
        table.write_quarantine(bad, qdir, "null ts", count=False)
        log.append(log_row(commit=commit, kind="quarantine", dir_id=qdir, n_rows=n_rejected))

    first_adder: dict[int, int] = {}
    for b in ids:
        for bucket in stats[b].buckets:
            first_adder.setdefault(bucket, b)
    for b in ids:
        s = stats[b]
        for bucket, (n, lo, hi) in sorted(s.buckets.items()):
            new = bucket not in live and first_adder[bucket] == b
            log.append(log_row(commit=commit, kind="add", batch_id=b, bucket=bucket, n_rows=n, min_ts=lo, max_ts=hi, new_partition=new))
        log.append(
            log_row(
                commit=commit, kind="batch", stream=epoch[0], epoch=epoch[1], batch_id=b, op=s.path, n_rows=s.n_added,
                min_ts=s.min_ts, max_ts=s.max_ts, table_max=s.table_max, lo_ts=s.lo_ts,
                n_late=s.n_late, n_replayed=s.n_replayed, n_rejected=s.n_rejected,
            )
        )
    total = sum(s.n_added for s in stats.values())
    lows = [s.min_ts for s in stats.values() if s.min_ts is not None]
    highs = [s.max_ts for s in stats.values() if s.max_ts is not None]
    log.append(
        log_row(
            commit=commit, kind="commit", stream=epoch[0], epoch=epoch[1], op="ingest", n_rows=total,
            min_ts=min(lows, default=None), max_ts=max(highs, default=None), n_rejected=n_rejected,
        )
    )
    table.append_log(log)
    return [stats[b] for b in ids]


def _late_files(parts: list) -> dict[tuple, int]:
    """Per folder that isn't in order: its live files, given by commit, that don't start after the ones before them."""
    latest: dict[tuple, datetime] = {}
    late: dict[tuple, int] = {}
    for p in parts:
        if p.folder in latest and p.min_ts <= latest[p.folder]:
            late[p.folder] = late.get(p.folder, 0) + 1
        latest[p.folder] = max(latest.get(p.folder, p.max_ts), p.max_ts)
    return late


def put_in_order(table: TimeSeriesTable) -> None:
    """Rewrite the folders that gathered files of late rows, each in order, as one commit; others keep their files."""
    state = table.state()
    folders: dict[tuple, list] = {f: [] for f in _late_files(state.live)}
    if not folders:
        return
    for p in state.live:
        if p.folder in folders:
            folders[p.folder].append(p)
    dir_id, commit = new_dir_id(), state.next_commit
    total = sum(p.n_rows for parts in folders.values() for p in parts)
    table.write_folder(table.read(folders=set(folders), hidden=True).drop("_v"), dir_id, n_rows=total, n_folders=len(folders))
    log = [
        log_row(commit=commit, kind="part", bucket=bucket, sym=sym, op="base", dir_id=dir_id, n_rows=sum(p.n_rows for p in parts),
                min_ts=min(p.min_ts for p in parts), max_ts=max(p.max_ts for p in parts))
        for (bucket, sym), parts in folders.items()
    ]
    table.append_log(log + [log_row(commit=commit, kind="commit", op="order", n_rows=0)])


def _refuse(table: TimeSeriesTable, refused: list[BatchStats]) -> None:
    """Log refused batches: the table is unchanged and they are not retried."""
    commit = table.next_commit()
    log = [
        log_row(commit=commit, kind="batch", batch_id=s.batch_id, op="refused", n_rows=0,
                table_max=s.table_max, lo_ts=s.lo_ts, n_late=0, n_replayed=0, n_rejected=s.n_rejected)
        for s in refused
    ]
    table.append_log(log + [log_row(commit=commit, kind="commit", op="refuse", n_rows=0)])


def batch_log(table: TimeSeriesTable) -> DataFrame:
    """The commit log's per-batch rows."""
    return table.log().where(F.col("kind") == "batch")
