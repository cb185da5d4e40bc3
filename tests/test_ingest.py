"""Feed ingest laws, checked against a brute-force replay of the batches in Python."""

import contextlib
import glob
import io
import itertools
import random
import re
import uuid
from datetime import datetime, timedelta, timezone

from pyspark.sql import functions as F

from tidemark.operators import ingest
from tidemark.operators.table import create_table
from tidemark.session import work_root
from tidemark.sources.raw import FEED_SCHEMA, TRADES_SCHEMA
from tidemark.spec import TableSpec

UTC = timezone.utc
SPEC = TableSpec(ts_column="ts", unit="month", index_column="symbol", index_capacity=32, seq_column="seq")
T0 = datetime(2026, 1, 1, tzinfo=UTC)


def at(hours):
    return T0 + timedelta(hours=hours)


def row(seq, ts, symbol="ZORB"):
    return (seq, symbol, 10.0 + seq, 1.0, ts, "V", ts)


def base_rows():
    return [row(i, at(24 * i)) for i in range(1, 61)]  # January and February


def feed_rows():
    """Batches: in order, late, a replay, a backfill older than all, a null ts, a repeat delivery."""
    feed = []
    feed += [(10,) + row(100 + i, at(24 * 60 + 1 + i)) for i in range(5)]        # in order, new month
    feed += [(20,) + row(200 + i, at(24 * 61 + i)) for i in range(3)]            # in order
    feed += [(20,) + row(3, at(24 * 3))]                                          # replay of a stored row
    feed += [(30,) + row(300, at(5)), (30,) + row(301, at(24 * 65))]              # late + fresh
    feed += [(30,) + row(300, at(5))]                                             # copy within a batch
    feed += [(40,) + row(400, at(-24 * 40)), (40,) + row(401, None)]              # older than all; null ts
    feed += [(50,) + row(300, at(5)), (50,) + row(500, at(24 * 61))]              # replay of a feed row; tie ts
    feed += [(10,) + row(100, at(24 * 60 + 1))]                                   # batch 10 delivered again
    return feed


def brute(base, feed):
    """Apply batches one at a time in ascending id, as the ingest promises."""
    table = {r[0]: r for r in base}
    profile = {}
    for b in sorted({f[0] for f in feed}):
        rows = {f[1]: f[1:] for f in feed if f[0] == b}
        tmax = max((r[4] for r in table.values()), default=None)
        lo = min((r[4] for r in rows.values() if r[4] is not None), default=None)
        added = [r for s, r in rows.items() if r[4] is not None and s not in table]
        path = None if lo is None else ("append" if tmax is None or lo > tmax else "merge")
        late = sum(1 for r in added if tmax is not None and r[4] <= tmax)
        replayed = sum(1 for s, r in rows.items() if r[4] is not None and s in table)
        rejected = sum(1 for r in rows.values() if r[4] is None)
        profile[b] = (path, len(added), late, replayed, rejected)
        for r in added:
            table[r[0]] = r
    return table, profile


def fresh_table(spark):
    path = f"{work_root(spark)}/test-ingest-{uuid.uuid4().hex[:8]}"
    return create_table(spark, path, spark.createDataFrame(base_rows(), TRADES_SCHEMA), SPEC)


def table_rows(table):
    return {r.seq: tuple(r) for r in table.read().collect()}


def norm(rows):
    return {s: tuple(v.replace(tzinfo=None) if isinstance(v, datetime) else v for v in r) for s, r in rows.items()}


def test_ingest_matches_sequential_replay(spark):
    table = fresh_table(spark)
    feed = spark.createDataFrame(feed_rows(), FEED_SCHEMA)
    ingest.ingest(table, feed)
    want, profile = brute(base_rows(), feed_rows())
    assert table_rows(table) == norm(want)
    log = {r.batch_id: (r.op, r.n_rows, r.n_late, r.n_replayed, r.n_rejected) for r in ingest.batch_log(table).collect()}
    assert log == profile
    assert profile[30][0] == "merge" and profile[10][0] == "append"


def test_feed_rows_are_shuffled_once_to_find_copies_and_first_batches(spark):
    table = fresh_table(spark)
    feed = spark.createDataFrame(feed_rows(), FEED_SCHEMA)
    firsts = ingest._first_rows(table, ingest._by_number(table, feed, "batch_id").where("ts IS NOT NULL"), "batch_id")
    shown = io.StringIO()
    with contextlib.redirect_stdout(shown):
        firsts.explain()
    assert shown.getvalue().count("Exchange") == 1
    assert {r.seq: r._first for r in firsts.collect()}[300] == 30


def test_feed_rows_are_shuffled_without_their_partition_columns(spark):
    table = fresh_table(spark)
    shown = io.StringIO()
    with contextlib.redirect_stdout(shown):
        ingest._by_number(table, spark.createDataFrame(feed_rows(), FEED_SCHEMA), "batch_id").explain("formatted")
    shuffled = re.search(r"\) Exchange\nInput \[8\]: (.*)", shown.getvalue())[1]
    assert "_bucket" not in shuffled and "_sym" not in shuffled


def test_small_commit_runs_in_few_tasks(spark):
    feed = spark.createDataFrame(feed_rows(), FEED_SCHEMA)
    assert ingest._by_number(fresh_table(spark), feed, "batch_id", len(feed_rows())).rdd.getNumPartitions() == 1


def test_replay_and_restart_change_nothing(spark):
    table = fresh_table(spark)
    feed = spark.createDataFrame(feed_rows(), FEED_SCHEMA)
    ingest.ingest(table, feed.where(F.col("batch_id") <= 20))
    files = sorted(glob.glob(table.data_path.replace("file:", "") + "/**/*.parquet", recursive=True))
    ingest.ingest(table, feed.where(F.col("batch_id") <= 20))  # delivered again
    assert sorted(glob.glob(table.data_path.replace("file:", "") + "/**/*.parquet", recursive=True)) == files
    ingest.ingest(table, feed)  # resume after a stop
    want, _ = brute(base_rows(), feed_rows())
    assert table_rows(table) == norm(want)
    assert ingest.batch_log(table).count() == 5


def test_any_grouping_gives_the_same_table(spark):
    want, profile = brute(base_rows(), feed_rows())
    feed = spark.createDataFrame(feed_rows(), FEED_SCHEMA)
    for per_commit in (2, 5):
        table = fresh_table(spark)
        ingest.ingest(table, feed, rows_per_commit=per_commit)
        assert table_rows(table) == norm(want)
        log = {r.batch_id: (r.op, r.n_rows, r.n_late, r.n_replayed, r.n_rejected) for r in ingest.batch_log(table).collect()}
        assert log == profile


def test_several_commits_rewrite_a_folder_once(spark):
    """Late rows made up for the test: every batch has one for the same folder."""
    table = fresh_table(spark)
    feed = [(b,) + row(1000 + b, at(10 * b + 1)) for b in range(1, 6)]
    ingest.ingest(table, spark.createDataFrame(feed, FEED_SCHEMA), rows_per_commit=1)
    january = [p for p in table.parts(live_only=False) if p.bucket == 2026010100]
    assert [p.op for p in january] == ["base"] + ["delta"] * 5 + ["base"]
    assert [p.n_rows for p in table.parts() if p.bucket == 2026010100] == [january[0].n_rows + 5]
    assert table_rows(table) == norm(brute(base_rows(), feed)[0])


def test_late_files_of_a_stopped_ingest_are_put_in_order_by_the_next(spark):
    table = fresh_table(spark)
    feed = [(b,) + row(1000 + b, at(10 * b + 1)) for b in range(1, 6)]
    frame = spark.createDataFrame(feed, FEED_SCHEMA)
    for b in range(1, 6):
        ingest.ingest_group(table, frame.where(F.col("batch_id") == b), late_files=2)
    # Two late files are gathered, the third commit rewrites the folder, and two more are gathered.
    assert [p.op for p in table.parts() if p.bucket == 2026010100] == ["base", "delta", "delta"]
    assert table_rows(table) == norm(brute(base_rows(), feed)[0])
    ingest.ingest(table, frame)
    assert [p.op for p in table.parts() if p.bucket == 2026010100] == ["base"]
    assert table_rows(table) == norm(brute(base_rows(), feed)[0])


def test_untouched_partitions_keep_their_files(spark):
    table = fresh_table(spark)
    jan = sorted(glob.glob(table.data_path.replace("file:", "") + "/*/_bucket=2026010100/**/*.parquet", recursive=True))
    feed = spark.createDataFrame([(1,) + row(900, at(24 * 40))], FEED_SCHEMA)  # February only
    ingest.ingest(table, feed)
    live_jan = [p for p in table.parts() if p.bucket == 2026010100]
    assert len(live_jan) == 1 and live_jan[0].commit == 0
    assert sorted(glob.glob(table.data_path.replace("file:", "") + "/*/_bucket=2026010100/**/*.parquet", recursive=True)) == jan


def test_append_only_refuses_late_batches(spark):
    table = fresh_table(spark)
    feed = spark.createDataFrame(feed_rows(), FEED_SCHEMA)
    ingest.ingest(table, feed, append_only=True)
    ops = {r.batch_id: r.op for r in ingest.batch_log(table).collect()}
    assert ops[10] == "append" and ops[30] == "refused"
    assert all(p.op in ("base", "delta") for p in table.parts())
    assert table.read().where(F.col("seq") == 300).count() == 0


def test_equal_timestamps_across_batches_are_kept(spark):
    table = fresh_table(spark)
    feed = spark.createDataFrame(feed_rows(), FEED_SCHEMA)
    ingest.ingest(table, feed)
    tied = table.read().where(F.col("ts") == at(24 * 61).replace(tzinfo=None)).select("seq").collect()
    assert sorted(r.seq for r in tied) == [200, 500]


def test_batch_starting_at_table_max_merges(spark):
    table = fresh_table(spark)
    tmax = at(24 * 60)
    feed = spark.createDataFrame([(1,) + row(700, tmax)], FEED_SCHEMA)
    stats = ingest.ingest(table, feed)
    assert stats[0].path == "merge"


def test_every_order_of_batches_gives_same_rows(spark):
    rows = feed_rows()
    want, _ = brute(base_rows(), rows)
    ids = sorted({r[0] for r in rows})
    for perm in itertools.islice(itertools.permutations(ids), 0, 3):
        renumber = {b: i for i, b in enumerate(perm)}
        moved = [(renumber[r[0]],) + r[1:] for r in rows]
        table = fresh_table(spark)
        ingest.ingest(table, spark.createDataFrame(moved, FEED_SCHEMA))
        assert set(table_rows(table)) == set(want)


def test_late_row_rewrites_only_its_index_folder(spark):
    spec = TableSpec(ts_column="ts", unit="month", index_column="symbol", index_capacity=128, seq_column="seq")
    symbols = ["S%02d" % i for i in range(40)]
    rows = [(i, symbols[i % 40], 1.0, 1.0, at(i), "V", at(i)) for i in range(1, 400)]
    path = f"{work_root(spark)}/test-folders-{uuid.uuid4().hex[:8]}"
    table = create_table(spark, path, spark.createDataFrame(rows, TRADES_SCHEMA), spec)
    before = {p.folder: p.dir_id for p in table.parts()}
    late = spark.createDataFrame([(1, 900, "S07", 2.0, 2.0, at(3), "V", at(3))], FEED_SCHEMA)
    ingest.ingest(table, late)
    after = {p.folder: p.dir_id for p in table.parts()}
    changed = [f for f in after if after[f] != before.get(f)]
    assert len(changed) == 1
    assert all(after[f] == d for f, d in before.items() if f not in changed)
    got = sorted(r.seq for r in table.read().where(F.col("symbol") == "S07").collect())
    assert got == sorted([i for i in range(1, 400) if i % 40 == 7] + [900])


def test_empty_feed_changes_nothing(spark):
    table = fresh_table(spark)
    before = table_rows(table)
    commits = table.state().next_commit
    empty = spark.createDataFrame([], FEED_SCHEMA)
    assert ingest.ingest(table, empty) == []
    assert table_rows(table) == before
    assert table.state().next_commit == commits


def test_held_sequence_number_is_ignored_even_at_another_time(spark):
    table = fresh_table(spark)
    before = table_rows(table)
    moved = spark.createDataFrame([(1,) + row(min(before), at(24 * 90))], FEED_SCHEMA)
    stats = ingest.ingest(table, moved)
    assert (stats[0].n_added, stats[0].n_replayed) == (0, 1)
    assert table_rows(table) == before


def test_append_only_latest_time_follows_added_rows(spark):
    """A replayed number with another time isn't added, so it doesn't hold up later batches."""
    table = create_table(spark, f"{work_root(spark)}/held-{uuid.uuid4().hex[:8]}", spark.createDataFrame([row(1, at(1))], TRADES_SCHEMA), SPEC)
    feed = [(1,) + row(1, at(10)), (1,) + row(2, at(2)), (2,) + row(3, at(3))]
    ingest.ingest(table, spark.createDataFrame(feed, FEED_SCHEMA), append_only=True)
    assert sorted(r.seq for r in table.read().collect()) == [1, 2, 3]


def test_append_only_with_shared_numbers_matches_one_batch_at_a_time(spark):
    rng = random.Random(9)
    base = [row(i, at(i)) for i in range(5)]
    feed = [(b,) + row(rng.randrange(0, 60), at(b + rng.choice([-1, 0, 1, 1, 2, 5]))) for b in range(6, 40) for _ in range(2)]
    feed = list({f[:2]: f for f in feed}.values())
    held, latest = {r[0]: r for r in base}, at(4)
    for b in range(6, 40):
        rows = [f[1:] for f in feed if f[0] == b]
        if min(r[4] for r in rows) > latest:
            added = [r for r in rows if r[0] not in held]
            held |= {r[0]: r for r in added}
            latest = max([latest, *(r[4] for r in added)])
    table = create_table(spark, f"{work_root(spark)}/shared-{uuid.uuid4().hex[:8]}", spark.createDataFrame(base, TRADES_SCHEMA), SPEC)
    ingest.ingest(table, spark.createDataFrame(feed, FEED_SCHEMA), append_only=True)
    assert sorted((r.seq, r.ts.timestamp()) for r in table.read().collect()) == sorted((s, r[4].timestamp()) for s, r in held.items())
