"""Summaries of a stored table that follow its commits.

A rollup keeps mergeable partial results, such as hourly bars or the latest row
per symbol.  After an ingest, only the rows that new commits added are summed up
and stored beside the earlier partial results, which stay as they were; reading
merges them.  A replayed batch adds no rows, so it changes nothing.
"""

from __future__ import annotations

import json
from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.operators.table import BATCH_COL, LOG_FIELDS, TimeSeriesTable, new_dir_id
from tidemark.sources import fs


class Rollup:
    """Partial results of ``table`` under ``path``.

    ``summarise`` turns table rows into partial results, ``merge`` combines
    partial results into fewer of the same columns.  Batches must be committed
    whole, as :func:`tidemark.operators.ingest.ingest` does, unless a row counted
    twice makes no difference to the summary.
    """

    def __init__(
        self,
        table: TimeSeriesTable,
        path: str,
        summarise: Callable[[DataFrame], DataFrame],
        merge: Callable[[DataFrame], DataFrame],
    ):
        self.table, self.path, self.summarise, self.merge = table, path, summarise, merge

    def _published(self) -> list[dict]:
        spark = self.table.spark
        names = [n for n, _ in fs.listing(spark, f"{self.path}/_log") if n.endswith(".json")]
        return [json.loads(fs.read_text(spark, f"{self.path}/_log/{n}")) for n in sorted(names)]

    def refresh(self, through: int | None = None) -> None:
        """Add what the table's commits after the last refresh (up to ``through``) brought."""
        last = self.table.next_commit() - 1 if through is None else through
        published = self._published()
        covered = published[-1]["through"] if published else -1
        if last <= covered:
            return
        log = [dict(zip(LOG_FIELDS, r)) for r in self.table.log_rows()]
        adds = [r for r in log if r["kind"] == "add" and covered < r["commit"] <= last]
        frames = []
        if covered < 0:
            frames.append(self.table.read(hidden=True).where(F.col(BATCH_COL).isNull()))
        if adds:
            batches = sorted({r["batch_id"] for r in adds})
            # Rows of new commits lie in folders that these or later commits wrote.
            rows = self.table.read(parts=[p for p in self.table.parts() if p.commit > covered], hidden=True)
            ids = self.table.spark.createDataFrame([(b,) for b in batches], f"{BATCH_COL} long")
            frames.append(rows.where(F.col(BATCH_COL).between(batches[0], batches[-1])).join(F.broadcast(ids), BATCH_COL, "left_semi"))
        folder = None
        if frames:
            folder = str(new_dir_id())
            rows = frames[0].select(*self.table.columns)
            for more in frames[1:]:
                rows = rows.unionByName(more.select(*self.table.columns))
            self.summarise(rows).write.parquet(f"{self.path}/{folder}")
        entry = json.dumps({"through": last, "folder": folder})
        fs.write_atomic(self.table.spark, f"{self.path}/_log/{last:020d}.json", entry)

    def read(self) -> DataFrame:
        """The summary of all refreshed commits; readable while a refresh runs."""
        folders = [f"{self.path}/{e['folder']}" for e in self._published() if e["folder"]]
        return self.merge(self.table.spark.read.parquet(*folders))


def price_bars(rows: DataFrame) -> DataFrame:
    """Hourly bars per symbol, with the (ts, seq) of the opening and closing trade so that bars can be merged."""
    counted = rows.where(
        F.col("symbol").isNotNull() & F.col("price").isNotNull() & ~F.isnan("price") & F.col("amount").isNotNull() & ~F.isnan("amount")
    )
    at = F.struct("ts", "seq", "price")
    return counted.groupBy("symbol", F.date_trunc("hour", "ts").alias("bar_start")).agg(
        F.min(at).alias("first"),
        F.max(at).alias("last"),
        F.max("price").alias("high"),
        F.min("price").alias("low"),
        F.sum("amount").alias("volume"),
        F.count(F.lit(1)).alias("n_trades"),
    )


def merge_price_bars(bars: DataFrame) -> DataFrame:
    """One bar per symbol and hour from partial ones."""
    return bars.groupBy("symbol", "bar_start").agg(
        F.min("first").alias("first"),
        F.max("last").alias("last"),
        F.max("high").alias("high"),
        F.min("low").alias("low"),
        F.sum("volume").alias("volume"),
        F.sum("n_trades").alias("n_trades"),
    )


def latest_rows(rows: DataFrame) -> DataFrame:
    """Each symbol's row with the greatest (ts, seq); latest rows of parts merge the same way."""
    cols = rows.columns
    newest = F.max_by(F.struct(*cols), F.struct("ts", "seq")).alias("row")
    return rows.where(F.col("symbol").isNotNull()).groupBy(F.col("symbol").alias("_key")).agg(newest).select("row.*")
