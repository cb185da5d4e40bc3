"""Alerts for sources that fall silent, kept right while late rows arrive.

The stream keeps each source's runs of life: spans without a silence inside.
A late row may lengthen a run, join two or begin one, which removes, shortens or
splits the silence it falls in.  Every micro-batch adds its events to an alert
log: ``raised`` while the source is still silent, measured by the latest time
of any source; ``ended`` with the silence's true end; ``withdrawn`` if there was
none.  Rows that repeat change nothing, so neither do resent messages.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from tidemark.sources import fs

# The end of what follows a source's latest sign of life, until more is known.
NEVER = (1 << 63) - 1
CHANGES = "source string, since long, until long, gone boolean"
EVENTS = "source string, since long, until long, event string"


def joined(starts: np.ndarray, ends: np.ndarray, limit: int) -> tuple[np.ndarray, np.ndarray]:
    """Spans merged wherever at most ``limit`` lies between them, in order of time."""
    order = np.argsort(starts, kind="stable")
    starts, ends = starts[order], np.maximum.accumulate(ends[order])
    first = np.flatnonzero(np.r_[True, starts[1:] - ends[:-1] > limit]) if len(starts) else np.empty(0, int)
    return starts[first], ends[np.r_[first[1:] - 1, len(ends) - 1]] if len(starts) else ends


def _runs(limit: int):
    """Each batch's runs of life, so that a busy source sends a few spans instead of all its rows."""

    def runs(frames: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for source, rows in frame.groupby("source", dropna=False, sort=False):
                times = rows["at"].to_numpy()
                starts, ends = joined(times, times, limit)
                yield pd.DataFrame({"source": source, "starts": starts, "ends": ends})

    return runs


def _silences(starts: np.ndarray, ends: np.ndarray) -> dict[int, int]:
    return dict(zip(ends[:-1].tolist(), starts[1:].tolist()))


def _update(limit: int):
    def update(key: tuple, frames: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        """Merge new spans into the source's runs; return the silences that changed and its latest sign of life."""
        old = [np.array(x, np.int64) for x in (state.get if state.exists else ([], []))]
        frames = list(frames)
        starts, ends = joined(
            np.concatenate([old[0], *(f["starts"] for f in frames)]), np.concatenate([old[1], *(f["ends"] for f in frames)]), limit
        )
        state.update((starts.tolist(), ends.tolist()))
        before, now = _silences(*old), _silences(starts, ends)
        rows = [(since, NEVER, True) for since in before.keys() - now.keys()]
        rows += [(since, until, False) for since, until in now.items() if before.get(since) != until]
        rows.append((int(ends[-1]), NEVER, False))
        out = pd.DataFrame(rows, columns=["since", "until", "gone"])
        out.insert(0, "source", key[0])
        yield out

    return update


def silence_stream(
    stream: DataFrame,
    target: str,
    checkpoint: str,
    source: str,
    ts: str,
    minutes: int = 10,
    available_now: bool = True,
    on_events: Callable[[DataFrame], None] = lambda events: None,
) -> StreamingQuery:
    """Write alerts for silences longer than ``minutes`` to the log under ``target``.

    Rows without a time are no sign of life.  Each micro-batch writes under its
    own number and replaces what an interrupted attempt left there, so a restart
    from ``checkpoint`` repeats nothing.  ``on_events`` receives each micro-batch's
    events, for instance to notify someone.
    """
    limit = minutes * 60_000_000
    spark = stream.sparkSession
    signs = stream.where(F.col(ts).isNotNull()).select(F.col(source).alias("source"), F.unix_micros(ts).alias("at"))
    changes = (
        signs.mapInPandas(_runs(limit), "source string, starts long, ends long")
        .groupBy("source")
        .applyInPandasWithState(_update(limit), CHANGES, "starts array<long>, ends array<long>", "update", GroupStateTimeout.NoTimeout)
    )

    def save(df: DataFrame, epoch: int) -> None:
        # Written first: reading the micro-batch again would update the state again.
        df.write.mode("overwrite").parquet(f"{target}/changes/{epoch}")
        df = spark.read.schema(CHANGES).parquet(f"{target}/changes/{epoch}")
        latest = df.where((F.col("until") == NEVER) & ~F.col("gone")).select("source", "since")
        # One row per source: its latest sign of life, and whether it counts as silent.
        known = spark.createDataFrame([], "source string, since long, silent boolean")
        if epoch and fs.exists(spark, f"{target}/heard/{epoch - 1}"):
            known = spark.read.schema(known.schema).parquet(f"{target}/heard/{epoch - 1}")
        heard = known.select("source", "since").unionByName(latest).groupBy("source").agg(F.max("since").alias("since"))
        clock = heard.agg(F.max("since")).first()[0]
        now = heard.withColumn("silent", F.col("since") < F.lit(clock) - limit) if clock is not None else known
        now.write.mode("overwrite").parquet(f"{target}/heard/{epoch}")
        now = spark.read.schema(known.schema).parquet(f"{target}/heard/{epoch}").where("silent")

        known = known.where("silent").select("source", "since")
        ended = df.where(F.col("until") < NEVER).select("source", "since", "until", F.lit("ended").alias("event"))
        nothing = F.lit(None).cast("long").alias("until")
        raised = now.select("source", "since").join(known, ["source", "since"], "left_anti")
        void = df.where("gone").select("source", "since").unionByName(known.join(now, ["source", "since"], "left_anti")).distinct()
        void = void.join(ended, ["source", "since"], "left_anti").join(now, ["source", "since"], "left_anti")
        events = ended.unionByName(raised.select("source", "since", nothing, F.lit("raised").alias("event"))).unionByName(
            void.select("source", "since", nothing, F.lit("withdrawn").alias("event"))
        )
        events.write.mode("overwrite").parquet(f"{target}/alerts/_epoch={epoch}")
        on_events(spark.read.schema(EVENTS).parquet(f"{target}/alerts/_epoch={epoch}"))

    writer = changes.writeStream.outputMode("update").foreachBatch(save).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def silences(spark: SparkSession, target: str, source: str = "source") -> DataFrame:
    """The alerts that stand: source, silent_from and silent_until (null while the source is still silent)."""
    log = spark.read.schema(f"{EVENTS}, _epoch long").option("basePath", f"{target}/alerts").parquet(f"{target}/alerts")
    last = log.groupBy("source", "since").agg(F.max_by(F.struct("event", "until"), "_epoch").alias("last"))
    return last.where("last.event <> 'withdrawn'").select(
        F.col("source").alias(source), F.timestamp_micros("since").alias("silent_from"), F.timestamp_micros("last.until").alias("silent_until")
    )
