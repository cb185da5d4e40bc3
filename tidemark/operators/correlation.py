"""How closely the daily returns of many series move together."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Series per block; a task compares two blocks.
BLOCK = 256


def _compare(key: str):
    """Correlations between the series of two blocks, or inside one."""
    columns = [f"{key}_a", f"{key}_b", "n_days", "correlation"]

    def compare(block: pd.DataFrame) -> pd.DataFrame:
        block = block.sort_values(key, ignore_index=True)
        names, own = block[key].to_numpy(), block["_own"].to_numpy()
        alone = block["_lo"].iat[0] == block["_hi"].iat[0]
        days = (block["_end"] - block["_first"]).to_numpy()
        # Column -1 is the last day of all; a day without a move returns 0.
        returns = np.zeros((len(block), max(days.max(), 1)))
        for line, end, at, moved in zip(returns, block["_end"], block["_days"], block["_returns"]):
            line[np.asarray(at, dtype=np.int64) - end - 1] = moved
        changes = returns[:, ::-1] != returns[:, -1:]
        level = np.where(changes.any(axis=1), changes.argmax(axis=1), returns.shape[1])  # last days with equal returns
        found = []
        for n in np.unique(days):
            # Pairs whose shorter series has n days.
            short, long = np.flatnonzero(days == n), np.flatnonzero(days >= n)
            a, b = np.meshgrid(short, long, indexing="ij")
            pairs = ((days[b] > n) | (a < b)) & (alone | (own[a] != own[b]))
            value = np.full(a.shape, np.nan)
            if n >= 2:
                part = returns[long, -n:]
                part = part - part.mean(axis=1, keepdims=True)
                varied = level[long] < n
                part[~varied] = 0
                part[varied] /= np.abs(part[varied]).max(axis=1, keepdims=True)
                part[varied] /= np.linalg.norm(part[varied], axis=1, keepdims=True)
                value = np.clip(part[np.searchsorted(long, short)] @ part.T, -1, 1)
                value[(level[a] >= n) | (level[b] >= n)] = np.nan
            a, b = a[pairs], b[pairs]
            found.append(pd.DataFrame(dict(zip(columns, (names[np.minimum(a, b)], names[np.maximum(a, b)], n, value[pairs])))))
        return pd.concat(found, ignore_index=True)

    return compare


def return_correlations(rows: DataFrame, key: str, ts: str, seq: str, price: str, block: int = BLOCK) -> DataFrame:
    """(key_a, key_b, n_days, correlation) for every two series: Pearson's coefficient of their daily returns.

    A series closes each UTC day at its last price by (ts, seq); a day without
    rows keeps the previous close.  Returns run from the day after a series'
    first to the last day of any series; two series are compared over the days
    that both have.  The coefficient is null for fewer than two such days or
    where either series' returns are all equal.  Prices must be above zero.

    Each series becomes one row of its daily moves, at most one per calendar
    day.  Rows are dealt into blocks and every two blocks meet in one task, so
    nothing is joined per day and pair.
    """
    closes = rows.groupBy(key, F.unix_date(F.to_date(ts)).alias("_day")).agg(F.max_by(price, F.struct(ts, seq)).alias("_close"))
    before = F.lag("_close").over(Window.partitionBy(key).orderBy("_day"))
    moves = closes.withColumn("_return", F.col("_close") / before - 1)
    move = F.when(F.col("_return") != 0, F.struct("_day", "_return"))
    lines = moves.groupBy(key).agg(F.min("_day").alias("_first"), F.max("_day").alias("_last"), F.collect_list(move).alias("_moves")).checkpoint()
    size = lines.agg(F.count(F.lit(1)).alias("n"), F.max("_last").alias("end")).collect()[0]
    blocks = max(1, -(-size["n"] // block))
    dealt = lines.select(
        key, "_first", F.lit(size["end"]).cast("int").alias("_end"), F.col("_moves._day").alias("_days"), F.col("_moves._return").alias("_returns"),
        F.pmod(F.xxhash64(key), F.lit(blocks)).alias("_own"), F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))).alias("_other"),
    ).withColumns({"_lo": F.least("_own", "_other"), "_hi": F.greatest("_own", "_other")})
    return dealt.groupBy("_lo", "_hi").applyInPandas(_compare(key), f"{key}_a string, {key}_b string, n_days long, correlation double")
