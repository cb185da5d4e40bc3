"""Approximate statistics with stated error bounds, fully map-side combinable."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def quantiles(
    df: DataFrame,
    groups: list[str],
    value: Column,
    qs: dict[str, float],
    rel_err: float = 0.01,
) -> DataFrame:
    """Per-group quantiles whose values are within ``rel_err`` of the exact ones.

    Values go into logarithmic buckets (γ = (1+α)/(1-α)); bucket k of a
    positive value v holds γ^(k-1) < v ≤ γ^k and is represented by
    2γ^k/(γ+1), which is within α of every value in it.  Negative values use
    mirrored buckets and zero its own.  The exact q-quantile is the smallest
    value with at least q·n values at or below it, and it lies in the first
    bucket whose running count reaches q·n.  Only bucket counts are shuffled:
    a few thousand rows per group whatever the input size.
    """
    gamma = (1 + rel_err) / (1 - rel_err)
    ln_gamma = math.log(gamma)
    v = value
    sign = F.signum(v).cast("int")
    k = F.when(sign != 0, F.ceil(F.log(F.abs(v)) / F.lit(ln_gamma))).cast("long")
    counts = (
        df.select(*groups, sign.alias("_s"), F.coalesce(k, F.lit(0)).alias("_k"))
        .where(F.col("_s").isNotNull())
        .groupBy(*groups, "_s", "_k")
        .agg(F.count(F.lit(1)).alias("_c"))
    )
    rank = F.col("_s") * F.col("_k")
    w = Window.partitionBy(*groups).orderBy("_s", rank).rowsBetween(Window.unboundedPreceding, 0)
    rep = F.col("_s") * F.lit(2.0) * F.pow(F.lit(gamma), F.col("_k")) / F.lit(gamma + 1)
    ranked = counts.select(
        *groups,
        "_s",
        rank.alias("_r"),
        F.when(F.col("_s") == 0, F.lit(0.0)).otherwise(rep).alias("_est"),
        F.sum("_c").over(w).alias("_cum"),
        F.sum("_c").over(Window.partitionBy(*groups)).alias("_n"),
    )
    aggs = [F.max("_n").cast("long").alias("n_rows")]
    for name, q in qs.items():
        hit = F.when(F.col("_cum") >= F.lit(q) * F.col("_n"), F.struct("_s", "_r", "_est"))
        aggs.append(F.min(hit)["_est"].alias(name))
    return ranked.groupBy(*groups).agg(*aggs)


def distinct_estimate(df: DataFrame, groups: list[str], column: str, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ distinct count of non-null values per group (relative std. error ``rsd``)."""
    return df.groupBy(*groups).agg(F.approx_count_distinct(column, rsd).cast("double").alias("n_distinct"))
