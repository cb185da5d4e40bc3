"""Generated inputs: a row sequence and a synthetic trades table of any size."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions.random import random_double, random_symbol

# The symbols, scales and spacing of the demo trades table.
DEMO_SYMBOLS = ["EURO", "USD", "OTHER"]
PRICE_SCALE = 50.0
AMOUNT_SCALE = 20.0
STEP_MICROS = 60 * 100000


def row_sequence(spark: SparkSession, n: int) -> DataFrame:
    """``n`` rows with a long counter ``x`` from 1 to ``n``; no shuffle, any partition count."""
    return spark.range(1, n + 1).withColumnRenamed("id", "x")


def synthetic_trades(
    spark: SparkSession,
    n: int,
    start: datetime,
    seed: int = 42,
    symbols: list[str] | None = None,
) -> DataFrame:
    """Random trades: symbol, price, amount and a timestamp ``x * 6 s`` after ``start``.

    One projection over :func:`row_sequence`, so it runs as one narrow stage
    and scales with the cluster.
    """
    x = F.col("x")
    return row_sequence(spark, n).select(
        "x",
        random_symbol(x, "symbol", symbols or DEMO_SYMBOLS, seed).alias("symbol"),
        (random_double(x, "price", seed) * F.lit(PRICE_SCALE)).alias("price"),
        (random_double(x, "amount", seed) * F.lit(AMOUNT_SCALE)).alias("amount"),
        F.timestamp_add("MICROSECOND", x * F.lit(STEP_MICROS), F.lit(start).cast("timestamp")).alias("timestamp"),
    )
