"""Partition inventories and timestamp conflict reports."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark.functions.buckets import bucket_key
from tidemark.operators.table import TimeSeriesTable
from tidemark.spec import UNITS

INVENTORY_SCHEMA = T.StructType(
    [
        T.StructField("bucket", T.LongType()),
        T.StructField("n_rows", T.LongType()),
        T.StructField("min_ts", T.TimestampType()),
        T.StructField("max_ts", T.TimestampType()),
    ]
)


def partitions(table: TimeSeriesTable) -> DataFrame:
    """One row per partition holding rows: bucket, row count, first and last timestamp.

    Answered from the commit log's per-folder statistics, so no data file is
    opened; the metadata is one row per live folder.
    """
    spark = table.spark
    rows = [(p.bucket, p.n_rows, p.min_ts, p.max_ts) for p in table.parts() if p.n_rows]
    df = spark.createDataFrame(rows, INVENTORY_SCHEMA)
    return (
        df.groupBy("bucket")
        .agg(F.sum("n_rows").alias("n_rows"), F.min("min_ts").alias("min_ts"), F.max("max_ts").alias("max_ts"))
        .select("bucket", F.col("n_rows").cast("long"), "min_ts", "max_ts")
    )


def inventory_by(df: DataFrame, ts: str, unit: str) -> DataFrame:
    """Bucket rows by the UTC start of ``unit`` and report count and time span (a data scan)."""
    return (
        df.select(bucket_key(F.col(ts), unit).alias("bucket"), F.col(ts).alias("_ts"))
        .groupBy("bucket")
        .agg(F.count(F.lit(1)).alias("n_rows"), F.min("_ts").alias("min_ts"), F.max("_ts").alias("max_ts"))
    )


def rollup(stats: DataFrame, units: tuple[str, ...] = UNITS) -> DataFrame:
    """Roll fine-grained (min_ts, max_ts, n_rows) statistics up to coarser units.

    Every unit boundary is an hour boundary, so hourly statistics roll up to
    days, Monday-start weeks, months and years exactly.
    """
    exploded = stats.select(
        F.explode(
            F.array(*[F.struct(F.lit(u).alias("unit"), bucket_key(F.col("min_ts"), u).alias("bucket")) for u in units])
        ).alias("u"),
        "n_rows",
        "min_ts",
        "max_ts",
    )
    return (
        exploded.groupBy(F.col("u.unit").alias("unit"), F.col("u.bucket").alias("bucket"))
        .agg(F.sum("n_rows").cast("long").alias("n_rows"), F.min("min_ts").alias("min_ts"), F.max("max_ts").alias("max_ts"))
    )


def conflicts(df: DataFrame, keys: list[str], ts: str, values: list[str], count_name: str) -> DataFrame:
    """Instants where one key reported more than one distinct value combination.

    Two-level aggregation: first one row per distinct (key, ts, values), then
    per (key, ts) the row total and the number of combinations without nulls.
    Grouping treats NaN as one value equal to itself.
    """
    combos = df.groupBy(*keys, ts, *values).agg(F.count(F.lit(1)).alias("_n"))
    complete = F.lit(True)
    for v in values:
        complete = complete & F.col(v).isNotNull()
    return (
        combos.groupBy(*keys, ts)
        .agg(F.sum("_n").cast("long").alias("n_rows"), F.count(F.when(complete, 1)).alias(count_name))
        .where(F.col(count_name) > 1)
    )
