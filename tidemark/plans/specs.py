"""Validate table layout specs before tables are created."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.session import configure
from tidemark.sources.raw import read_raw
from tidemark.spec import UNITS

SPEC_COLUMNS = ["ts_column", "partition_unit", "index_column", "index_capacity", "seq_column"]


def _trim(c):
    return F.regexp_replace(c, r"^\s+|\s+$", "")


def validate(specs: DataFrame) -> DataFrame:
    """One row per table name with the normalised unit, validity and the first failing check.

    Checks in order: 'conflicting specs' (the name has two different specs),
    'no ts column', 'bad unit' (not hour/day/week/month/year after trimming and
    lower-casing), 'bad capacity' (given and not positive).
    """
    distinct = specs.dropDuplicates()
    grouped = distinct.groupBy("table_name").agg(
        F.count(F.lit(1)).alias("_n"), *[F.first(c).alias(c) for c in SPEC_COLUMNS]
    )
    conflict = F.col("_n") > 1
    unit_text = F.lower(_trim(F.col("partition_unit")))
    unit = F.when(unit_text.isin(*UNITS), unit_text)
    reason = (
        F.when(conflict, F.lit("conflicting specs"))
        .when(F.col("ts_column").isNull() | (_trim(F.col("ts_column")) == ""), F.lit("no ts column"))
        .when(unit.isNull(), F.lit("bad unit"))
        .when(F.col("index_capacity").isNotNull() & (F.col("index_capacity") <= 0), F.lit("bad capacity"))
    )

    def keep(c):
        return F.when(~conflict, c)

    return grouped.select(
        "table_name",
        keep(F.col("ts_column")).alias("ts_column"),
        keep(unit).alias("unit"),
        keep(F.col("index_column")).alias("index_column"),
        keep(F.col("index_capacity")).alias("index_capacity"),
        keep(F.col("seq_column")).alias("seq_column"),
        reason.isNull().alias("valid"),
        reason.alias("reason"),
    )


VALIDATE_TABLE_SPECS_SQL = (
    "WITH d AS (SELECT DISTINCT * FROM table_specs), "
    "g AS (SELECT table_name, count(*) AS n, any_value(ts_column) AS ts_column, "
    "any_value(partition_unit) AS partition_unit, any_value(index_column) AS index_column, "
    "any_value(index_capacity) AS index_capacity, any_value(seq_column) AS seq_column FROM d GROUP BY table_name), "
    "u AS (SELECT *, CASE WHEN lower(trim(partition_unit)) IN ('hour','day','week','month','year') "
    "THEN lower(trim(partition_unit)) END AS unit_n FROM g), "
    "r AS (SELECT *, CASE WHEN n > 1 THEN 'conflicting specs' "
    "WHEN ts_column IS NULL OR trim(ts_column) = '' THEN 'no ts column' WHEN unit_n IS NULL THEN 'bad unit' "
    "WHEN index_capacity IS NOT NULL AND index_capacity <= 0 THEN 'bad capacity' END AS reason FROM u) "
    "SELECT table_name, CASE WHEN n = 1 THEN ts_column END AS ts_column, CASE WHEN n = 1 THEN unit_n END AS unit, "
    "CASE WHEN n = 1 THEN index_column END AS index_column, "
    "CASE WHEN n = 1 THEN index_capacity END AS index_capacity, CASE WHEN n = 1 THEN seq_column END AS seq_column, "
    "reason IS NULL AS valid, reason FROM r"
)


def validate_table_specs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the saved table layout specs."""
    configure(spark)
    return validate(read_raw(spark, data_dir, "table_specs"))
