"""Declared schemas and readers for the raw inputs the jobs receive.

Reading with a declared schema (no inference) keeps types stable whatever the
files hold and lets Spark prune columns and push filters into the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

TRADE_FIELDS = [
    T.StructField("seq", T.LongType()),
    T.StructField("symbol", T.StringType()),
    T.StructField("price", T.DoubleType()),
    T.StructField("amount", T.DoubleType()),
    T.StructField("ts", T.TimestampType()),
    T.StructField("venue", T.StringType()),
    T.StructField("recv_ts", T.TimestampType()),
]
TRADES_SCHEMA = T.StructType(TRADE_FIELDS)
TRADE_COLUMNS = [f.name for f in TRADE_FIELDS]

FEED_SCHEMA = T.StructType([T.StructField("batch_id", T.LongType())] + TRADE_FIELDS)

READINGS_SCHEMA = T.StructType(
    [
        T.StructField("msg_id", T.LongType()),
        T.StructField("sensor", T.StringType()),
        T.StructField("site", T.StringType()),
        T.StructField("reading", T.DoubleType()),
        T.StructField("unit", T.StringType()),
        T.StructField("ts", T.TimestampType()),
        T.StructField("recv_ts", T.TimestampType()),
        T.StructField("raw", T.StringType()),
    ]
)
READING_COLUMNS = READINGS_SCHEMA.fieldNames()

FILTER_REQUESTS_SCHEMA = T.StructType(
    [
        T.StructField("request_id", T.LongType()),
        T.StructField("symbol", T.StringType()),
        T.StructField("min_price", T.DoubleType()),
        T.StructField("min_amount", T.DoubleType()),
        T.StructField("period_from", T.StringType()),
        T.StructField("period_to", T.StringType()),
        T.StructField("whole_period", T.BooleanType()),
    ]
)

TABLE_SPECS_SCHEMA = T.StructType(
    [
        T.StructField("table_name", T.StringType()),
        T.StructField("ts_column", T.StringType()),
        T.StructField("partition_unit", T.StringType()),
        T.StructField("index_column", T.StringType()),
        T.StructField("index_capacity", T.IntegerType()),
        T.StructField("seq_column", T.StringType()),
    ]
)

SCHEMAS = {
    "trades": TRADES_SCHEMA,
    "trade_batches": FEED_SCHEMA,
    "readings": READINGS_SCHEMA,
    "filter_requests": FILTER_REQUESTS_SCHEMA,
    "table_specs": TABLE_SPECS_SCHEMA,
}


def table_path(data_dir: str, name: str) -> str:
    """Path of raw table ``name`` inside a folder of Parquet tables."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_raw(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read raw table ``name`` from ``data_dir`` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))
