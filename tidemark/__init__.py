"""tidemark: time-series tables on Apache Spark.

Stores tables as Parquet partitioned by a designated timestamp, ingests
in-order and late rows in atomic commits, and answers symbol, value and
time-interval queries that read only the partitions they need.
"""

from tidemark.session import configure, shared_root
from tidemark.spec import TableSpec
from tidemark.operators.table import TableExistsError, TimeSeriesTable, clone_table, create_table

__all__ = [
    "configure",
    "shared_root",
    "TableSpec",
    "TimeSeriesTable",
    "TableExistsError",
    "create_table",
    "clone_table",
]
