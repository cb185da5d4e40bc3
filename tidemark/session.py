"""Session settings the library relies on, and the shared folder it writes to."""

from __future__ import annotations

from pyspark.sql import SparkSession

# Runtime SQL settings every job in this library assumes.  UTC makes bucket
# boundaries calendar-correct; TIMESTAMP_MICROS lets Parquet row-group and page
# statistics skip data on time predicates (INT96 has no usable statistics).
SESSION_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Streams that keep every message id hold their state on disk, not in executor memory.
    "spark.sql.streaming.stateStore.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
}

LISTING_TASKS = "spark.sql.sources.parallelPartitionDiscovery.parallelism"


def configure(spark: SparkSession) -> SparkSession:
    """Apply the runtime settings above to an existing session."""
    for key, value in SESSION_SETTINGS.items():
        if spark.conf.get(key, None) != value:
            spark.conf.set(key, value)
    # A read names every live folder.  Spark lists them with one task each unless
    # told otherwise, which costs far more than the listing itself.
    tasks = str(spark.sparkContext.defaultParallelism)
    if spark.conf.get(LISTING_TASKS, None) != tasks:
        spark.conf.set(LISTING_TASKS, tasks)
    return spark


def shared_root(spark: SparkSession) -> str:
    """The cluster-shared folder named by ``spark.checkpoint.dir``.

    Stored tables, commit logs and checkpoints live under it, so every
    executor sees the same files.  The setting belongs to the cluster; the
    library never picks a machine-local folder itself.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        try:
            root = spark.sparkContext.getCheckpointDir()
        except Exception:
            root = None
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder every executor can reach"
        )
    return root.rstrip("/")


def work_root(spark: SparkSession) -> str:
    """Folder under the shared root that holds this library's tables."""
    return shared_root(spark) + "/tidemark"
