"""File-system helpers over Hadoop's FileSystem, so paths work on any cluster store.

Deletion is limited to paths this process created in the same run: the
library never removes a path it was handed or found in the data.
"""

from __future__ import annotations

import threading

from pyspark.sql import SparkSession

_made_here: set[str] = set()
_lock = threading.Lock()


def _fs_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(conf), p


def exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs_path(spark, path)
    return bool(fs.exists(p))


def listing(spark: SparkSession, path: str) -> tuple:
    """(name, length) of the files directly under ``path``; empty when it does not exist."""
    fs, p = _fs_path(spark, path)
    if not fs.exists(p):
        return ()
    return tuple(sorted((st.getPath().getName(), st.getLen()) for st in fs.listStatus(p)))


def write_text(spark: SparkSession, path: str, text: str, overwrite: bool = False) -> None:
    """Write a small text file; fails when it exists unless ``overwrite``."""
    fs, p = _fs_path(spark, path)
    out = fs.create(p, overwrite)
    try:
        out.write(bytearray(text.encode("utf-8")))
    finally:
        out.close()


def read_text(spark: SparkSession, path: str) -> str:
    fs, p = _fs_path(spark, path)
    jvm = spark.sparkContext._jvm
    stream = fs.open(p)
    try:
        return jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
    finally:
        stream.close()


def write_atomic(spark: SparkSession, path: str, text: str) -> None:
    """Publish a small file whole: write a hidden temporary file, then rename it into place."""
    fs, target = _fs_path(spark, path)
    jvm = spark.sparkContext._jvm
    tmp = jvm.org.apache.hadoop.fs.Path(target.getParent(), "." + target.getName() + ".tmp")
    out = fs.create(tmp, True)
    try:
        out.write(bytearray(text.encode("utf-8")))
    finally:
        out.close()
    if not fs.rename(tmp, target):
        raise IOError(f"could not publish {path}")


def publish_folder(spark: SparkSession, written: str, target: str) -> None:
    """Move a finished folder into place, so that readers of ``target`` see it whole."""
    fs, p = _fs_path(spark, target)
    fs.mkdirs(p.getParent())
    if not fs.rename(spark.sparkContext._jvm.org.apache.hadoop.fs.Path(written), p):
        raise IOError(f"could not publish {target}")


def mark_made(path: str) -> None:
    """Record that this process created ``path`` in this run."""
    with _lock:
        _made_here.add(path.rstrip("/"))


def made_here(path: str) -> bool:
    p = path.rstrip("/")
    with _lock:
        return any(p == m or p.startswith(m + "/") for m in _made_here)


def delete_made(spark: SparkSession, path: str) -> bool:
    """Recursively delete ``path`` if this process created it in this run."""
    if not made_here(path):
        return False
    fs, p = _fs_path(spark, path)
    return bool(fs.delete(p, True))
