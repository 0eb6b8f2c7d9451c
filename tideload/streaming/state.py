"""Batch-numbered state folders for ``foreachBatch`` sinks.

Micro-batch ``n`` writes what it adds to ``<root>/batch=<n>``, then a marker
file; readers take the folders that have one.  A replayed batch (after a
failure or restart) overwrites its own folder, so each batch takes effect
exactly once.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

MARKER = "_COMMITTED"


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath, jvm


def committed_batches(spark: SparkSession, root: str) -> list[int]:
    fs, hroot, jvm = _fs(spark, root)
    if not fs.exists(hroot):
        return []
    ids = []
    for status in fs.listStatus(hroot):
        name = status.getPath().getName()
        if name.startswith("batch=") and fs.exists(jvm.org.apache.hadoop.fs.Path(status.getPath(), MARKER)):
            ids.append(int(name.split("=", 1)[1]))
    return sorted(ids)


def batch_dir(root: str, batch_id: int) -> str:
    return f"{root}/batch={batch_id}"


def mark_committed(spark: SparkSession, root: str, batch_id: int) -> None:
    fs, _, jvm = _fs(spark, root)
    fs.create(jvm.org.apache.hadoop.fs.Path(f"{batch_dir(root, batch_id)}/{MARKER}"), True).close()
