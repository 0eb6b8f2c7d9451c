"""Staging and committing tables kept as Parquet folders.

Parquet has no row-level DML, so a load writes the target's complete new
contents to a fresh folder and the caller then points its catalog entry (or
its own configuration) at that folder.  Reading a folder back also cuts the
lineage of long job chains.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from ..operators.loads import LoadPlan


def write_parquet(df: DataFrame, path: str, mode: str = "overwrite", partition_by=None) -> DataFrame:
    """Write ``df`` to ``path``, in folders by ``partition_by`` if given, and return the written table read back."""
    df.write.mode(mode).parquet(path, partitionBy=partition_by)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def stage_batch(batch: DataFrame, path: str, partition_by=None) -> DataFrame:
    """Land a target-shaped batch in a staging folder before the target is touched."""
    return write_parquet(batch, path, partition_by=partition_by)


def stage_counted(batch: DataFrame, path: str) -> tuple[DataFrame, int]:
    """Stage ``batch`` and count its rows during the same write."""
    obs = Observation("staged")
    staged = write_parquet(batch.observe(obs, F.count(F.lit(1)).alias("rows")), path)
    return staged, int(obs.get.get("rows") or 0)


def commit_plan(plan: LoadPlan, path: str) -> tuple[DataFrame, dict]:
    """Write a load plan's new target contents; return them with the counts.

    The counts come from the observation attached below the write's filter,
    so one pass both writes the rows and counts every action, deletes included.
    """
    written = write_parquet(plan.rows, path)
    return written, plan.counts()


def replace_partitions(rows: DataFrame, path: str, column: str) -> None:
    """Write ``rows`` into a table partitioned by ``column``, replacing only the partitions they belong to.

    Partitions without new rows keep their files.  Spark moves the new files in
    place after all of them are written, so ``rows`` may be read from the table
    itself, and a write that fails before leaves it as it was.
    """
    rows.repartition(column).write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(column).parquet(path)


def drop_folder(spark: SparkSession, path: str) -> None:
    """Remove a folder this run created (staging after a successful load)."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    fs.delete(hpath, True)
