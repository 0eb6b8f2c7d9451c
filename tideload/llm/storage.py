"""Intermediate tables of a job, kept in the folder that the cluster shares."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

import numpy as np
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import run_dir, ship_package
from ..sinks.tables import drop_folder


#: Spark's setting to remove a query's shuffle files when it ends.
FREE_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

#: Lists that every saved table is entered in while they are watched.
_watched: list[list[str]] = []


@contextmanager
def working_tables(tables: list[str]) -> Iterator[None]:
    """Enter the folders of all tables that are saved meanwhile in ``tables``, for :func:`remove_tables`."""
    _watched.append(tables)
    try:
        yield
    finally:
        _watched.remove(tables)


def remove_tables(spark: SparkSession, tables: list[str]) -> None:
    """Remove tables that :func:`working_tables` listed, once nothing needs them any more."""
    while tables:
        drop_folder(spark, tables.pop())


def save(frame: DataFrame, name: str) -> DataFrame:
    """Write the rows once and read them back.

    Later steps then neither recompute them nor depend on the executors that
    made them, so a lost executor costs only its running tasks.  The shuffle
    files go as soon as the rows are written; otherwise they would fill the
    disk until the driver's JVM happens to collect its garbage.
    """
    spark = frame.sparkSession
    ship_package(spark)
    path = run_dir(spark, name)
    for tables in _watched:
        tables.append(path)
    before = spark.conf.get(FREE_SHUFFLES, None)
    spark.conf.set(FREE_SHUFFLES, "true")
    try:
        frame.write.option("compression", "zstd").parquet(path)
    finally:
        spark.conf.unset(FREE_SHUFFLES) if before is None else spark.conf.set(FREE_SHUFFLES, before)
    return spark.read.schema(frame.schema).parquet(path)


def with_key(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Add ``_key``, which stands for a document's id and text.

    Repeated rows share a key and so get the same result; two documents that
    share only an id do not.
    """
    return docs.withColumn("_key", F.xxhash64(F.coalesce(F.col(doc_id).cast("string"), F.lit("")), F.coalesce(F.col(text), F.lit(""))))


#: Slots of a member table: 16 for each value, within these bounds (at most 16 MB).
#: A table that is too full lets more rows through; it never loses one.
LEAST_SLOTS, MOST_SLOTS = 1 << 20, 1 << 27


def bit_table(values: DataFrame, size: int) -> np.ndarray:
    """``size`` bits, packed; bit ``v mod size`` is set for each value v in the first column."""
    value = F.col(values.columns[0])
    slot = F.pmod(value, F.lit(size)) + 1
    bits = np.zeros(size // 8, np.uint8)
    blocks = values.where(value.isNotNull()).groupBy(F.bitmap_bucket_number(slot).alias("k")).agg(F.bitmap_construct_agg(F.bitmap_bit_position(slot)).alias("bits"))
    for row in blocks.toLocalIterator():  # at most size / 32768 rows of 4 kB
        bits[(row["k"] - 1) * 4096 : row["k"] * 4096] = np.frombuffer(row["bits"], np.uint8)
    return bits


def member_table(values: DataFrame) -> Broadcast:
    """A broadcast table of bounded size that tells which hashes may be in the first column of ``values``."""
    n = values.agg(F.approx_count_distinct(values.columns[0])).first()[0]
    bits = bit_table(values, min(MOST_SLOTS, max(LEAST_SLOTS, 1 << (16 * n).bit_length())))
    return values.sparkSession.sparkContext.broadcast(bits)


def maybe_member(table: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    slot = hashes.view(np.int64) & (8 * len(table) - 1)
    return (table[slot >> 3] >> (slot & 7)) & 1 == 1


#: Rows of a table that every task may hold.
SMALL_TABLE = 100_000


def join_small(rows: DataFrame, table: DataFrame, *keys: str) -> DataFrame:
    """``rows`` with the columns of a written ``table`` that has at most one row per key; nulls match nulls.

    Up to SMALL_TABLE rows the table goes to every task, so that ``rows`` stay
    where they are.  A longer one is dealt out by key, where Spark splits
    partitions that a frequent key fills.
    """
    table = F.broadcast(table) if table.count() <= SMALL_TABLE else table
    renamed = table.withColumnsRenamed({k: f"_small_{k}" for k in keys})
    same = F.lit(True)
    for k in keys:
        same = same & F.col(k).eqNullSafe(F.col(f"_small_{k}"))
    return rows.join(renamed, same).drop(*(f"_small_{k}" for k in keys))
