"""Reading the control and data tables of a load environment.

A load environment is a folder holding one Parquet table per name
(``job_defs.parquet``, ``src_order_lines.parquet``, ...).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from .session import ship_package


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read table ``name`` of the environment in ``data_dir``.

    Also ships the library to executors the first time, since most jobs
    start by reading a table and some use Python functions on executors.
    """
    ship_package(spark)
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def register_tables(spark: SparkSession, data_dir: str, names) -> None:
    """Expose tables as temporary views so that stored SQL can name them."""
    for name in names:
        read_table(spark, data_dir, name).createOrReplaceTempView(name)
