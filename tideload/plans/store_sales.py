"""A mart of daily store sales, kept current without building it anew.

The mart has one row per store and order date of the order lines.  After a load
only the store-days that gained, lost or changed a line are computed again.  The
mart is partitioned by date, and Spark replaces just the dates with such
store-days; the files of all other dates stay as they are.

A store-day whose last line went away stays behind as a row without lines, so
that its date is replaced like any other.  :func:`read_mart` leaves these out.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.loads import plan_load
from ..session import run_dir
from ..sinks.tables import commit_plan, replace_partitions, stage_batch
from ..tables import read_table
from .order_lines import KEYS, LOAD_UPSERT_SQL, TARGET_DEFAULTS, WEEK_END, WEEK_START, window_batch

STORE_DAY = ["store_cd", "order_dt"]
MART_SCHEMA = "store_cd string, line_cnt bigint, amount decimal(38,2), order_dt date"


def _with_day(lines: DataFrame) -> DataFrame:
    return lines.withColumn("order_dt", F.to_date("order_tm"))


def _among(rows: DataFrame, others: DataFrame, columns: list[str], how: str) -> DataFrame:
    """Semi or anti join in which NULL equals NULL."""
    renamed = others.select(*[F.col(c).alias(f"_other_{c}") for c in columns])
    same: Column = reduce(Column.__and__, [F.col(c).eqNullSafe(F.col(f"_other_{c}")) for c in columns])
    return rows.join(renamed, same, how)


def daily_sales(lines: DataFrame) -> DataFrame:
    """Lines and amount of each store-day; a NULL store or date is one of its own."""
    return _with_day(lines).groupBy(*STORE_DAY).agg(
        F.count(F.lit(1)).alias("line_cnt"), F.sum(F.col("qty") * F.col("unit_price")).cast("decimal(38,2)").alias("amount"))


def build_mart(lines: DataFrame, path: str) -> None:
    """Write the mart of all order lines to the folder ``path``."""
    replace_partitions(daily_sales(lines), path, "order_dt")


def _stored(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(MART_SCHEMA).parquet(path)


def read_mart(spark: SparkSession, path: str) -> DataFrame:
    """The store-days that have lines."""
    return _stored(spark, path).where("line_cnt > 0").select("store_cd", "order_dt", "line_cnt", "amount")


def touched_store_days(target: DataFrame, batch: DataFrame, keys: list[str]) -> DataFrame:
    """Store-days that an upsert of ``batch`` into ``target`` takes lines from or brings lines to.

    Call it with the target as it is before the load, and keep the result as a
    written table: a refresh that failed can then be repeated after the load.
    """
    left = _with_day(target).join(batch.select(*keys).distinct(), keys, "left_semi")
    return left.select(*STORE_DAY).unionByName(_with_day(batch).select(*STORE_DAY)).distinct()


def refresh_mart(lines: DataFrame, touched: DataFrame, path: str) -> None:
    """Compute the touched store-days again from ``lines`` and replace them in the mart.

    Running it twice leaves the same mart.
    """
    fresh = daily_sales(_among(_with_day(lines), touched, STORE_DAY, "left_semi"))
    emptied = _among(touched, fresh, STORE_DAY, "left_anti").select(
        *STORE_DAY, F.lit(0).cast("bigint").alias("line_cnt"), F.lit(None).cast("decimal(38,2)").alias("amount"))
    same_dates = _among(_stored(lines.sparkSession, path), touched.select("order_dt").distinct(), ["order_dt"], "left_semi")
    unchanged = _among(same_dates, touched, STORE_DAY, "left_anti")
    replace_partitions(fresh.unionByName(emptied).unionByName(unchanged), path, "order_dt")


def store_daily_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert a week of the order-line feed and bring the sales mart up to date with it."""
    target = read_table(spark, data_dir, "dw_order_lines")
    work = run_dir(spark, "store-daily-refresh")
    build_mart(target, f"{work}/mart")
    batch = stage_batch(window_batch(read_table(spark, data_dir, "src_order_lines"), WEEK_START, WEEK_END), f"{work}/stage")
    touched = stage_batch(touched_store_days(target, batch, KEYS), f"{work}/touched")
    loaded, _ = commit_plan(plan_load(target, batch, "ui", KEYS, TARGET_DEFAULTS, keys_unique=True), f"{work}/target")
    refresh_mart(loaded, touched, f"{work}/mart")
    return read_mart(spark, f"{work}/mart")


# Reference SQL (DuckDB): the mart built anew from the upserted order lines.
STORE_DAILY_REFRESH_SQL = f"""
SELECT store_cd, CAST(order_tm AS DATE) AS order_dt, count(*) AS line_cnt, CAST(sum(qty * unit_price) AS DECIMAL(38, 2)) AS amount
FROM ({LOAD_UPSERT_SQL}) GROUP BY 1, 2
"""
