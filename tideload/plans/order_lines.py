"""Loads of the order-line change feed into the order-line target.

The source ``src_order_lines`` holds one row per captured row version; the
target ``dw_order_lines`` is the warehouse copy keyed by (order_no, line_no),
with two columns of its own: ``etl_note`` (default ``'new'``) and
``dw_load_tm``.  A batch is a time window of the feed on ``changed_tm``,
reduced to the newest version (largest ``change_seq``) of each key.

Each ``*_job`` function below takes a session and the folder holding the
tables, runs one load end to end in a fresh work folder and returns what the
load produced.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.times import in_window
from ..operators.loads import plan_insert_missing, plan_load
from ..operators.versions import latest_per_key
from ..session import run_dir
from ..sinks.tables import commit_plan, stage_batch
from ..tables import read_table

KEYS = ["order_no", "line_no"]
BATCH_COLUMNS = ["order_no", "line_no", "cust_no", "store_cd", "item_cd", "qty", "unit_price",
                 "order_status", "memo", "order_tm"]
TARGET_DEFAULTS = {"etl_note": "new"}
WEEK_START = dt.datetime(2024, 2, 1)
WEEK_END = dt.datetime(2024, 2, 8)


def window_batch(feed: DataFrame, start, end, time_col: str = "changed_tm") -> DataFrame:
    """Feed rows in ``[start, end)``, newest ``change_seq`` per key, batch columns."""
    rows = feed.where(in_window(time_col, start, end))
    return latest_per_key(rows.select(*BATCH_COLUMNS, "change_seq"), KEYS,
                          ["change_seq"]).select(*BATCH_COLUMNS)


def _inputs(spark: SparkSession, data_dir: str):
    feed = read_table(spark, data_dir, "src_order_lines")
    target = read_table(spark, data_dir, "dw_order_lines")
    return window_batch(feed, WEEK_START, WEEK_END), target


def _run_mode(spark: SparkSession, data_dir: str, mode: str, name: str) -> DataFrame:
    batch, target = _inputs(spark, data_dir)
    work = run_dir(spark, name)
    staged = stage_batch(batch, f"{work}/stage")
    rows, _ = commit_plan(plan_load(target, staged, mode, KEYS, TARGET_DEFAULTS), f"{work}/target")
    return rows


def insert_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mode i: append every batch row to the target."""
    return _run_mode(spark, data_dir, "i", "load-insert")


def truncate_insert_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mode ti: the batch replaces all target rows (an empty batch changes nothing)."""
    batch, target = _inputs(spark, data_dir)
    if batch.isEmpty():
        return target
    return _run_mode(spark, data_dir, "ti", "load-truncate-insert")


def delete_insert_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mode di: drop every target row of a batch key, then insert the batch."""
    return _run_mode(spark, data_dir, "di", "load-delete-insert")


def upsert_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mode ui: update matched target rows, insert batch rows of new keys."""
    return _run_mode(spark, data_dir, "ui", "load-upsert")


def update_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mode u: update matched target rows, ignore the rest of the batch."""
    return _run_mode(spark, data_dir, "u", "load-update")


def delete_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mode d: drop every target row of a batch key."""
    return _run_mode(spark, data_dir, "d", "load-delete")


def insert_missing_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Insert only the batch rows whose key the target lacks."""
    batch, target = _inputs(spark, data_dir)
    work = run_dir(spark, "load-insert-missing")
    staged = stage_batch(batch, f"{work}/stage")
    rows, _ = commit_plan(plan_insert_missing(target, staged, KEYS, TARGET_DEFAULTS),
                          f"{work}/target")
    return rows


def staged_batch_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land the week's batch in a staging table shaped like the target.

    The staging table has the target's columns, names and types in the
    target's order; columns the feed lacks are NULL.  The target is untouched.
    """
    batch, target = _inputs(spark, data_dir)
    shaped = batch.select(*[
        (F.col(f.name) if f.name in BATCH_COLUMNS else F.lit(None)).cast(f.dataType).alias(f.name)
        for f in target.schema.fields])
    return stage_batch(shaped, f"{run_dir(spark, 'stage-batch')}/stage")


# Reference SQL (DuckDB) for the batch shared by the order-line loads.
WEEK_BATCH_SQL = """
WITH ranked AS (
  SELECT *, row_number() OVER (PARTITION BY order_no, line_no ORDER BY change_seq DESC) AS rn
  FROM src_order_lines
  WHERE changed_tm >= TIMESTAMP '2024-02-01 00:00:00' AND changed_tm < TIMESTAMP '2024-02-08 00:00:00'
)
SELECT order_no, line_no, cust_no, store_cd, item_cd, qty, unit_price, order_status, memo, order_tm
FROM ranked WHERE rn = 1
"""

_B = f"WITH b AS ({WEEK_BATCH_SQL})"
_B_AS_T = ("SELECT order_no, line_no, cust_no, store_cd, item_cd, qty, unit_price, order_status, "
           "memo, order_tm, 'new' AS etl_note, CAST(NULL AS TIMESTAMP) AS dw_load_tm FROM b")
_MATCH = "t.order_no = b.order_no AND t.line_no = b.line_no"
_UPDATED = ("SELECT t.order_no, t.line_no, b.cust_no, b.store_cd, b.item_cd, b.qty, b.unit_price, "
            "b.order_status, b.memo, b.order_tm, t.etl_note, t.dw_load_tm "
            f"FROM dw_order_lines t JOIN b ON {_MATCH}")
_UNMATCHED_T = f"SELECT * FROM dw_order_lines t WHERE NOT EXISTS (SELECT 1 FROM b WHERE {_MATCH})"
_NEW_B = (_B_AS_T + " WHERE NOT EXISTS (SELECT 1 FROM dw_order_lines t WHERE "
          "t.order_no = b.order_no AND t.line_no = b.line_no)")

# Reference SQL (DuckDB) for each mode's new target contents.
LOAD_INSERT_SQL = f"{_B} SELECT * FROM dw_order_lines UNION ALL {_B_AS_T}"
LOAD_TRUNCATE_INSERT_SQL = f"{_B} {_B_AS_T}"
LOAD_DELETE_INSERT_SQL = f"{_B} {_UNMATCHED_T} UNION ALL {_B_AS_T}"
LOAD_UPSERT_SQL = f"{_B} {_UPDATED} UNION ALL {_UNMATCHED_T} UNION ALL {_NEW_B}"
LOAD_UPDATE_SQL = f"{_B} {_UPDATED} UNION ALL {_UNMATCHED_T}"
LOAD_DELETE_SQL = f"{_B} {_UNMATCHED_T}"
LOAD_INSERT_MISSING_SQL = f"{_B} SELECT * FROM dw_order_lines UNION ALL {_NEW_B}"
STAGE_BATCH_SQL = (f"{_B} SELECT order_no, line_no, cust_no, store_cd, item_cd, qty, unit_price, "
                   "order_status, memo, order_tm, CAST(NULL AS VARCHAR) AS etl_note, "
                   "CAST(NULL AS TIMESTAMP) AS dw_load_tm FROM b")
