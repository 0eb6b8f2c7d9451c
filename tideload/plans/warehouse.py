"""Loads over the shared warehouse tables ``orders`` and ``lineitem``.

``dated_order_upsert`` is the smallest end-to-end slice of the library: a
dated extract, renamed and cast to the target's types, upserted on the order
key, with the result totalled per action (kept / updated / inserted).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.times import ntz
from ..operators.loads import plan_load
from ..session import run_dir
from ..sinks.tables import commit_plan, stage_batch
from ..tables import read_table

MONEY = "decimal(18,2)"


def dated_order_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert orders of 1998-1999 (price + 10) into a target of pre-1999 orders.

    Output: one row per action with the number of final rows and the sum of
    their prices.  The plan is one scan of ``orders`` per side, a left join of
    target to batch and an anti join of batch to the target's distinct keys,
    then a hash aggregate on the action marker.
    """
    orders = read_table(spark, data_dir, "orders")
    target = (orders.where(F.col("o_orderdate") < ntz("1999-01-01"))
              .withColumn("o_totalprice", F.col("o_totalprice").cast(MONEY)))
    batch = (orders.where((F.col("o_orderdate") >= ntz("1998-01-01"))
                          & (F.col("o_orderdate") < ntz("2000-01-01")))
             .withColumn("o_totalprice", F.col("o_totalprice").cast(MONEY) + F.lit(10)))
    plan = plan_load(target, batch, "ui", ["o_orderkey"])
    return (plan.marked.groupBy(F.col("_tl_action").alias("action"))
            .agg(F.count(F.lit(1)).alias("rows"),
                 F.sum("o_totalprice").cast("decimal(28,2)").alias("total")))


# Reference SQL (DuckDB) for the per-action totals of the dated order upsert.
DATED_ORDER_UPSERT_SQL = """
WITH t AS (SELECT o_orderkey, CAST(o_totalprice AS DECIMAL(18,2)) AS price
           FROM orders WHERE o_orderdate < TIMESTAMP '1999-01-01'),
     b AS (SELECT o_orderkey, CAST(o_totalprice AS DECIMAL(18,2)) + 10 AS price
           FROM orders WHERE o_orderdate >= TIMESTAMP '1998-01-01' AND o_orderdate < TIMESTAMP '2000-01-01'),
     f AS (SELECT 'updated' AS action, b.price FROM t JOIN b USING (o_orderkey)
           UNION ALL SELECT 'kept', t.price FROM t WHERE o_orderkey NOT IN (SELECT o_orderkey FROM b)
           UNION ALL SELECT 'inserted', b.price FROM b WHERE o_orderkey NOT IN (SELECT o_orderkey FROM t))
SELECT action, count(*) AS rows, CAST(sum(price) AS DECIMAL(28,2)) AS total FROM f GROUP BY action
"""


def lineitem_group_replace(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delete-insert 1997 line items (quantity + 1) into pre-1998 line items.

    (l_orderkey, l_linenumber) is not unique, so whole groups of a key are
    replaced: every target row of a batch key goes, then every batch row is
    inserted.
    """
    items = read_table(spark, data_dir, "lineitem")
    target = items.where(F.col("l_shipdate") < ntz("1998-01-01"))
    batch = (items.where((F.col("l_shipdate") >= ntz("1997-01-01"))
                         & (F.col("l_shipdate") < ntz("1998-01-01")))
             .withColumn("l_quantity", F.col("l_quantity") + F.lit(1)))
    work = run_dir(spark, "lineitem-group-replace")
    staged = stage_batch(batch, f"{work}/stage")
    rows, _ = commit_plan(plan_load(target, staged, "di", ["l_orderkey", "l_linenumber"]),
                          f"{work}/target")
    return rows


# Reference SQL (DuckDB) for the replaced line-item target.
LINEITEM_GROUP_REPLACE_SQL = """
WITH t AS (SELECT * FROM lineitem WHERE l_shipdate < TIMESTAMP '1998-01-01'),
     b AS (SELECT * REPLACE (l_quantity + 1 AS l_quantity) FROM lineitem
           WHERE l_shipdate >= TIMESTAMP '1997-01-01' AND l_shipdate < TIMESTAMP '1998-01-01')
SELECT * FROM t WHERE NOT EXISTS (SELECT 1 FROM b WHERE b.l_orderkey = t.l_orderkey
                                  AND b.l_linenumber = t.l_linenumber)
UNION ALL SELECT * FROM b
"""
