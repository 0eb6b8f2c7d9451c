"""Reports and reductions over the order-line change feed.

The feed ``src_order_lines`` holds one row per captured row version of the
source table; exact re-deliveries share their ``change_seq``.  These jobs find
each key's newest version, compare the source with the target, screen a batch
before loading, and profile the feed for skew and lateness.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from ..functions.times import in_window, seconds_between
from ..operators.keys import key_problems
from ..operators.versions import latest_per_key
from ..session import run_dir
from ..sinks.tables import stage_batch
from ..sources.sql import sql_extract
from ..tables import read_table
from .order_lines import KEYS, WEEK_END, WEEK_START

COMPARED = ["cust_no", "store_cd", "item_cd", "qty", "unit_price", "order_status", "memo",
            "order_tm"]


def _feed(spark, data_dir) -> DataFrame:
    return read_table(spark, data_dir, "src_order_lines")


def newest_versions(feed: DataFrame) -> DataFrame:
    """Each key's newest version: largest changed_tm, then largest change_seq."""
    return latest_per_key(feed, KEYS, ["changed_tm", "change_seq"])


def latest_change_per_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """The newest version of every (order_no, line_no); delete versions kept."""
    return newest_versions(_feed(spark, data_dir))


def source_target_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count keys missing from, extra in, different in and repeated in the target.

    The source state is each key's newest version unless that is a delete.
    """
    state = newest_versions(_feed(spark, data_dir)).where(F.col("deleted_yn") != "Y")
    state = state.select(*KEYS, *[F.col(c).alias(f"s_{c}") for c in COMPARED])
    target = read_table(spark, data_dir, "dw_order_lines")
    keyed = target.where(F.col("order_no").isNotNull() & F.col("line_no").isNotNull())
    null_keyed = target.where(F.col("order_no").isNull() | F.col("line_no").isNull())

    per_key = keyed.groupBy(*KEYS).agg(F.count(F.lit(1)).alias("n"))
    differs = F.lit(False)
    for c in COMPARED:
        differs = differs | ~F.col(c).eqNullSafe(F.col(f"s_{c}"))
    compared = (keyed.join(state, KEYS).groupBy(*KEYS)
                .agg(F.max(differs.cast("int")).alias("d")))
    classified = (state.select(*KEYS, F.lit(True).alias("in_source"))
                  .join(per_key, KEYS, "full_outer").join(compared, KEYS, "left"))
    category = (F.when(F.col("n").isNull(), "missing_in_target")
                .when(F.col("in_source").isNull(), "extra_in_target")
                .when(F.col("d") == 1, "different").otherwise("same"))
    weight = F.when(category == "extra_in_target", F.col("n")).otherwise(F.lit(1))
    counted = classified.groupBy(category.alias("category")).agg(F.sum(weight).alias("rows"))
    dup = per_key.where(F.col("n") > 1).agg(F.count(F.lit(1)).alias("rows")) \
        .select(F.lit("duplicate_target_keys").alias("category"), "rows")
    nulls = null_keyed.agg(F.count(F.lit(1)).alias("rows")) \
        .select(F.lit("extra_in_target").alias("category"), "rows")
    cats = spark.createDataFrame([(c,) for c in ("missing_in_target", "extra_in_target",
                                                 "different", "same", "duplicate_target_keys")],
                                 "category string")
    totals = counted.unionByName(dup).unionByName(nulls).groupBy("category") \
        .agg(F.sum("rows").alias("rows"))
    return (cats.join(totals, "category", "left")
            .select("category", F.coalesce(F.col("rows"), F.lit(0)).cast("bigint").alias("rows")))


def batch_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the week's batch into loadable rows and quarantined rows.

    A row's reason is the first that applies: a NULL key part, a missing
    required value (cust_no, qty, unit_price; cust_no of only spaces), or a
    key that another remaining row also holds.  Loadable rows (NULL reason)
    go to a staging table and the others to a quarantine table.
    """
    batch = (_feed(spark, data_dir).where(in_window("changed_tm", WEEK_START, WEEK_END))
             .dropDuplicates(["change_seq"])
             .select("change_seq", *KEYS, "cust_no", "qty", "unit_price"))
    null_key = F.col("order_no").isNull() | F.col("line_no").isNull()
    blank = (F.col("cust_no").isNull() | (F.trim(F.col("cust_no")) == "")
             | F.col("qty").isNull() | F.col("unit_price").isNull())
    first = batch.withColumn("reason", F.when(null_key, "null_key").when(blank, "blank_required")
                             .otherwise(F.lit(None).cast(StringType())))
    repeats = (first.where(F.col("reason").isNull()).groupBy(*KEYS)
               .agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") > 1))
    screened = (first.join(repeats, KEYS, "left")
                .withColumn("reason", F.when(F.col("reason").isNull() & F.col("_n").isNotNull(),
                                             "duplicate_key").otherwise(F.col("reason")))
                .select("change_seq", *KEYS, "cust_no", "qty", "unit_price", "reason"))
    work = run_dir(spark, "batch-quarantine")
    fit = stage_batch(screened.where(F.col("reason").isNull()), f"{work}/stage")
    return fit.unionByName(stage_batch(screened.where(F.col("reason").isNotNull()), f"{work}/quarantine"))


def check_target_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Key violations of the order-line target as a batch: repeats, NULL parts, blanks."""
    target = read_table(spark, data_dir, "dw_order_lines")
    return key_problems(target, " ORDER_NO, line_no ", required=["cust_no"])


def strip_feed_crlf(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every feed row with CR LF pairs removed from its text values."""
    from ..operators.columns import strip_crlf
    return strip_crlf(_feed(spark, data_dir))


def heavy_hitter_keys(spark: SparkSession, data_dir: str, share: float = 0.01) -> DataFrame:
    """Customers holding at least ``share`` of the feed's non-NULL cust_no rows.

    Counts are exact: a partial (map-side) count per customer, one shuffle of
    at most one row per customer per partition, and a filter against the
    total, a scalar counted first from the parquet scan.
    """
    rows = _feed(spark, data_dir).where(F.col("cust_no").isNotNull())
    total = rows.count()
    counts = rows.groupBy("cust_no").agg(F.count(F.lit(1)).alias("rows"))
    return (counts.where(F.col("rows") >= F.lit(total * share))
            .select("cust_no", F.col("rows").cast("bigint").alias("rows")))


def approx_distinct_keys_per_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct (order_no, line_no) with a version on each change date.

    HyperLogLog++ at 1% relative standard deviation: one fixed-size sketch
    per day, merged map-side, whatever the number of keys.
    """
    feed = _feed(spark, data_dir)
    return (feed.groupBy(F.to_date("changed_tm").alias("change_date"))
            .agg(F.approx_count_distinct(F.xxhash64("order_no", "line_no"), 0.01)
                 .cast("bigint").alias("keys")))


def late_row_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Versions a 6-hourly poll missed: visible only after their window closed."""
    feed = (_feed(spark, data_dir)
            .where(in_window("changed_tm", "2024-01-01 00:00:00", "2024-04-01 00:00:00"))
            .dropDuplicates(["change_seq"]))
    windowed = feed.withColumn("window_end", F.window("changed_tm", "6 hours").end)
    return (windowed.where(F.col("commit_tm") >= F.col("window_end"))
            .select("change_seq", *KEYS, "changed_tm", "commit_tm", "window_end",
                    seconds_between(F.col("commit_tm"), F.col("window_end")).alias("late_seconds")))


# The stored extract of the parameterised window query, with its parameters.
WINDOW_EXTRACT_SQL = ("SELECT * FROM src_order_lines WHERE changed_tm >= to_timestamp('$$P_START_TM', "
                      "'yyyyMMddHHmmss') AND changed_tm < to_timestamp('$$P_END_TM', 'yyyyMMddHHmmss')")
WINDOW_EXTRACT_PARAMS = {"$$P_START": "X", "$$P_START_TM": "20240201000000",
                         "$$P_END_TM": "20240208000000"}


def parameterised_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the stored window extract after binding its tokens."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    read_table(spark, data_dir, "src_order_lines").createOrReplaceTempView("src_order_lines")
    return sql_extract(spark, WINDOW_EXTRACT_SQL, WINDOW_EXTRACT_PARAMS)


# Reference SQL (DuckDB) for the feed reports.
LATEST_CHANGE_PER_KEY_SQL = """
SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY order_no, line_no
  ORDER BY changed_tm DESC, change_seq DESC) AS rn FROM src_order_lines) WHERE rn = 1
"""
SQL_EXTRACT_WITH_PARAMS_SQL = """
SELECT * FROM src_order_lines WHERE changed_tm >= TIMESTAMP '2024-02-01 00:00:00'
  AND changed_tm < TIMESTAMP '2024-02-08 00:00:00'
"""
STRIP_CRLF_SQL = """
SELECT change_seq, replace(order_no, chr(13) || chr(10), '') AS order_no, line_no,
  replace(cust_no, chr(13) || chr(10), ''), replace(store_cd, chr(13) || chr(10), ''),
  replace(item_cd, chr(13) || chr(10), ''), qty, unit_price,
  replace(order_status, chr(13) || chr(10), ''), replace(memo, chr(13) || chr(10), ''),
  replace(deleted_yn, chr(13) || chr(10), ''), order_tm, changed_tm, commit_tm
FROM src_order_lines
"""
LATE_ROW_AUDIT_SQL = """
WITH f AS (SELECT DISTINCT ON (change_seq) * FROM src_order_lines
           WHERE changed_tm >= TIMESTAMP '2024-01-01' AND changed_tm < TIMESTAMP '2024-04-01'),
     w AS (SELECT *, time_bucket(INTERVAL 6 HOUR, changed_tm) + INTERVAL 6 HOUR AS window_end FROM f)
SELECT change_seq, order_no, line_no, changed_tm, commit_tm, window_end,
       epoch(commit_tm) - epoch(window_end) AS late_seconds
FROM w WHERE commit_tm >= window_end
"""
CHECK_KEYS_SQL = """
SELECT 'duplicate' AS problem, order_no, line_no, count(*) AS rows FROM dw_order_lines
  WHERE order_no IS NOT NULL AND line_no IS NOT NULL GROUP BY order_no, line_no HAVING count(*) > 1
UNION ALL
SELECT 'null_key', order_no, line_no, count(*) FROM dw_order_lines
  WHERE order_no IS NULL OR line_no IS NULL GROUP BY order_no, line_no
UNION ALL
SELECT 'blank_required', order_no, line_no, count(*) FROM dw_order_lines
  WHERE cust_no IS NULL OR trim(cust_no, ' ') = '' GROUP BY order_no, line_no
"""
BATCH_QUARANTINE_SQL = """
WITH b AS (SELECT DISTINCT ON (change_seq) change_seq, order_no, line_no, cust_no, qty, unit_price
           FROM src_order_lines WHERE changed_tm >= TIMESTAMP '2024-02-01' AND changed_tm < TIMESTAMP '2024-02-08'),
     r AS (SELECT *, CASE WHEN order_no IS NULL OR line_no IS NULL THEN 'null_key'
                          WHEN cust_no IS NULL OR trim(cust_no, ' ') = '' OR qty IS NULL OR unit_price IS NULL
                          THEN 'blank_required' END AS reason FROM b)
SELECT change_seq, order_no, line_no, cust_no, qty, unit_price,
       CASE WHEN reason IS NULL AND count(*) FILTER (WHERE reason IS NULL)
                 OVER (PARTITION BY order_no, line_no) > 1 THEN 'duplicate_key' ELSE reason END
FROM r
"""
HEAVY_HITTER_KEYS_SQL = """
WITH c AS (SELECT cust_no, count(*) AS rows FROM src_order_lines WHERE cust_no IS NOT NULL GROUP BY cust_no)
SELECT cust_no, rows FROM c WHERE rows >= 0.01 * (SELECT sum(rows) FROM c)
"""
SOURCE_TARGET_RECONCILIATION_SQL = """
WITH s AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY order_no, line_no
             ORDER BY changed_tm DESC, change_seq DESC) AS rn FROM src_order_lines) WHERE rn = 1 AND deleted_yn <> 'Y'),
     t AS (SELECT * FROM dw_order_lines),
     k AS (SELECT order_no, line_no, count(*) AS n FROM t WHERE order_no IS NOT NULL AND line_no IS NOT NULL
           GROUP BY ALL),
     d AS (SELECT s.order_no, s.line_no, max(CASE WHEN t.cust_no IS DISTINCT FROM s.cust_no
             OR t.store_cd IS DISTINCT FROM s.store_cd OR t.item_cd IS DISTINCT FROM s.item_cd
             OR t.qty IS DISTINCT FROM s.qty OR t.unit_price IS DISTINCT FROM s.unit_price
             OR t.order_status IS DISTINCT FROM s.order_status OR t.memo IS DISTINCT FROM s.memo
             OR t.order_tm IS DISTINCT FROM s.order_tm THEN 1 ELSE 0 END) AS diff
           FROM s JOIN t ON s.order_no = t.order_no AND s.line_no = t.line_no GROUP BY ALL)
SELECT 'missing_in_target', count(*) FROM s WHERE NOT EXISTS (SELECT 1 FROM k WHERE k.order_no = s.order_no AND k.line_no = s.line_no)
UNION ALL SELECT 'extra_in_target', count(*) FROM t WHERE order_no IS NULL OR line_no IS NULL
  OR NOT EXISTS (SELECT 1 FROM s WHERE s.order_no = t.order_no AND s.line_no = t.line_no)
UNION ALL SELECT 'different', count(*) FROM d WHERE diff = 1
UNION ALL SELECT 'same', count(*) FROM d WHERE diff = 0
UNION ALL SELECT 'duplicate_target_keys', count(*) FROM k WHERE n > 1
"""
