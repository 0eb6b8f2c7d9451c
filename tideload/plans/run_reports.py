"""Reports over the run history (one audit row per job run).

Summaries per group and day, runs stuck in RUNNING, the latest failure per
target, runs whose counts contradict each other, extract volumes far from a
job's usual, duration percentiles, and a model that scores runs by how
likely they are to fail.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.times import ntz, seconds_between
from ..tables import read_table

STUCK_AS_OF = dt.datetime(2024, 4, 1)


def _runs(spark, data_dir) -> DataFrame:
    return read_table(spark, data_dir, "run_history")


def _duration() -> F.Column:
    return seconds_between(F.col("end_tm"), F.col("start_tm"))


def run_history_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Runs and row counts per (dag_id, target_table, run date, status)."""
    def total(c):
        return F.coalesce(F.sum(c), F.lit(0)).cast("bigint")
    return (_runs(spark, data_dir)
            .groupBy("dag_id", "target_table", F.to_date("start_tm").alias("run_date"), "status")
            .agg(F.count(F.lit(1)).alias("runs"), total("extract_row_count").alias("extracted"),
                 total("target_insert_count").alias("inserted"),
                 total("target_update_count").alias("updated"),
                 total("target_delete_count").alias("deleted"),
                 F.avg(F.when(F.col("end_tm").isNotNull(), _duration())).alias("avg_seconds")))


def stuck_runs_report(spark: SparkSession, data_dir: str, as_of: dt.datetime = STUCK_AS_OF) -> DataFrame:
    """Runs still RUNNING, never closed, started more than an hour before ``as_of``."""
    cutoff = as_of - dt.timedelta(hours=1)
    return (_runs(spark, data_dir)
            .where((F.col("status") == "RUNNING") & F.col("end_tm").isNull()
                   & (F.col("start_tm") < ntz(cutoff)))
            .select("run_hist_id", "dag_id", "target_table", "start_tm",
                    (seconds_between(ntz(as_of), F.col("start_tm")) / 3600.0).alias("hours_open")))


def failed_runs_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per (dag_id, target_table) with failures: the latest one and the last success."""
    runs = _runs(spark, data_dir)
    failed = F.col("status") == "FAILED"
    latest = F.max(F.when(failed, F.struct("start_tm", "run_hist_id", "error_message")))
    grouped = runs.groupBy("dag_id", "target_table").agg(
        F.count_if(failed).alias("failures"), latest.alias("f"),
        F.max(F.when(F.col("status") == "SUCCESS", F.col("start_tm"))).alias("last_success_tm"))
    message = F.col("f.error_message")
    first_line = F.regexp_replace(F.regexp_extract(message, r"^([^\r\n]*)", 1), r"^\s+|\s+$", "")
    return (grouped.where(F.col("failures") > 0)
            .select("dag_id", "target_table", F.col("failures").cast("bigint").alias("failures"),
                    F.col("f.run_hist_id").alias("last_failed_id"),
                    F.col("f.start_tm").alias("last_failed_tm"),
                    F.when(message.isNotNull(), first_line).alias("first_line"),
                    F.length(message).cast("bigint").alias("error_chars"), "last_success_tm"))


def _differs(a: F.Column, b: F.Column) -> F.Column:
    return a.isNull() | b.isNull() | (a != b)


def count_consistency_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Successful runs whose recorded counts contradict each other."""
    runs = _runs(spark, data_dir).where(F.col("status") == "SUCCESS")
    parts = F.col("target_insert_count") + F.col("target_update_count") + F.col("target_delete_count")
    export = F.col("load_option") == "FILE"
    checks = F.array(
        F.when(_differs(F.col("target_total_affected_count"), parts), F.lit("sum")),
        F.when(~export & _differs(F.col("stg_load_row_count"), F.col("extract_row_count")), F.lit("stage")),
        F.when(export & _differs(F.col("file_write_row_count"), F.col("extract_row_count")), F.lit("export")))
    return runs.select("run_hist_id", F.explode(F.filter(checks, lambda x: x.isNotNull())).alias("problem"))


def extract_volume_anomalies(spark: SparkSession, data_dir: str, threshold: float = 5.0) -> DataFrame:
    """Runs whose extract count is more than ``threshold`` MADs from the job's median.

    Median and MAD are exact (``percentile`` at 0.5 averages the two middle
    values of an even count).
    """
    job = ["dag_id", "source_table", "target_table"]
    runs = (_runs(spark, data_dir).where((F.col("status") == "SUCCESS")
                                         & F.col("extract_row_count").isNotNull())
            .select("run_hist_id", *job, "extract_row_count"))
    medians = runs.groupBy(*job).agg(F.percentile("extract_row_count", 0.5).alias("median"))
    dev = runs.join(medians, job).withColumn(
        "dev", F.abs(F.col("extract_row_count") - F.col("median")))
    mads = dev.groupBy(*job).agg(F.percentile("dev", 0.5).alias("mad"))
    scored = dev.join(mads, job).withColumn("score", F.col("dev") / F.col("mad"))
    return (scored.where((F.col("mad") > 0) & (F.col("score") > threshold))
            .select("run_hist_id", "dag_id", "extract_row_count", F.col("median").cast("double"),
                    F.col("mad").cast("double"), F.col("score").cast("double")))


def run_duration_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact run count and sketch-based p50 / p95 durations per dag_id.

    ``percentile_approx`` at accuracy 10000 returns a value of the group whose
    rank is within 0.01% of the requested one, in fixed memory per group.
    """
    runs = _runs(spark, data_dir).where(F.col("end_tm").isNotNull()).withColumn("d", _duration())
    return runs.groupBy("dag_id").agg(
        F.count(F.lit(1)).alias("runs"),
        F.percentile_approx("d", 0.5, 10000).cast("double").alias("p50"),
        F.percentile_approx("d", 0.95, 10000).cast("double").alias("p95"))


# Reference SQL (DuckDB) for the run-history reports.
RUN_HISTORY_SUMMARY_SQL = """
SELECT dag_id, target_table, CAST(start_tm AS DATE) AS run_date, status, count(*) AS runs,
       coalesce(sum(extract_row_count), 0), coalesce(sum(target_insert_count), 0),
       coalesce(sum(target_update_count), 0), coalesce(sum(target_delete_count), 0),
       avg(CASE WHEN end_tm IS NOT NULL THEN epoch(end_tm) - epoch(start_tm) END)
FROM run_history GROUP BY ALL
"""
STUCK_RUNS_REPORT_SQL = """
SELECT run_hist_id, dag_id, target_table, start_tm,
       (epoch(TIMESTAMP '2024-04-01 00:00:00') - epoch(start_tm)) / 3600.0
FROM run_history WHERE status = 'RUNNING' AND end_tm IS NULL
  AND start_tm < TIMESTAMP '2024-04-01 00:00:00' - INTERVAL 1 HOUR
"""
COUNT_CONSISTENCY_CHECK_SQL = """
SELECT run_hist_id, 'sum' FROM run_history WHERE status = 'SUCCESS'
  AND (target_total_affected_count IS NULL OR target_insert_count + target_update_count + target_delete_count IS NULL
       OR target_total_affected_count <> target_insert_count + target_update_count + target_delete_count)
UNION ALL SELECT run_hist_id, 'stage' FROM run_history WHERE status = 'SUCCESS' AND load_option <> 'FILE'
  AND (stg_load_row_count IS NULL OR extract_row_count IS NULL OR stg_load_row_count <> extract_row_count)
UNION ALL SELECT run_hist_id, 'export' FROM run_history WHERE status = 'SUCCESS' AND load_option = 'FILE'
  AND (file_write_row_count IS NULL OR extract_row_count IS NULL OR file_write_row_count <> extract_row_count)
"""
FAILED_RUNS_REPORT_SQL = """
WITH f AS (SELECT *, row_number() OVER (PARTITION BY dag_id, target_table ORDER BY start_tm DESC, run_hist_id DESC) rn,
                  count(*) OVER (PARTITION BY dag_id, target_table) AS failures
           FROM run_history WHERE status = 'FAILED'),
     s AS (SELECT dag_id, target_table, max(start_tm) AS last_success_tm FROM run_history WHERE status = 'SUCCESS' GROUP BY ALL)
SELECT f.dag_id, f.target_table, f.failures, f.run_hist_id, f.start_tm,
       trim(regexp_extract(f.error_message, '^([^\\r\\n]*)', 1), ' ' || chr(9) || chr(10) || chr(13)),
       length(f.error_message), s.last_success_tm
FROM f LEFT JOIN s ON s.dag_id = f.dag_id AND s.target_table = f.target_table WHERE rn = 1
"""
EXTRACT_VOLUME_ANOMALIES_SQL = """
WITH r AS (SELECT * FROM run_history WHERE status = 'SUCCESS' AND extract_row_count IS NOT NULL),
     m AS (SELECT dag_id, source_table, target_table, median(extract_row_count) AS med FROM r GROUP BY ALL),
     d AS (SELECT r.*, m.med, abs(r.extract_row_count - m.med) AS dev FROM r JOIN m USING (dag_id, source_table, target_table)),
     a AS (SELECT dag_id, source_table, target_table, median(dev) AS mad FROM d GROUP BY ALL)
SELECT run_hist_id, dag_id, extract_row_count, CAST(med AS DOUBLE), CAST(mad AS DOUBLE), dev / mad
FROM d JOIN a USING (dag_id, source_table, target_table) WHERE mad > 0 AND dev / mad > 5
"""
