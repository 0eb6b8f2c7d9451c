"""Window parameters of the jobs: seeding, advancing, history and checks.

A job's ``input_param`` is a JSON object of tokens.  Seven tokens describe its
time window; ``$$P_START_TM`` / ``$$P_END_TM`` (``YYYYMMDDHHMMSS``) bound a
half-open window, the others are dates (``YYYYMMDD``) from the calendar of the
run's day.  Every window move is appended to ``param_history`` as the new
(``tobe_param``) and previous (``asis_param``) values.
"""

from __future__ import annotations

import datetime as dt
import json

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType, TimestampNTZType

from ..functions import calendar as cal
from ..functions.times import COMPACT_TS, ntz, parse_compact_ts, seconds_between
from ..operators.versions import copy_newest_value
from ..session import run_dir
from ..tables import read_table

# The seven tokens of a job's time window, in the order they are listed.
WINDOW_TOKENS = ["$$P_BASE_DT", "$$P_START_DT", "$$P_END_DT", "$$P_START_TM", "$$P_END_TM",
                 "$$P_BEF_MAX_DT", "$$P_MAX_DT"]
WINDOW_COLUMNS = ["p_base_dt", "p_start_dt", "p_end_dt", "p_start_tm", "p_end_tm",
                  "p_bef_max_dt", "p_max_dt"]
AS_OF = dt.datetime(2024, 3, 1, 0, 5, 0)

PARAM_HISTORY_SCHEMA = StructType([
    StructField("dag_id", StringType()), StructField("task_name", StringType()),
    StructField("tobe_param", StringType()), StructField("asis_param", StringType()),
    StructField("created_tm", TimestampNTZType()), StructField("create_user_id", StringType()),
])


def live(jobs: DataFrame) -> DataFrame:
    """Live job rows: enable_yn 'Y' and disable_dt '20991231', compared exactly."""
    return jobs.where((F.col("enable_yn") == "Y") & (F.col("disable_dt") == "20991231"))


def _param_map(col: str = "input_param"):
    return F.from_json(F.col(col), "map<string,string>")


def window_values(as_of: dt.datetime, start_tm=None) -> list:
    """The seven window columns for a run at ``as_of``.

    ``start_tm`` is the previous window end (a column); NULL seeds the window
    at yesterday midnight.
    """
    day = F.to_date(ntz(as_of))
    yday = cal.yesterday(day)
    seeded = F.concat(yday, F.lit("000000"))
    start = seeded if start_tm is None else F.coalesce(start_tm, seeded)
    return [yday.alias("p_base_dt"), yday.alias("p_start_dt"), yday.alias("p_end_dt"),
            start.alias("p_start_tm"),
            F.date_format(ntz(as_of), COMPACT_TS).alias("p_end_tm"),
            cal.bef_max_day(day).alias("p_bef_max_dt"), cal.max_day(day).alias("p_max_dt")]


def window_json(extra: str | None = None):
    """The new input_param: the seven tokens, then the kept extra tokens."""
    entries = F.map_from_arrays(F.array(*[F.lit(t) for t in WINDOW_TOKENS]),
                                F.array(*[F.col(c) for c in WINDOW_COLUMNS]))
    if extra is not None:
        entries = F.map_concat(entries, F.from_json(F.col(extra), "map<string,string>"))
    return F.to_json(entries)


def append_param_history(spark: SparkSession, rows: DataFrame, history_path: str,
                         as_of: dt.datetime, user: str = "tideload") -> None:
    """Append (dag_id, task_name, tobe_param, asis_param) rows to the history."""
    rows.select("dag_id", "task_name", "tobe_param", "asis_param",
                ntz(as_of).alias("created_tm"), F.lit(user).alias("create_user_id")) \
        .write.mode("append").parquet(history_path)


def seed_windows_for(jobs: DataFrame, as_of: dt.datetime) -> DataFrame:
    """First windows of live jobs without parameters: yesterday 00:00 to now."""
    blank = F.col("input_param").isNull() | (F.trim(F.col("input_param")) == "")
    return live(jobs).where(blank).select("job_id", "dag_id", "task_name", "input_param",
                                          *window_values(as_of))


def seed_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seed first windows for live jobs without parameters, recording them."""
    seeded = seed_windows_for(read_table(spark, data_dir, "job_defs"), AS_OF)
    work = run_dir(spark, "seed-windows")
    seeded.write.parquet(f"{work}/seeded")
    seeded = spark.read.parquet(f"{work}/seeded")
    append_param_history(spark, seeded.select("dag_id", "task_name",
                                              window_json().alias("tobe_param"),
                                              F.col("input_param").alias("asis_param")),
                         f"{work}/param_history", AS_OF)
    return seeded.select("job_id", *WINDOW_COLUMNS)


def advance_windows_for(jobs: DataFrame, as_of: dt.datetime) -> DataFrame:
    """Every live job's next window: from its previous end (or seeded) to now.

    Tokens other than the seven are kept in ``extra`` (JSON, keys sorted).
    """
    params = _param_map()
    old_end = params.getItem("$$P_END_TM")
    old_end = F.when(F.trim(old_end) != "", old_end)
    others = F.map_filter(F.coalesce(params, F.create_map().cast("map<string,string>")),
                          lambda k, v: ~k.isin(*WINDOW_TOKENS))
    extra = F.to_json(F.map_from_entries(F.array_sort(F.map_entries(others))))
    return live(jobs).select("job_id", "dag_id", "task_name", "input_param",
                             *window_values(as_of, old_end), extra.alias("extra"))


def advance_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Move every live job's window forward to now, recording old and new values.

    The new parameters are appended to the history; saving them into the job
    definitions is left to the load that uses the window, after it succeeds.
    """
    moved = advance_windows_for(read_table(spark, data_dir, "job_defs"), AS_OF)
    work = run_dir(spark, "advance-windows")
    moved.write.parquet(f"{work}/moved")
    moved = spark.read.parquet(f"{work}/moved")
    append_param_history(spark, moved.select("dag_id", "task_name",
                                             window_json("extra").alias("tobe_param"),
                                             F.col("input_param").alias("asis_param")),
                         f"{work}/param_history", AS_OF)
    return moved.select("job_id", *WINDOW_COLUMNS, "extra")


def business_calendar(spark: SparkSession, data_dir: str,
                      start: str = "2023-12-01", end: str = "2024-04-30") -> DataFrame:
    """The generated calendar of ``[start, end]`` beside the stored one.

    ``stored`` is true when the stored calendar has the day with the same
    three values; a missing or different day is false.
    """
    days = spark.range(1).select(F.explode(F.sequence(F.to_date(F.lit(start)),
                                                      F.to_date(F.lit(end)))).alias("d"))
    generated = days.select(*cal.calendar_columns(F.col("d")))
    stored = read_table(spark, data_dir, "etl_calendar").select(
        "today_dt", F.col("yesterday_dt").alias("s_y"), F.col("bef_max_day").alias("s_b"),
        F.col("max_day").alias("s_m")).dropDuplicates(["today_dt"])
    same = ((F.col("yesterday_dt") == F.col("s_y")) & (F.col("bef_max_day") == F.col("s_b"))
            & (F.col("max_day") == F.col("s_m")))
    return (generated.join(stored, "today_dt", "left")
            .select("today_dt", "yesterday_dt", "bef_max_day", "max_day",
                    F.coalesce(same, F.lit(False)).alias("stored")))


def latest_param_per_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Copy each job's newest stored window parameters into its definition."""
    jobs = read_table(spark, data_dir, "job_defs")
    history = read_table(spark, data_dir, "param_history")
    copied = copy_newest_value(jobs.select("job_id", "dag_id", "task_name", "input_param"),
                               history, ["dag_id", "task_name"], "tobe_param", ["created_tm"],
                               "input_param")
    return copied.select("job_id", "input_param", "changed")


def window_continuity_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gaps, overlaps and NULL entries between consecutive stored windows of a job."""
    history = read_table(spark, data_dir, "param_history").distinct()
    params = _param_map("tobe_param")
    entries = history.select("dag_id", "task_name", "created_tm", "tobe_param",
                             parse_compact_ts(params.getItem("$$P_START_TM")).alias("start_tm"),
                             parse_compact_ts(params.getItem("$$P_END_TM")).alias("end_tm"))
    nulls = entries.where(F.col("tobe_param").isNull()).select(
        "dag_id", "task_name", "created_tm", F.lit("null_param").alias("kind"),
        F.lit(None).cast("timestamp_ntz").alias("prev_end_tm"),
        F.lit(None).cast("timestamp_ntz").alias("start_tm"), F.lit(None).cast("bigint").alias("seconds"))
    order = Window.partitionBy("dag_id", "task_name").orderBy("created_tm", "tobe_param")
    paired = (entries.where(F.col("tobe_param").isNotNull())
              .withColumn("prev_end_tm", F.lag("end_tm").over(order)))
    kind = (F.when(F.col("start_tm") > F.col("prev_end_tm"), "gap")
            .when(F.col("start_tm") < F.col("prev_end_tm"), "overlap"))
    breaks = paired.withColumn("kind", kind).where(F.col("kind").isNotNull()).select(
        "dag_id", "task_name", "created_tm", "kind", "prev_end_tm", "start_tm",
        F.abs(seconds_between(F.col("start_tm"), F.col("prev_end_tm"))).cast("bigint").alias("seconds"))
    return breaks.unionByName(nulls)


def missed_window_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Time ranges of failed runs that no successful run of the same job covered.

    Per (dag_id, source_table, target_table): the union of FAILED windows
    minus the union of SUCCESS windows, as maximal intervals.  Computed as a
    sweep: window bounds become +1 / -1 events, a running sum per job tells
    which elementary segments are covered by failures only, and adjacent such
    segments merge into one interval.
    """
    runs = read_table(spark, data_dir, "run_history").where(F.col("status").isin("FAILED", "SUCCESS"))
    params = _param_map()
    windows = runs.select(
        "dag_id", "source_table", "target_table", "status",
        parse_compact_ts(params.getItem("$$P_START_TM")).alias("s"),
        parse_compact_ts(params.getItem("$$P_END_TM")).alias("e")) \
        .where(F.col("s").isNotNull() & F.col("e").isNotNull() & (F.col("s") < F.col("e")))
    group = ["dag_id", "source_table", "target_table"]
    failed = (F.col("status") == "FAILED").cast("int")
    ok = (F.col("status") == "SUCCESS").cast("int")
    events = windows.select(*group, F.col("s").alias("t"), failed.alias("df"), ok.alias("ds")) \
        .unionByName(windows.select(*group, F.col("e").alias("t"), (-failed).alias("df"), (-ok).alias("ds")))
    points = events.groupBy(*group, "t").agg(F.sum("df").alias("df"), F.sum("ds").alias("ds"))
    order = Window.partitionBy(*group).orderBy("t")
    running = order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    segs = (points.withColumn("f", F.sum("df").over(running)).withColumn("c", F.sum("ds").over(running))
            .withColumn("next_t", F.lead("t").over(order))
            .withColumn("open", (F.col("f") > 0) & (F.col("c") == 0) & F.col("next_t").isNotNull()))
    segs = segs.withColumn("starts", F.col("open") & ~F.coalesce(F.lag("open").over(order), F.lit(False)))
    segs = segs.withColumn("island", F.sum(F.col("starts").cast("int")).over(running))
    return (segs.where("open").groupBy(*group, "island")
            .agg(F.min("t").alias("start_tm"), F.max("next_t").alias("end_tm"))
            .select(*group, "start_tm", "end_tm"))


# Reference SQL (DuckDB) for the calendar and parameter reports.
BUSINESS_CALENDAR_SQL = """
WITH g AS (SELECT d::DATE AS d FROM generate_series(DATE '2023-12-01', DATE '2024-04-30', INTERVAL 1 DAY) t(d)),
     c AS (SELECT strftime(d, '%Y%m%d') AS today_dt, strftime(d - 1, '%Y%m%d') AS yesterday_dt,
                  strftime(last_day(d - INTERVAL 1 MONTH), '%Y%m%d') AS bef_max_day,
                  strftime(last_day(d), '%Y%m%d') AS max_day FROM g)
SELECT c.*, EXISTS (SELECT 1 FROM etl_calendar s WHERE s.today_dt = c.today_dt AND s.yesterday_dt = c.yesterday_dt
                    AND s.bef_max_day = c.bef_max_day AND s.max_day = c.max_day) AS stored FROM c
"""
LATEST_PARAM_PER_JOB_SQL = """
WITH h AS (SELECT dag_id, task_name, tobe_param, row_number() OVER (PARTITION BY dag_id, task_name
             ORDER BY created_tm DESC, tobe_param DESC) AS rn FROM param_history WHERE tobe_param IS NOT NULL)
SELECT j.job_id, coalesce(h.tobe_param, j.input_param) AS input_param,
       coalesce(h.tobe_param IS NOT NULL AND (j.input_param IS NULL OR h.tobe_param <> j.input_param), false) AS changed
FROM job_defs j LEFT JOIN h ON h.dag_id = j.dag_id AND h.task_name = j.task_name AND h.rn = 1
"""
SEED_WINDOWS_SQL = """
SELECT job_id, '20240229' AS p_base_dt, '20240229' AS p_start_dt, '20240229' AS p_end_dt,
       '20240229000000' AS p_start_tm, '20240301000500' AS p_end_tm, '20240229' AS p_bef_max_dt,
       '20240331' AS p_max_dt
FROM job_defs WHERE enable_yn = 'Y' AND disable_dt = '20991231' AND (input_param IS NULL OR trim(input_param) = '')
"""
