"""End-to-end table-to-table loads: extract, stage, load, audit, save window.

:func:`run_table_job` is the whole life of one run of one job definition:

1. open a RUNNING audit row;
2. bind the window parameters into the stored extract and run it;
3. optionally reduce the batch to the newest version of each key;
4. land the batch in a target-shaped staging folder;
5. apply pre step, load mode and post step as one new target contents,
   written once (an empty batch skips all three);
6. save the window, and then close the audit row with the observed counts; a
   run that fails at any step before is retried over the same window.
"""

from __future__ import annotations

import datetime as dt
import json
from dataclasses import dataclass, field
from typing import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.loads import normalize_mode, plan_load, unchanged_plan
from ..operators.versions import latest_per_key
from ..sinks.tables import drop_folder, stage_counted, write_parquet
from ..sources.sql import sql_extract
from .audit import RunRecorder

Step = Callable[[DataFrame, DataFrame], DataFrame]


@dataclass
class TableJob:
    """One table-to-table job definition."""

    dag_id: str
    task_name: str
    source_table: str
    target_table: str
    source_sql: str
    mode: str = "di"
    keys: list = field(default_factory=list)
    batch_columns: list | None = None
    reduce_keys: list | None = None
    reduce_order: list | None = None
    defaults: dict = field(default_factory=dict)
    pre: Step | None = None
    post: Step | None = None
    drop_stage: bool = False


@dataclass
class RunOutcome:
    status: str
    counts: dict
    target: DataFrame
    error: str | None = None


def _target_shaped(batch: DataFrame, target: DataFrame) -> DataFrame:
    present = {c.lower(): c for c in batch.columns}
    return batch.select(*[(F.col(present[f.name.lower()]) if f.name.lower() in present
                           else F.lit(None)).cast(f.dataType).alias(f.name)
                          for f in target.schema.fields])


def run_table_job(spark: SparkSession, job: TableJob, target: DataFrame, params: dict,
                  work: str, history_path: str, save_window: Callable[[dict], None] | None = None,
                  now: dt.datetime | None = None) -> RunOutcome:
    """Run ``job`` once over ``target``; see the module docstring for the steps.

    Returns the outcome with the new target (the old one on failure).
    """
    mode = normalize_mode(job.mode)
    recorder = RunRecorder(spark, history_path, job.dag_id, job.task_name, job.source_table,
                           job.target_table, mode, params)
    recorder.open(now)
    counts = {"extracted": 0, "staged": 0, "inserted": 0, "updated": 0, "deleted": 0, "affected": 0}
    try:
        batch = sql_extract(spark, job.source_sql, params)
        if job.reduce_keys:
            batch = latest_per_key(batch, job.reduce_keys, job.reduce_order)
        if job.batch_columns:
            batch = batch.select(*job.batch_columns)
        supplied = batch.columns
        staged, rows = stage_counted(_target_shaped(batch, target), f"{work}/stage")
        counts["extracted"] = counts["staged"] = rows
        if counts["staged"] == 0:
            new_target = target
        else:
            before = job.pre(target, staged) if job.pre else target
            reduced = bool(job.reduce_keys) and (
                [k.lower() for k in job.reduce_keys] == [k.lower() for k in job.keys])
            plan = plan_load(before, staged.select(*supplied), mode, job.keys, job.defaults,
                             keys_unique=reduced)
            if job.post:
                new_target = write_parquet(job.post(plan.rows, staged), f"{work}/target")
            else:
                new_target = write_parquet(plan.rows, f"{work}/target")
            counts.update(plan.counts())
        if save_window:
            save_window(params)
    except Exception as exc:
        recorder.close("FAILED", counts, error=f"{type(exc).__name__}: {exc}", now=now)
        return RunOutcome("FAILED", {**counts, "inserted": 0, "updated": 0, "deleted": 0,
                                     "affected": 0}, target, str(exc))
    recorder.close("SUCCESS", counts, now=now)
    if job.drop_stage:
        drop_folder(spark, f"{work}/stage")
    return RunOutcome("SUCCESS", counts, new_target)
