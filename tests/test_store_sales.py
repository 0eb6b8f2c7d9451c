"""The sales mart after a refresh equals one built anew, and only touched dates are written."""

from __future__ import annotations

import glob
import os

from tests.compare import assert_same_rows
from tideload.operators.loads import plan_load
from tideload.plans import store_sales
from tideload.sinks.tables import commit_plan, stage_batch

LINES = "order_no string, line_no int, store_cd string, qty int, unit_price decimal(18,2), order_tm timestamp_ntz"


def test_refreshed_mart_equals_a_new_one(spark, data_dir):
    assert_same_rows(store_sales.store_daily_refresh(spark, data_dir), store_sales.STORE_DAILY_REFRESH_SQL, data_dir)


def _lines(spark, rows):
    values = ", ".join(f"({row})" for row in rows)
    names = [part.split()[0] for part in LINES.replace("(18,2)", "").split(", ")]
    casts = [f"CAST({n} AS {k.split(' ', 1)[1]}) AS {n}" for n, k in zip(names, LINES.split(", "))]
    return spark.sql(f"SELECT {', '.join(casts)} FROM VALUES {values} AS t({', '.join(names)})")


def _files(path):
    return {day: sorted(os.listdir(day)) for day in glob.glob(f"{path}/order_dt=*")}


def test_only_touched_dates_are_written(spark, tmp_path):
    target = _lines(spark, ["'a', 1, 's1', 2, 1.50, '2024-01-01 08:00:00'", "'a', 2, 's2', 1, 1.00, '2024-01-01 09:00:00'",
                            "'b', 1, 's1', 1, 5.00, '2024-01-02 08:00:00'", "'c', 1, NULL, NULL, 5.00, NULL",
                            "'d', 1, 's3', 4, 2.00, '2024-01-03 08:00:00'", "'e', NULL, 's3', 1, 2.00, '2024-01-04 08:00:00'"])
    # One line moves to another day and leaves its own empty, one changes, one is new; a NULL key matches nothing.
    batch = _lines(spark, ["'b', 1, 's1', 1, 5.00, '2024-01-01 08:00:00'", "'c', 1, NULL, 3, 5.00, NULL",
                           "'f', 1, 's9', 1, 9.00, '2024-01-05 08:00:00'", "'e', NULL, 's3', 1, 1.00, '2024-01-05 08:00:00'"])
    mart = f"{tmp_path}/mart"
    store_sales.build_mart(target, mart)
    before = _files(mart)
    touched = stage_batch(store_sales.touched_store_days(target, batch, ["order_no", "line_no"]), f"{tmp_path}/touched")
    loaded, _ = commit_plan(plan_load(target, batch, "ui", ["order_no", "line_no"]), f"{tmp_path}/target")
    for _ in range(2):  # a repeated refresh changes nothing
        store_sales.refresh_mart(loaded, touched, mart)
        got = {(r.store_cd, str(r.order_dt), r.line_cnt, str(r.amount)) for r in store_sales.read_mart(spark, mart).collect()}
        assert got == {("s1", "2024-01-01", 2, "8.00"), ("s2", "2024-01-01", 1, "1.00"), (None, "None", 1, "15.00"), ("s3", "2024-01-03", 1, "8.00"),
                       ("s3", "2024-01-04", 1, "2.00"), ("s9", "2024-01-05", 1, "9.00"), ("s3", "2024-01-05", 1, "1.00")}
    after = _files(mart)
    kept = {day[-10:] for day in before if before[day] == after[day]}
    assert kept == {"2024-01-03", "2024-01-04"}
