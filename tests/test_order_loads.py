"""Load modes against reference SQL, plus the laws each mode must keep."""

from __future__ import annotations

import pytest
from pyspark.sql import Row

from tests.compare import assert_same_rows
from tideload.operators.loads import LoadError, plan_load
from tideload.plans import order_lines as ol
from tideload.plans import warehouse


def test_dated_order_upsert_totals(spark, small_dir):
    got = {r.action: (r.rows, str(r.total)) for r in warehouse.dated_order_upsert(spark, small_dir).collect()}
    assert got == {"inserted": (236, "57833657.73"), "kept": (679, "167861561.47"),
                   "updated": (246, "61815711.56")}


def test_dated_order_upsert_sql(spark, data_dir):
    assert_same_rows(warehouse.dated_order_upsert(spark, data_dir), warehouse.DATED_ORDER_UPSERT_SQL, data_dir)


@pytest.mark.parametrize("job,sql", [
    (ol.insert_job, ol.LOAD_INSERT_SQL),
    (ol.truncate_insert_job, ol.LOAD_TRUNCATE_INSERT_SQL),
    (ol.delete_insert_job, ol.LOAD_DELETE_INSERT_SQL),
    (ol.upsert_job, ol.LOAD_UPSERT_SQL),
    (ol.update_job, ol.LOAD_UPDATE_SQL),
    (ol.delete_job, ol.LOAD_DELETE_SQL),
    (ol.insert_missing_job, ol.LOAD_INSERT_MISSING_SQL),
    (ol.staged_batch_job, ol.STAGE_BATCH_SQL),
])
def test_order_line_modes(spark, data_dir, job, sql):
    assert_same_rows(job(spark, data_dir), sql, data_dir)


def test_lineitem_group_replace(spark, data_dir):
    assert_same_rows(warehouse.lineitem_group_replace(spark, data_dir),
                     warehouse.LINEITEM_GROUP_REPLACE_SQL, data_dir)


def _small(spark):
    target = spark.createDataFrame([(1, "a", "x"), (2, "b", "y"), (3, "c", "z")],
                                   "id int, name string, note string")
    batch = spark.createDataFrame([(2, "B"), (3, None), (4, "D")], "id int, name string")
    return target, batch


@pytest.mark.parametrize("mode,rows,counts", [
    ("i", [(1, "a", "x"), (2, "b", "y"), (3, "c", "z"), (2, "B", "new"), (3, None, "new"), (4, "D", "new")], (3, 0, 0)),
    ("ti", [(2, "B", "new"), (3, None, "new"), (4, "D", "new")], (3, 0, 0)),
    ("di", [(1, "a", "x"), (2, "B", "new"), (3, None, "new"), (4, "D", "new")], (3, 0, 2)),
    ("ui", [(1, "a", "x"), (2, "B", "y"), (3, None, "z"), (4, "D", "new")], (1, 2, 0)),
    ("u", [(1, "a", "x"), (2, "B", "y"), (3, None, "z")], (0, 2, 0)),
    ("d", [(1, "a", "x")], (0, 0, 2)),
])
def test_modes_on_small_tables(spark, mode, rows, counts):
    target, batch = _small(spark)
    plan = plan_load(target, batch, mode, "id", {"note": "new"})
    got = sorted((tuple(r) for r in plan.rows.collect()), key=str)
    assert got == sorted(rows, key=str)
    c = plan.counts()
    assert (c["inserted"], c["updated"], c["deleted"]) == counts


def test_null_keys_never_match(spark):
    target = spark.createDataFrame([(None, "t"), (1, "t")], "id int, v string")
    batch = spark.createDataFrame([(None, "b"), (1, "b")], "id int, v string")
    rows = sorted((tuple(r) for r in plan_load(target, batch, "ui", ["id"]).rows.collect()), key=str)
    assert rows == sorted([(None, "t"), (1, "b"), (None, "b")], key=str)


def test_repeated_batch_key_fails_upsert(spark):
    target, _ = _small(spark)
    batch = spark.createDataFrame([(2, "B"), (2, "C")], "id int, name string")
    for mode in ("ui", "u"):
        with pytest.raises(LoadError):
            plan_load(target, batch, mode, ["id"])
    # delete-insert allows repeated batch keys and inserts every copy
    assert plan_load(target, batch, "di", ["id"]).rows.count() == 4


def test_keyed_mode_needs_keys(spark):
    target, batch = _small(spark)
    with pytest.raises(LoadError):
        plan_load(target, batch, "di", None)
    with pytest.raises(LoadError):
        plan_load(target, batch, "x", ["id"])


def test_key_only_batch(spark):
    target, _ = _small(spark)
    keys_only = spark.createDataFrame([Row(id=2), Row(id=9)])
    plan = plan_load(target, keys_only, "ui", ["ID"])
    rows = sorted((tuple(r) for r in plan.rows.collect()), key=str)
    assert rows == sorted([(1, "a", "x"), (2, "b", "y"), (3, "c", "z"), (9, None, None)], key=str)
    assert plan.counts()["updated"] == 0
