"""Customer-master jobs: renames, coercions, listings, edits and exports."""

from __future__ import annotations

import pytest

from tests.compare import assert_same_rows, duck_rows
from tideload.plans import customers as c


@pytest.mark.parametrize("query,sql", [
    (c.renamed_customers, c.MAP_COLUMNS_SQL),
    (c.coerced_customers, c.COERCE_STRINGS_SQL),
    (c.copy_table_by_name, c.COPY_TABLE_BY_NAME_SQL),
    (c.distinct_grades, c.DISTINCT_VALUES_SQL),
    (c.searched_customers, c.SEARCH_ROWS_SQL),
    (c.soft_deleted_customers, c.SOFT_DELETE_SQL),
    (c.customers_csv_export, c.CSV_EXPORT_SQL),
    (c.customers_json_export, c.JSON_EXPORT_SQL),
    (c.customer_names_text_export, c.TEXT_EXPORT_SQL),
    (c.customers_cp949_export, c.ENCODED_EXPORT_SQL),
])
def test_against_sql(spark, data_dir, query, sql):
    assert_same_rows(query(spark, data_dir), sql, data_dir)


def test_patch_rows_brute_force(spark, data_dir):
    customers = {r[0]: list(r) for r in duck_rows("SELECT * FROM src_customers", data_dir)}
    cols = [r[0] for r in duck_rows("SELECT column_name FROM (DESCRIBE src_customers)", data_dir)]
    edits = duck_rows("SELECT edit_id, cust_no, column_name, new_value, changed_yn, edited_tm FROM cell_edits",
                      data_dir)
    lower = {x.lower(): x for x in cols if x not in ("cust_no", "created_at", "update_dt")}
    best = {}
    for edit_id, cust, column, value, changed, tm in edits:
        if changed.strip().upper() != "Y" or cust not in customers or column.lower() not in lower:
            continue
        key = (cust, lower[column.lower()])
        if key not in best or (tm, edit_id) > best[key][0]:
            best[key] = ((tm, edit_id), value)
    expected = {k: list(v) for k, v in customers.items()}
    for (cust, column), (_, value) in best.items():
        value = value.strip() if value is not None else None
        expected[cust][cols.index(column)] = value or None
        expected[cust][cols.index("update_dt")] = "20240401"
    got = {r.cust_no: list(r) for r in c.patched_customers(spark, data_dir).collect()}
    assert got == expected


def test_table_to_file_job(spark, data_dir):
    from tideload.plans import exports
    assert_same_rows(exports.table_to_file_job(spark, data_dir), exports.TABLE_TO_FILE_JOB_SQL, data_dir)


NAMES = [None if i % 50 == 0 else f"name {i}, [한글]" for i in range(2000)]


@pytest.fixture
def small_blocks(spark):
    size = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "4096")
    yield
    spark.conf.set("spark.sql.files.maxPartitionBytes", size)
