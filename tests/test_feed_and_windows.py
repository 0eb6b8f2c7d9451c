"""Feed reports, windowed runs and window parameters against reference SQL."""

from __future__ import annotations

import duckdb
import pytest

from tests.compare import assert_same_rows, duck_rows
from tideload.plans import order_feed as feed
from tideload.plans import windows


@pytest.mark.parametrize("query,sql", [
    (feed.latest_change_per_key, feed.LATEST_CHANGE_PER_KEY_SQL),
    (feed.parameterised_extract, feed.SQL_EXTRACT_WITH_PARAMS_SQL),
    (feed.strip_feed_crlf, feed.STRIP_CRLF_SQL),
    (feed.late_row_audit, feed.LATE_ROW_AUDIT_SQL),
    (feed.check_target_keys, feed.CHECK_KEYS_SQL),
    (feed.batch_quarantine, feed.BATCH_QUARANTINE_SQL),
    (feed.heavy_hitter_keys, feed.HEAVY_HITTER_KEYS_SQL),
    (feed.source_target_reconciliation, feed.SOURCE_TARGET_RECONCILIATION_SQL),
    (windows.business_calendar, windows.BUSINESS_CALENDAR_SQL),
    (windows.latest_param_per_job, windows.LATEST_PARAM_PER_JOB_SQL),
    (windows.seed_windows, windows.SEED_WINDOWS_SQL),
])
def test_against_sql(spark, data_dir, query, sql):
    assert_same_rows(query(spark, data_dir), sql, data_dir)


def test_approx_distinct_within_five_percent(spark, data_dir):
    got = {r.change_date: r.keys for r in feed.approx_distinct_keys_per_day(spark, data_dir).collect()}
    exact = dict(duck_rows("SELECT CAST(changed_tm AS DATE), count(DISTINCT (order_no, line_no)) "
                           "FROM src_order_lines GROUP BY 1", data_dir))
    assert got.keys() == exact.keys()
    for day, n in exact.items():
        assert abs(got[day] - n) <= 0.05 * n


CHANGES = [("touched", 1, 5, "2024-02-03 01:00:00"), ("added", 1, 6, "2024-02-03 13:00:00"), ("later", 1, 7, "2024-02-09 00:00:00")]


def _order_lines(spark, folder, changes=CHANGES):
    """Order-line changes, and a target with copies, a NULL key part and lines that the week leaves alone."""
    def line(order_no, line_no, qty):
        return (f"'{order_no}' order_no, CAST({line_no} AS INT) line_no, 'c' cust_no, 's' store_cd, 'i' item_cd, {qty} qty, "
                "CAST(1 AS DECIMAL(18,2)) unit_price, 'DONE' order_status, 'm' memo, TIMESTAMP_NTZ '2024-01-05 00:00:00' order_tm")
    spark.sql(" UNION ALL ".join(
        f"SELECT CAST({seq} AS BIGINT) change_seq, {line(o, n, q)}, 'N' deleted_yn, CAST(nullif('{at}', '') AS TIMESTAMP_NTZ) changed_tm, CAST(nullif('{at}', '') AS TIMESTAMP_NTZ) commit_tm"
        for seq, (o, n, q, at) in enumerate(changes))).write.parquet(f"{folder}/src_order_lines.parquet")
    spark.sql(" UNION ALL ".join(
        f"SELECT {line(o, n, 1)}, 'old' etl_note, TIMESTAMP_NTZ '2024-01-06 00:00:00' dw_load_tm"
        for o, n in (("touched", 1), ("touched", 1), ("touched", "NULL"), ("later", 1), ("idle", 1)))).write.parquet(f"{folder}/dw_order_lines.parquet")
