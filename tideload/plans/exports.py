"""Table-to-file jobs: a parameterised slice of a table exported to a dated file.

The job binds its parameters into the extract and into the export path (where
parameter values lose their single quotes), writes one CSV file with a
header, and records the export in the run history with mode FILE and the
number of rows written.  An empty slice still writes the header.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.params import bind_tokens, strip_quotes
from ..session import run_dir
from ..sinks.files import csv_export
from ..sources.sql import sql_extract
from ..tables import read_table
from .audit import RunRecorder
from .customers import _read_back_csv

DAY_SLICE_SQL = ("SELECT * FROM dw_order_lines WHERE order_tm >= to_timestamp_ntz($$P_BASE_DT, 'yyyyMMdd') "
                 "AND order_tm < to_timestamp_ntz($$P_BASE_DT, 'yyyyMMdd') + INTERVAL 1 DAY")
EXPORT_DIR = "/outbound/$$P_BASE_DT"
EXPORT_NAME = "export_$$P_BASE_DT.csv"
DAY_PARAMS = {"$$P_BASE_DT": "'20240201'"}


def export_table_slice(spark: SparkSession, sql: str, params: dict, root: str, file_dir: str,
                       file_name: str, history_path: str, delimiter: str = ",") -> tuple[str, int]:
    """Run one export job; returns the written file's path and row count."""
    path = root + strip_quotes(bind_tokens(f"{file_dir}/{file_name}", params))
    recorder = RunRecorder(spark, history_path, "ORDER_LINES_EXPORT", "dw_order_lines_to_file",
                           "dw_order_lines", file_name, "FILE", params)
    recorder.open()
    try:
        rows = sql_extract(spark, sql, params)
        written = csv_export(rows, path, delimiter=delimiter, line_sep="\r\n",
                             order=["order_no", "line_no"])
    except Exception as exc:
        recorder.close("FAILED", error=str(exc))
        raise
    recorder.close("SUCCESS", {"extracted": written, "written": written}, target_file_path=path)
    return path, written


def table_to_file_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export 2024-02-01's order lines to /outbound/20240201 and read the file back."""
    target = read_table(spark, data_dir, "dw_order_lines")
    target.createOrReplaceTempView("dw_order_lines")
    work = run_dir(spark, "table-to-file-job")
    path, _ = export_table_slice(spark, DAY_SLICE_SQL, DAY_PARAMS, work, EXPORT_DIR, EXPORT_NAME,
                                 f"{work}/run_history")
    back = _read_back_csv(spark, path, target.columns, ",", line_sep="\r\n")
    return back.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in target.schema.fields])


# Reference SQL (DuckDB) for the exported slice (empty fields read back as NULL).
TABLE_TO_FILE_JOB_SQL = """
SELECT order_no, line_no, nullif(cust_no, ''), nullif(store_cd, ''), nullif(item_cd, ''), qty, unit_price,
       nullif(order_status, ''), nullif(memo, ''), order_tm, nullif(etl_note, ''), dw_load_tm
FROM dw_order_lines WHERE order_tm >= TIMESTAMP '2024-02-01' AND order_tm < TIMESTAMP '2024-02-02'
"""
