"""Jobs over the customer master ``src_customers`` and its pending edits.

Renaming, coercing and copying columns, admin-style listings, soft deletes
and per-cell patches, and exports of the table to CSV, JSON, text and
legacy Korean charsets, each read back the way a consumer would read it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from ..operators.coerce import blank_to_null, to_date_text, to_decimal_number, to_flag
from ..operators.columns import map_columns
from ..operators.listing import distinct_values, search_rows
from ..operators.loads import conform_batch
from ..operators.versions import latest_per_key
from ..session import run_dir
from ..sinks.files import ExportError, csv_export, json_export, path_exists, text_export
from ..sinks.tables import write_parquet
from ..tables import read_table

# Renames of the customer listing; nick_nm does not exist and is ignored.
LISTING_MAPPING = {"cust_nm": "customer_name", "phone_no": "email", "email": "phone_no",
                   "grade_cd": "grade", "nick_nm": "alias"}
SYSTEM_COLUMNS = ["cust_no", "created_at", "update_dt"]
AS_OF_DT = "20240401"


def _customers(spark, data_dir) -> DataFrame:
    return read_table(spark, data_dir, "src_customers")


def renamed_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """The customer table under the listing's renames (phone and e-mail swap)."""
    return map_columns(_customers(spark, data_dir), LISTING_MAPPING)


def coerced_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed customer fields, with the columns whose text did not convert."""
    df = _customers(spark, data_dir)
    point, joined = to_decimal_number(F.col("point_bal")), to_date_text(F.col("join_dt"))
    bad = F.array(F.when(blank_to_null(F.col("point_bal")).isNotNull() & point.isNull(), F.lit("point_bal")),
                  F.when(blank_to_null(F.col("join_dt")).isNotNull() & joined.isNull(), F.lit("join_dt")))
    bad = F.array_join(F.filter(bad, lambda x: x.isNotNull()), ",")
    return df.select(blank_to_null(F.col("cust_no")).alias("cust_no"), point.alias("point_bal"),
                     joined.alias("join_dt"), to_flag(F.col("marketing_yn")).alias("marketing_yn"),
                     blank_to_null(F.col("grade_cd")).alias("grade_cd"),
                     F.when(bad != "", bad).alias("bad"))


COPY_TARGET = ["enable_yn", "grade_cd", "cust_nm", "cust_no"]


def copy_table_by_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """Insert every customer into an existing target whose columns are reordered."""
    source = _customers(spark, data_dir)
    types = dict((f.name, f.dataType) for f in source.schema.fields)
    schema = StructType([StructField(c, types[c]) for c in COPY_TARGET])
    path = f"{run_dir(spark, 'copy-by-name')}/target"
    write_parquet(spark.createDataFrame([], schema), path)
    target = spark.read.schema(schema).parquet(path)
    batch = source.select(*[c for c in source.columns if c.lower() in {t.lower() for t in COPY_TARGET}])
    conform_batch(batch, target.schema).write.mode("append").parquet(path)
    return spark.read.schema(schema).parquet(path)


def distinct_grades(spark: SparkSession, data_dir: str) -> DataFrame:
    return distinct_values(_customers(spark, data_dir), "grade_cd")


def searched_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """The admin search '_ol' on an unknown column, so over every column."""
    return search_rows(_customers(spark, data_dir), "_ol", "nosuch")


def soft_deleted_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Disable customers that have an edit of enable_yn, stamping the dates."""
    customers = _customers(spark, data_dir)
    keys = (read_table(spark, data_dir, "cell_edits").where(F.col("column_name") == "enable_yn")
            .select("cust_no").distinct().withColumn("_sel", F.lit(True)))
    joined = customers.join(keys, "cust_no", "left")
    hit = F.col("_sel").isNotNull()
    stamps = {"enable_yn": F.lit("N"), "disable_dt": F.lit(AS_OF_DT), "update_dt": F.lit(AS_OF_DT)}
    return joined.select(*[F.when(hit, stamps[c]).otherwise(F.col(c)).alias(c) if c in stamps else F.col(c)
                           for c in customers.columns])


def patched_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply pending cell edits: changed ones only, latest per cell, no system columns."""
    customers = _customers(spark, data_dir)
    editable = [c for c in customers.columns if c not in SYSTEM_COLUMNS]
    lookup = F.create_map(*[x for c in editable for x in (F.lit(c.lower()), F.lit(c))])
    edits = read_table(spark, data_dir, "cell_edits").where(
        F.upper(F.trim(F.col("changed_yn"))) == "Y")
    edits = edits.withColumn("column", lookup[F.lower(F.col("column_name"))]).where(F.col("column").isNotNull())
    edits = edits.join(customers.select("cust_no"), "cust_no", "left_semi")
    newest = latest_per_key(edits.select("cust_no", "column", "edited_tm", "edit_id", "new_value"),
                            ["cust_no", "column"], ["edited_tm", "edit_id"])
    per_row = newest.groupBy("cust_no").agg(F.map_from_entries(F.collect_list(
        F.struct("column", blank_to_null(F.col("new_value"))))).alias("_edits"))
    joined = customers.join(per_row, "cust_no", "left")
    edited = F.col("_edits").isNotNull()
    out = []
    for c in customers.columns:
        if c in editable:
            out.append(F.when(edited & F.map_contains_key("_edits", c), F.col("_edits")[c])
                       .otherwise(F.col(c)).alias(c))
        elif c == "update_dt":
            out.append(F.when(edited, F.lit(AS_OF_DT)).otherwise(F.col(c)).alias(c))
        else:
            out.append(F.col(c))
    return joined.select(*out)



def _read_back_csv(spark: SparkSession, path: str, columns, delimiter: str, encoding: str = "UTF-8",
                   line_sep: str | None = None) -> DataFrame:
    reader = (spark.read.option("header", True).option("sep", delimiter).option("quote", '"')
              .option("escape", '"').option("multiLine", True).option("encoding", encoding)
              .schema(", ".join(f"`{c}` string" for c in columns)))
    if line_sep:
        reader = reader.option("lineSep", line_sep)
    df = reader.csv(path)
    return df.select(*[F.when(F.col(c) != "", F.col(c)).alias(c) for c in columns])


def customers_csv_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export all customers as '|'-delimited CRLF CSV, then read the file back."""
    df = _customers(spark, data_dir)
    path = f"{run_dir(spark, 'csv-export')}/customers.csv"
    csv_export(df, path, delimiter="|", line_sep="\r\n", order=["cust_no"])
    back = _read_back_csv(spark, path, df.columns, "|", line_sep="\r\n")
    return back.withColumn("created_at", F.to_timestamp_ntz("created_at"))


def customers_json_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export all customers as one JSON array, then parse the file back."""
    df = _customers(spark, data_dir)
    path = f"{run_dir(spark, 'json-export')}/customers.json"
    json_export(df, path, order=["cust_no"])
    back = read_json_lines(spark, path, ", ".join(f"`{c}` string" for c in df.columns))
    return back.withColumn("created_at", F.to_timestamp_ntz("created_at"))


def customer_names_text_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export customer names, one line per customer in key order, and read the lines back."""
    df = _customers(spark, data_dir)
    path = f"{run_dir(spark, 'text-export')}/names.txt"
    try:
        text_export(df.select("cust_no", "cust_nm"), path)
        raise AssertionError("a two-column text export must be refused")
    except ExportError:
        pass
    text_export(df.select("cust_no", "cust_nm"), path, order=["cust_no"])
    return read_lines(spark, path)


def read_json_lines(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """The objects of an exported JSON array, which has one object per line, read by many tasks."""
    line = F.regexp_replace("value", r"^\[|[,\]]\z", "")
    objects = spark.read.text(path, lineSep="\n").select(line.alias("obj")).where("obj <> ''")
    return objects.select(F.from_json("obj", schema).alias("o")).select("o.*")


def read_lines(spark: SparkSession, path: str, charset: str = "UTF-8") -> DataFrame:
    """(line_no, line_text) of a text file, lines split at LF or CR LF.

    Many tasks read the file, each a block of it.  A line's number is its place
    in its block after the lines of the blocks before.
    """
    text = F.decode(F.col("value").cast("binary"), charset)
    lines = spark.read.text(path, lineSep="\n").select(
        F.regexp_replace(text, r"\r\z", "").alias("line_text"), F.col("_metadata.file_block_start").alias("block"),
        F.monotonically_increasing_id().alias("place"))
    blocks = lines.groupBy("block").agg(F.min("place").alias("first"), F.count("*").alias("n"))
    before = F.coalesce(F.sum("n").over(Window.orderBy("block").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    blocks = blocks.select("block", (before - F.col("first") + 1).alias("shift"))  # one row per block
    return lines.join(F.broadcast(blocks), "block").select((F.col("place") + F.col("shift")).cast("int").alias("line_no"), "line_text")


HANGUL_OR_ASCII = "^[\\x{0000}-\\x{007F}\\x{AC00}-\\x{D7A3}]*$"


def customers_cp949_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export names in cp949; an export with an unmappable character must fail.

    Export A (ASCII and Hangul syllables only) succeeds and is read back;
    export B (every non-NULL name) hits characters cp949 lacks, fails, and
    leaves no file behind.
    """
    df = _customers(spark, data_dir).where(F.col("cust_nm").isNotNull()).select("cust_no", "cust_nm")
    work = run_dir(spark, "cp949-export")
    path_a, path_b = f"{work}/customers_a.csv", f"{work}/customers_b.csv"
    csv_export(df.where(F.col("cust_nm").rlike(HANGUL_OR_ASCII)), path_a, ",", "cp949",
               line_sep="\r\n", order=["cust_no"])
    try:
        csv_export(df, path_b, ",", "cp949", line_sep="\r\n", order=["cust_no"])
    except ExportError:
        pass
    if path_exists(spark, path_b) or path_exists(spark, path_b + ".tmp-export"):
        raise AssertionError("a failed export left a file behind")
    return _read_back_csv(spark, path_a, ["cust_no", "cust_nm"], ",", "x-windows-949", "\r\n")


# Reference SQL (DuckDB) for the customer jobs.
COERCE_STRINGS_SQL = r"""
WITH t AS (SELECT cust_no, nullif(trim(point_bal, ' '), '') AS p, nullif(trim(join_dt, ' '), '') AS j,
                  nullif(trim(marketing_yn, ' '), '') AS m, nullif(trim(grade_cd, ' '), '') AS g FROM src_customers),
     c AS (SELECT *, CASE WHEN regexp_full_match(p, '[+-]?(\d+(\.\d*)?|\.\d+)') THEN CAST(p AS DOUBLE) END AS pv,
                  CASE WHEN regexp_full_match(j, '\d{8}') THEN try_strptime(j, '%Y%m%d')::DATE
                       WHEN regexp_full_match(j, '\d{4}-\d{2}-\d{2}') THEN try_strptime(j, '%Y-%m-%d')::DATE END AS jv
           FROM t)
SELECT nullif(trim(cust_no, ' '), ''), pv, jv, CASE WHEN m IS NOT NULL THEN lower(m) IN ('true', '1', 'y', 'yes', 'on') END, g,
       nullif(concat_ws(',', CASE WHEN p IS NOT NULL AND pv IS NULL THEN 'point_bal' END,
                              CASE WHEN j IS NOT NULL AND jv IS NULL THEN 'join_dt' END), '')
FROM c
"""
COPY_TABLE_BY_NAME_SQL = "SELECT enable_yn, grade_cd, cust_nm, cust_no FROM src_customers"
DISTINCT_VALUES_SQL = "SELECT DISTINCT grade_cd FROM src_customers WHERE trim(grade_cd, ' ') <> ''"
SOFT_DELETE_SQL = """
SELECT c.* REPLACE (
  CASE WHEN s.cust_no IS NOT NULL THEN 'N' ELSE c.enable_yn END AS enable_yn,
  CASE WHEN s.cust_no IS NOT NULL THEN '20240401' ELSE c.disable_dt END AS disable_dt,
  CASE WHEN s.cust_no IS NOT NULL THEN '20240401' ELSE c.update_dt END AS update_dt)
FROM src_customers c LEFT JOIN (SELECT DISTINCT cust_no FROM cell_edits WHERE column_name = 'enable_yn') s
  ON s.cust_no = c.cust_no
"""
MAP_COLUMNS_SQL = """
SELECT cust_no, cust_nm AS customer_name, phone_no AS email, email AS phone_no, grade_cd AS grade, join_dt,
       point_bal, marketing_yn, addr, enable_yn, disable_dt, update_dt, created_at FROM src_customers
"""
SEARCH_ROWS_SQL = """
SELECT * FROM src_customers WHERE cust_no LIKE '%_ol%' OR cust_nm LIKE '%_ol%' OR phone_no LIKE '%_ol%'
  OR email LIKE '%_ol%' OR grade_cd LIKE '%_ol%' OR join_dt LIKE '%_ol%' OR point_bal LIKE '%_ol%'
  OR marketing_yn LIKE '%_ol%' OR addr LIKE '%_ol%' OR enable_yn LIKE '%_ol%' OR disable_dt LIKE '%_ol%'
  OR update_dt LIKE '%_ol%' OR CAST(created_at AS VARCHAR) LIKE '%_ol%'
"""
CSV_EXPORT_SQL = """
SELECT * REPLACE (nullif(cust_nm, '') AS cust_nm, nullif(phone_no, '') AS phone_no, nullif(email, '') AS email,
  nullif(grade_cd, '') AS grade_cd, nullif(join_dt, '') AS join_dt, nullif(point_bal, '') AS point_bal,
  nullif(marketing_yn, '') AS marketing_yn, nullif(addr, '') AS addr, nullif(enable_yn, '') AS enable_yn,
  nullif(disable_dt, '') AS disable_dt, nullif(update_dt, '') AS update_dt) FROM src_customers
"""
JSON_EXPORT_SQL = "SELECT * FROM src_customers"
TEXT_EXPORT_SQL = """
SELECT CAST(row_number() OVER (ORDER BY cust_no) AS INTEGER), coalesce(cust_nm, '') FROM src_customers
"""
ENCODED_EXPORT_SQL = r"""
SELECT cust_no, nullif(cust_nm, '') FROM src_customers
WHERE cust_nm IS NOT NULL AND regexp_full_match(cust_nm, '[\x00-\x7F가-힣]*')
"""
