"""Key checks of a batch before it is loaded."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from .loads import resolve_columns


def key_problems(batch: DataFrame, keys, required=()) -> DataFrame:
    """One row per (problem, key value) with the number of rows concerned.

    * ``duplicate``: a key value with every part non-NULL held by several rows;
    * ``null_key``: a key value with a NULL part (all its rows);
    * ``blank_required``: a key value having rows whose required value is NULL
      or, for text, only spaces (those rows).

    Keys are a comma list or a sequence, trimmed and matched
    case-insensitively; an unknown key name is an error.  One grouped
    aggregate, pre-aggregated map-side.
    """
    key_cols = resolve_columns(keys, batch.columns)
    req_cols = resolve_columns(list(required), batch.columns)
    types = dict(batch.dtypes)
    blank = F.lit(False)
    for c in req_cols:
        cond = F.col(c).isNull()
        if types[c] == "string":
            cond = cond | (F.trim(F.col(c)) == "")
        blank = blank | cond
    null_part = F.lit(False)
    for c in key_cols:
        null_part = null_part | F.col(c).isNull()
    grouped = batch.groupBy(*key_cols).agg(
        F.count(F.lit(1)).alias("_n"), F.count_if(blank).alias("_blank"),
        F.max(null_part).alias("_null"))

    def problem(name, rows):
        return F.struct(F.lit(name).cast(StringType()).alias("problem"),
                        rows.cast("bigint").alias("rows"))
    found = F.array(
        F.when(~F.col("_null") & (F.col("_n") > 1), problem("duplicate", F.col("_n"))),
        F.when(F.col("_null"), problem("null_key", F.col("_n"))),
        F.when(F.col("_blank") > 0, problem("blank_required", F.col("_blank"))))
    exploded = grouped.select(*key_cols, F.explode(F.filter(found, lambda x: x.isNotNull())).alias("p"))
    return exploded.select("p.problem", *key_cols, "p.rows")
