"""Admin-style listings: search, sort with a row limit, distinct values."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Columns a listing sorts by, descending, when the request names none.
DEFAULT_SORT_COLUMNS = ["created_at", "updated_at", "update_dt", "id", "dag_id", "source_table",
                        "target_table"]


def sort_order(columns, spec) -> list:
    """Sort expressions for ``spec`` [(column, direction), ...].

    Unknown columns are skipped, a direction other than asc / desc means
    ascending; NULLs sort last ascending and first descending.  With nothing
    usable, sort descending on the first present default column.
    """
    lookup = {c.lower(): c for c in columns}
    order = []
    for name, direction in spec:
        col = lookup.get((name or "").strip().lower())
        if col is None:
            continue
        if (direction or "").strip().lower() == "desc":
            order.append(F.col(col).desc_nulls_first())
        else:
            order.append(F.col(col).asc_nulls_last())
    if not order:
        for name in DEFAULT_SORT_COLUMNS:
            if name in lookup:
                order.append(F.col(lookup[name]).desc_nulls_first())
                break
    return order


def sort_top_k(df: DataFrame, spec, limit: int = 100, tie_breaker: str | None = None) -> DataFrame:
    """The first ``limit`` rows under ``spec`` with their rank 1..n.

    Planned as a top-k (each partition keeps its best ``limit`` rows), then a
    rank over those few rows only.
    """
    order = sort_order(df.columns, spec)
    if tie_breaker:
        order.append(F.col(tie_breaker).asc_nulls_last())
    top = df.orderBy(*order).limit(limit)
    return top.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))


def like_pattern(text: str) -> tuple[str, bool]:
    """(pattern, exact) for a search text: '=x' is an exact match of x."""
    if text.startswith("="):
        return text[1:], True
    return f"%{text}%", False


def search_rows(df: DataFrame, text: str | None, column: str | None = None) -> DataFrame:
    """Rows whose text contains the pattern, case-sensitively.

    ``%`` and ``_`` are wildcards.  An unknown or missing column searches
    every column cast to text; blank text keeps every row; NULL never matches.
    """
    if text is None or not text.strip():
        return df
    pattern, exact = like_pattern(text)
    lookup = {c.lower(): c for c in df.columns}
    target = lookup.get((column or "").strip().lower())
    cols = [target] if target else df.columns
    cond = F.lit(False)
    for c in cols:
        value = F.col(c).cast("string")
        cond = cond | F.coalesce(value == F.lit(pattern) if exact else value.like(pattern), F.lit(False))
    return df.where(cond)


def distinct_values(df: DataFrame, column: str) -> DataFrame:
    """Distinct values that are neither NULL nor only spaces, sorted, as stored."""
    return (df.where(F.trim(F.col(column)) != "").select(column).distinct().orderBy(column))
