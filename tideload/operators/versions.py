"""Reducing row versions to the newest one per key.

The newest version is found with a grouped ``max`` over a struct whose leading
fields are the ordering columns.  Unlike a ranking window this aggregates
map-side first, so a key with millions of versions is reduced inside each
input partition before anything is shuffled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def latest_per_key(df: DataFrame, keys, order_by) -> DataFrame:
    """One row per key: the row with the largest ``order_by`` tuple.

    ``order_by`` columns should be non-NULL; rows tied on all of them must be
    copies of each other (the remaining columns then decide, harmlessly).
    Output columns are ``df``'s, in ``df``'s order.
    """
    keys = list(keys)
    order_by = list(order_by)
    rest = [c for c in df.columns if c not in keys and c not in order_by]
    packed = F.struct(*[F.col(c) for c in order_by + rest]).alias("_tl_latest")
    reduced = df.groupBy(*keys).agg(F.max(packed).alias("_tl_latest"))
    return reduced.select(*[F.col(c) if c in keys else F.col(f"_tl_latest.{c}").alias(c)
                            for c in df.columns])


def copy_newest_value(current: DataFrame, history: DataFrame, keys, value: str,
                      order_by, into: str) -> DataFrame:
    """Copy each key's newest history ``value`` into ``current[into]``.

    Keys without history keep their value.  ``history`` rows with a NULL value
    are ignored.  Adds a boolean ``changed`` column: true when the value
    differs from the old one (a NULL old value counts as different).
    """
    keys = list(keys)
    newest = latest_per_key(history.where(F.col(value).isNotNull())
                            .select(*keys, *order_by, value), keys, list(order_by) + [value])
    newest = newest.select(*keys, F.col(value).alias("_tl_new"))
    joined = current.join(newest, keys, "left")
    new_value = F.coalesce(F.col("_tl_new"), F.col(into))
    changed = F.col("_tl_new").isNotNull() & (
        F.col(into).isNull() | (F.col("_tl_new") != F.col(into)))
    return joined.select(*[new_value.alias(c) if c == into else F.col(c) for c in current.columns],
                         F.coalesce(changed, F.lit(False)).alias("changed"))
