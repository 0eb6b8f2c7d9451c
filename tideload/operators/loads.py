"""Load modes: the target's new contents as a function of (target, batch).

``T`` is the target, ``B`` the batch.  Keys compare with ``=``, so a NULL key
part never matches anything.  Every plan carries a marker column while it runs
so that one Spark observation counts the rows kept, inserted, updated and
deleted during the write that materialises the new contents; no extra pass
over the target is needed for the audit counts.

Skew: a key held by a large share of target rows is only ever on the streamed
(left) side of a join - target left-join batch, batch anti-join *distinct*
target keys - so AQE can split the hot partition, and the distinct step
pre-aggregates hot keys map-side before the shuffle.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

LOAD_MODES = ("i", "ti", "di", "ui", "u", "d")
KEYED_MODES = ("di", "ui", "u", "d")
DEFAULT_MODE = "di"

_ACTION = "_tl_action"
_MATCH = "_tl_matched"
_BPREFIX = "_tl_b_"


class LoadError(ValueError):
    """A load that must not run: bad mode, missing or repeated keys."""


def normalize_mode(mode: str | None) -> str:
    """Trim and lower-case a mode; NULL or blank means delete-insert."""
    text = (mode or "").strip().lower() or DEFAULT_MODE
    if text not in LOAD_MODES:
        raise LoadError(f"unknown load mode {mode!r}")
    return text


def resolve_columns(names, columns) -> list[str]:
    """Resolve names (a comma list or a sequence) against ``columns``.

    Names are trimmed and matched case-insensitively; the result uses the
    columns' own spelling.  A name that matches no column is an error.
    """
    if isinstance(names, str):
        names = names.split(",")
    lookup = {c.lower(): c for c in columns}
    resolved = []
    for name in names:
        key = (name or "").strip()
        if not key:
            continue
        if key.lower() not in lookup:
            raise LoadError(f"key column {key!r} is not in {list(columns)}")
        resolved.append(lookup[key.lower()])
    return resolved


def conform_batch(batch: DataFrame, target_schema: StructType,
                  defaults: dict | None = None) -> DataFrame:
    """Shape batch rows as target rows.

    Batch columns match target columns by name, case-insensitively, and are
    cast to the target's types; target columns the batch omits take the given
    default or NULL.  A batch column unknown to the target is an error.
    """
    defaults = defaults or {}
    by_lower = {c.lower(): c for c in batch.columns}
    target_lower = {f.name.lower() for f in target_schema.fields}
    unknown = [c for c in batch.columns if c.lower() not in target_lower]
    if unknown:
        raise LoadError(f"batch columns {unknown} are not in the target")
    cols = []
    for f in target_schema.fields:
        source = by_lower.get(f.name.lower())
        if source is not None:
            value = F.col(source)
        elif f.name in defaults:
            value = F.lit(defaults[f.name])
        else:
            value = F.lit(None)
        cols.append(value.cast(f.dataType).alias(f.name))
    return batch.select(*cols)


def repeated_keys(batch: DataFrame, keys: list[str]) -> DataFrame:
    """Key values with every part non-NULL that more than one batch row holds."""
    present = F.lit(True)
    for k in keys:
        present = present & F.col(k).isNotNull()
    return (batch.where(present).groupBy(*keys).count().where(F.col("count") > 1))


def _key_present(frame: DataFrame, keys: list[str]) -> Column:
    cond = F.lit(True)
    for k in keys:
        cond = cond & frame[k].isNotNull()
    return cond


@dataclass
class LoadPlan:
    """New target contents of one load, with counters filled by the write."""

    mode: str
    marked: DataFrame
    observation: Observation
    target_columns: list[str]

    @property
    def rows(self) -> DataFrame:
        """The new target rows, target columns only."""
        return self.marked.where(F.col(_ACTION) != "deleted").select(*self.target_columns)

    def counts(self) -> dict:
        """Counts observed by the action that materialised ``rows``."""
        got = self.observation.get
        inserted = int(got.get("inserted") or 0)
        updated = int(got.get("updated") or 0)
        deleted = int(got.get("deleted") or 0)
        return {"inserted": inserted, "updated": updated, "deleted": deleted,
                "affected": inserted + updated + deleted,
                "final_rows": int(got.get("final_rows") or 0)}


def _observe(mode: str, marked: DataFrame, columns: list[str]) -> LoadPlan:
    obs = Observation(f"load_{mode}")
    action = F.col(_ACTION)
    marked = marked.observe(
        obs,
        F.count_if(action == "inserted").alias("inserted"),
        F.count_if(action == "updated").alias("updated"),
        F.count_if(action == "deleted").alias("deleted"),
        F.count_if(action != "deleted").alias("final_rows"),
    )
    return LoadPlan(mode, marked, obs, columns)


def plan_load(target: DataFrame, batch: DataFrame, mode: str | None, keys=None,
              defaults: dict | None = None, keys_unique: bool = False) -> LoadPlan:
    """Plan one load of ``batch`` into ``target``.

    ``batch`` may hold any subset of the target's columns (matched by name);
    inserted rows fill the rest from ``defaults`` or NULL, while updates keep
    the target's values for columns the batch omits.  Upsert and update
    refuse a batch holding a key twice; ``keys_unique`` declares that the
    batch was already reduced to one row per key, which skips that check.
    """
    mode = normalize_mode(mode)
    columns = target.columns
    key_cols = resolve_columns(keys or [], columns)
    if mode in KEYED_MODES and not key_cols:
        raise LoadError(f"mode {mode!r} needs key columns")
    supplied = resolve_columns(batch.columns, columns)
    shaped = conform_batch(batch, target.schema, defaults)

    if mode in ("ui", "u") and not keys_unique and repeated_keys(shaped, key_cols).limit(1).count() > 0:
        raise LoadError("the batch holds a key more than once")

    inserted = shaped.withColumn(_ACTION, F.lit("inserted"))
    if mode == "i":
        marked = target.withColumn(_ACTION, F.lit("kept")).unionByName(inserted)
    elif mode == "ti":
        marked = inserted
    elif mode in ("di", "d"):
        batch_keys = (shaped.where(_key_present(shaped, key_cols)).select(*key_cols)
                      .distinct().withColumn(_MATCH, F.lit(True)))
        joined = target.join(batch_keys, key_cols, "left")
        kept = joined.select(*columns, F.when(F.col(_MATCH), F.lit("deleted"))
                             .otherwise(F.lit("kept")).alias(_ACTION))
        marked = kept.unionByName(inserted) if mode == "di" else kept
    else:  # ui, u
        renamed = shaped.select(*[F.col(c).alias(_BPREFIX + c) for c in columns],
                                F.lit(True).alias(_MATCH))
        cond = [target[k] == renamed[_BPREFIX + k] for k in key_cols]
        joined = target.join(renamed, cond, "left")
        changing = [c for c in supplied if c not in key_cols]
        matched = F.col(_MATCH).isNotNull() & F.lit(bool(changing))
        updated = joined.select(
            *[(F.when(matched, F.col(_BPREFIX + c)).otherwise(target[c]) if c in changing
               else target[c]).alias(c) for c in columns],
            F.when(matched, F.lit("updated")).otherwise(F.lit("kept")).alias(_ACTION))
        if mode == "ui":
            target_keys = target.where(_key_present(target, key_cols)).select(*key_cols).distinct()
            fresh = inserted.join(target_keys, key_cols, "left_anti")
            marked = updated.unionByName(fresh)
        else:
            marked = updated
    return _observe(mode, marked, columns)


def plan_insert_missing(target: DataFrame, batch: DataFrame, keys,
                        defaults: dict | None = None) -> LoadPlan:
    """Keep every target row and insert the batch rows whose key is absent.

    A batch row with a NULL key part matches nothing and is always inserted.
    """
    columns = target.columns
    key_cols = resolve_columns(keys, columns)
    shaped = conform_batch(batch, target.schema, defaults)
    target_keys = target.where(_key_present(target, key_cols)).select(*key_cols).distinct()
    fresh = shaped.join(target_keys, key_cols, "left_anti").select(*columns)
    marked = (target.withColumn(_ACTION, F.lit("kept"))
              .unionByName(fresh.withColumn(_ACTION, F.lit("inserted"))))
    return _observe("insert_missing", marked, columns)


def unchanged_plan(target: DataFrame, mode: str) -> LoadPlan:
    """The plan of a skipped load: the target as it is, nothing counted."""
    return _observe(mode, target.withColumn(_ACTION, F.lit("kept")), target.columns)
