"""Comparing a Spark result with reference SQL run by DuckDB over the same tables.

Rows are compared as multisets.  Floating-point values are compared with a
relative tolerance, since sums and means of doubles depend on the order in
which partitions are combined.
"""

from __future__ import annotations

import datetime as dt
import decimal
import glob
import math
import os
from collections import Counter, defaultdict

import duckdb


def duck_rows(sql: str, data_dir: str) -> list[tuple]:
    con = duckdb.connect()
    for path in glob.glob(os.path.join(data_dir, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return [tuple(r) for r in con.execute(sql).fetchall()]


def _norm(value):
    if isinstance(value, decimal.Decimal):
        return decimal.Decimal(value).normalize()
    if isinstance(value, dt.datetime):
        return value.replace(tzinfo=None)
    return value


def _split(row):
    exact = tuple("<float>" if isinstance(v, float) else _norm(v) for v in row)
    floats = tuple(v for v in row if isinstance(v, float))
    return exact, floats


def normalized(rows) -> Counter:
    return Counter(tuple(_norm(v) for v in row) for row in rows)


def _close(a: tuple, b: tuple) -> bool:
    return all(math.isclose(x, y, rel_tol=1e-9, abs_tol=1e-6) for x, y in zip(a, b))


def assert_same_rows(df, sql: str, data_dir: str) -> None:
    got = defaultdict(list)
    want = defaultdict(list)
    for r in df.collect():
        key, floats = _split(tuple(r))
        got[key].append(floats)
    for r in duck_rows(sql, data_dir):
        key, floats = _split(r)
        want[key].append(floats)
    missing, extra = [], []
    for key in set(got) | set(want):
        a, b = sorted(got.get(key, [])), sorted(want.get(key, []))
        if len(a) != len(b) or not all(_close(x, y) for x, y in zip(a, b)):
            if len(a) < len(b):
                missing.append(key)
            else:
                extra.append(key)
    assert not missing and not extra, (
        f"{len(missing)} row groups missing, e.g. {missing[:3]}; "
        f"{len(extra)} unexpected, e.g. {extra[:3]}")
