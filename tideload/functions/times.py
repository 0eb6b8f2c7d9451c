"""Time literals and the text forms used by window parameters."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

COMPACT_TS = "yyyyMMddHHmmss"   # $$P_START_TM / $$P_END_TM text form
COMPACT_DATE = "yyyyMMdd"       # $$P_BASE_DT and the calendar's text form


def ntz(value) -> Column:
    """A TIMESTAMP_NTZ literal, folded at planning time so filters push down."""
    if isinstance(value, dt.datetime):
        value = value.strftime("%Y-%m-%d %H:%M:%S.%f")
    elif isinstance(value, dt.date):
        value = value.strftime("%Y-%m-%d 00:00:00")
    return F.lit(str(value)).cast("timestamp_ntz")


def in_window(column: str, start, end) -> Column:
    """``start <= column < end``: windows are half-open, so they tile time."""
    return (F.col(column) >= ntz(start)) & (F.col(column) < ntz(end))


def parse_compact_ts(text: Column) -> Column:
    """``YYYYMMDDHHMMSS`` text to TIMESTAMP_NTZ; NULL when it does not parse."""
    return F.try_to_timestamp(text, F.lit(COMPACT_TS)).cast("timestamp_ntz")


def seconds_between(later: Column, earlier: Column) -> Column:
    """Difference of two timestamps in (fractional) seconds."""
    return (F.unix_micros(later.cast("timestamp")) - F.unix_micros(earlier.cast("timestamp"))) / 1e6


def compact_ts(value: dt.datetime) -> str:
    return value.strftime("%Y%m%d%H%M%S")


def compact_date(value: dt.date) -> str:
    return value.strftime("%Y%m%d")
