"""The business calendar: per day, the dates window parameters are built from.

For a day D: ``yesterday_dt`` = D - 1 day, ``bef_max_day`` = last day of the
month before D's month, ``max_day`` = last day of D's month, all as
``YYYYMMDD`` text.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from .times import COMPACT_DATE


def yesterday(day: Column) -> Column:
    return F.date_format(F.date_sub(day, 1), COMPACT_DATE)


def bef_max_day(day: Column) -> Column:
    return F.date_format(F.last_day(F.add_months(day, -1)), COMPACT_DATE)


def max_day(day: Column) -> Column:
    return F.date_format(F.last_day(day), COMPACT_DATE)


def calendar_columns(day: Column) -> list[Column]:
    """today_dt, yesterday_dt, bef_max_day, max_day of ``day``."""
    return [F.date_format(day, COMPACT_DATE).alias("today_dt"), yesterday(day).alias("yesterday_dt"),
            bef_max_day(day).alias("bef_max_day"), max_day(day).alias("max_day")]
