"""Converting text fields to typed values, as an admin edit or a file load does."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Text values that mean true for a yes / no flag (compared in lower case).
TRUE_WORDS = ["true", "1", "y", "yes", "on"]


def blank_to_null(value: Column) -> Column:
    """Trim spaces; an empty result becomes NULL."""
    trimmed = F.trim(value)
    return F.when(trimmed != "", trimmed)


def to_decimal_number(text: Column) -> Column:
    """A plain decimal number (optional sign, digits, optional fraction) as DOUBLE."""
    t = blank_to_null(text)
    return F.when(t.rlike(r"^[+-]?(\d+(\.\d*)?|\.\d+)$"), t.cast("double"))


def to_integer(text: Column) -> Column:
    t = blank_to_null(text)
    return F.when(t.rlike(r"^[+-]?\d+$"), t.try_cast("bigint"))


def to_date_text(text: Column) -> Column:
    """A date from ``YYYYMMDD`` or ``YYYY-MM-DD`` text; NULL otherwise."""
    t = blank_to_null(text)
    return (F.when(t.rlike(r"^\d{8}$"), F.try_to_date(t, "yyyyMMdd"))
            .when(t.rlike(r"^\d{4}-\d{2}-\d{2}$"), F.try_to_date(t, "yyyy-MM-dd")))


def to_flag(text: Column) -> Column:
    """NULL if blank, true for the true words in any case, else false."""
    t = blank_to_null(text)
    return F.when(t.isNotNull(), F.lower(t).isin(*TRUE_WORDS))
