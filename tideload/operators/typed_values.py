"""Typed-in text to values of a declared database type, without Python functions.

Each type fills one column and leaves the others NULL.  Text that is no value of
its type is reported as ``bad`` instead of becoming NULL unseen.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

INTEGERS = ("integer", "bigint", "smallint")
DECIMALS = ("numeric", "double precision", "real")
DOCUMENTS = ("json", "jsonb")
TIMES = ("timestamp without time zone", "timestamp with time zone")
#: Words that mean true, in any case; all others mean false.
TRUE_WORDS = ("true", "1", "y", "yes", "on")

_TIME = r"^(\d{4}-\d{2}-\d{2})(?:[T ](\d{2}:\d{2}(?::\d{2}(?:\.\d+)?)?) ?(Z|z|[+-]\d{2}(?::?\d{2})?)?)?$"


_MARK = "~end of value~"


def _is_json(text: Column) -> Column:
    """True for exactly one JSON value.

    The parser ignores what follows a value, so the text is parsed as the first
    element of an array, whose second one must be where it belongs.
    """
    both = F.try_parse_json(F.concat(F.lit("["), text, F.lit(f', "{_MARK}"]')))
    return F.coalesce(F.try_variant_get(both, "$[1]", "string") == _MARK, F.lit(False))


def _moment(text: Column) -> Column:
    """An ISO date or date-time; one with an offset becomes the same moment in UTC."""
    day, clock, offset = (F.regexp_extract(text, _TIME, k) for k in (1, 2, 3))
    local = F.concat(day, F.lit(" "), F.when(clock == "", "00:00").otherwise(clock))
    hours = F.when(F.upper(offset) == "Z", "+00:00").otherwise(
        F.concat(F.substring(offset, 1, 3), F.lit(":"), F.when(F.length(offset) > 3, F.right(offset, F.lit(2))).otherwise("00")))
    aware = F.concat(local, hours).try_cast("timestamp").cast("timestamp_ntz")
    moment = F.when(offset == "", local.try_cast("timestamp_ntz")).otherwise(F.convert_timezone(F.current_timezone(), F.lit("UTC"), aware))
    return F.when(text.rlike(_TIME), moment)


def typed_values(rows: DataFrame, text: str, data_type: str) -> DataFrame:
    """The rows with ``status`` (ok, bad or empty) and one value column per kind of type."""
    value = F.regexp_replace(F.col(text), r"(?U)^\s+|\s+$", "")
    kind = F.lower(F.trim(F.col(data_type)))
    given = rows.select("*", value.alias("_value"), kind.alias("_kind"))
    value, kind = F.col("_value"), F.col("_kind")
    some = value != ""
    known = (*INTEGERS, *DECIMALS, "boolean", *DOCUMENTS, *TIMES)
    columns = {
        "int_value": F.when(some & kind.isin(*INTEGERS) & value.rlike(r"^[+-]?[0-9]+$"), value.try_cast("bigint")),
        "float_value": F.when(some & kind.isin(*DECIMALS) & value.rlike(r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"), value.try_cast("double")),
        "bool_value": F.when(some & (kind == "boolean"), F.lower(value).isin(*TRUE_WORDS)),
        "json_value": F.when(some & kind.isin(*DOCUMENTS) & _is_json(value), value),
        "ts_value": F.when(some & kind.isin(*TIMES), _moment(value)),
        "text_value": F.when(some & ~F.coalesce(kind.isin(*known), F.lit(False)), value),
    }
    status = F.when(F.coalesce(value, F.lit("")) == "", "empty").when(F.coalesce(*(F.col(c).cast("string") for c in columns)).isNull(), "bad").otherwise("ok")
    return given.withColumns(columns).withColumn("status", status).drop("_value", "_kind")
