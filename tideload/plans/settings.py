"""Jobs over admins' edits to settings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..operators.typed_values import typed_values
from ..tables import read_table


def convert_typed_edits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every edit's text as a value of its column's declared type, or the finding that it is none."""
    return typed_values(read_table(spark, data_dir, "config_edits"), "new_value", "data_type").select(
        "edit_id", "status", "int_value", "float_value", "bool_value", "json_value", "ts_value", "text_value")
