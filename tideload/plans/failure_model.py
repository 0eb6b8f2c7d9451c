"""Scoring job runs by how likely they are to fail.

Trained with Spark ML on past runs (status SUCCESS / FAILED before a cut-off
date), using only what is known when a run starts: its load option and
connections, its start time, and the settings of its job definition
(route, cadence, file settings, and the problems :func:`validate_job_defs`
finds).  Counts, errors and end times are never used.
"""

from __future__ import annotations

import datetime as dt

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..tables import read_table
from .control import validate_job_defs

CUTOFF = dt.datetime(2024, 3, 1)
JOB = ["dag_id", "source_table", "target_table"]
CATEGORICAL = ["load_option", "source_conn_name", "target_conn_name", "dag_id", "route", "job_type",
               "file_type", "file_encoding", "problems"]
NUMERIC = ["start_hour", "start_dow", "map_index", "has_key", "defs"]


def _job_features(spark: SparkSession, data_dir: str) -> DataFrame:
    jobs = read_table(spark, data_dir, "job_defs")
    checked = jobs.join(validate_job_defs(spark, data_dir), "job_id")
    first = F.min(F.struct("job_id", "route", "job_type", "file_type", "file_encoding", "problems",
                           "pk_column"))
    return checked.groupBy(*JOB).agg(first.alias("j"), F.count(F.lit(1)).alias("defs")).select(
        *JOB, "j.route", "j.job_type", "j.file_type", "j.file_encoding", "j.problems",
        F.col("j.pk_column").isNotNull().cast("double").alias("has_key"), F.col("defs").cast("double"))


def run_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Closed runs with their start-time features and a FAILED label."""
    runs = read_table(spark, data_dir, "run_history").where(F.col("status").isin("SUCCESS", "FAILED"))
    runs = runs.select("run_hist_id", *JOB, "load_option", "source_conn_name", "target_conn_name",
                       "map_index", "start_tm", (F.col("status") == "FAILED").cast("double").alias("label"),
                       F.hour("start_tm").cast("double").alias("start_hour"),
                       F.dayofweek("start_tm").cast("double").alias("start_dow"))
    joined = runs.join(_job_features(spark, data_dir), JOB, "left")
    return joined.fillna("none", CATEGORICAL).fillna(0.0, ["has_key", "defs"]) \
        .withColumn("map_index", F.col("map_index").cast("double"))


def failure_pipeline() -> Pipeline:
    indexers = [StringIndexer(inputCol=c, outputCol=f"{c}_ix", handleInvalid="keep") for c in CATEGORICAL]
    encoder = OneHotEncoder(inputCols=[f"{c}_ix" for c in CATEGORICAL],
                            outputCols=[f"{c}_oh" for c in CATEGORICAL], handleInvalid="keep")
    assembler = VectorAssembler(inputCols=[f"{c}_oh" for c in CATEGORICAL] + NUMERIC,
                                outputCol="features")
    model = LogisticRegression(featuresCol="features", labelCol="label", regParam=0.01,
                               elasticNetParam=0.0, maxIter=100)
    return Pipeline(stages=[*indexers, encoder, assembler, model])


def run_failure_model(spark: SparkSession, data_dir: str, cutoff: dt.datetime = CUTOFF) -> DataFrame:
    """Train on runs started before ``cutoff``; score every closed run from then on.

    Scoring applies the fitted feature stages, then the logistic function of
    the learned coefficients as plain column expressions.
    """
    data = run_features(spark, data_dir)
    boundary = F.lit(cutoff.isoformat(sep=" ")).cast("timestamp_ntz")
    model = failure_pipeline().fit(data.where(F.col("start_tm") < boundary))
    features = PipelineModel(model.stages[:-1]).transform(data.where(F.col("start_tm") >= boundary))
    logistic = model.stages[-1]
    weights = F.array(*[F.lit(float(w)) for w in logistic.coefficients.toArray()])
    margin = F.aggregate(F.zip_with(vector_to_array("features"), weights, lambda x, w: x * w),
                         F.lit(float(logistic.intercept)), lambda acc, v: acc + v)
    return features.select("run_hist_id", (F.lit(1.0) / (F.lit(1.0) + F.exp(-margin))).alias("fail_score"))
