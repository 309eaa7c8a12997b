"""Saving and loading detector versions by URI, and the table of logged runs.

A saved version is three Parquet tables under its URI: ``versions`` (one
metadata row: name, stage, input_dim, hidden_dim, threshold,
preprocess_run_id, registered_at), ``terms`` (vocabulary with idf) and
``layers`` (one row per layer output). Saving the vocabulary, idf and
threshold with the weights is what lets a new PR be vectorised and its
score interpreted without refitting anything.
"""

from __future__ import annotations

import datetime as dt

from py4j.protocol import Py4JJavaError
from pyspark.errors import AnalysisException, SparkRuntimeException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from prwatch import schemas
from prwatch.operators.model import Model, ModelNotLoaded, layers_frame, load_version, vocabulary_frame
from prwatch.sources.snapshots import exists

RUN_SCHEMA = ("run_id string, preprocess_run_id string, model_type string, input_dim int, "
              "f1_score double, roc_auc_score double")


def save_model(spark: SparkSession, model: Model, uri: str, registered_at: dt.datetime | None = None) -> str:
    """Write ``model`` under ``uri`` (replacing an earlier save there) and return the URI."""
    uri = uri.rstrip("/")
    when = registered_at or dt.datetime.now(dt.timezone.utc)
    meta = spark.createDataFrame(
        [(model.version, model.stage or "candidate", model.input_dim, model.hidden_dim,
          None if model.threshold is None else float(model.threshold), model.preprocess_run_id, when)],
        schemas.MODEL_VERSION_SCHEMA)
    meta.write.mode("overwrite").parquet(f"{uri}/versions")
    vocabulary_frame(spark, model).write.mode("overwrite").parquet(f"{uri}/terms")
    layers_frame(spark, model).write.mode("overwrite").parquet(f"{uri}/layers")
    return uri


def model_tables(spark: SparkSession, uri: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    uri = uri.rstrip("/")
    return (spark.read.parquet(f"{uri}/versions"), spark.read.parquet(f"{uri}/terms"),
            spark.read.parquet(f"{uri}/layers"))


def load_model(spark: SparkSession, uri: str, version: str | None = None) -> Model:
    """Load the version saved under ``uri``; raise ModelNotLoaded when that fails."""
    uri = uri.rstrip("/")
    for part in ("versions", "terms", "layers"):
        if not exists(spark, f"{uri}/{part}/_SUCCESS"):
            raise ModelNotLoaded(f"no saved model under {uri}")
    versions, terms, layers = model_tables(spark, uri)
    return load_version(versions, terms, layers, version=version, stage=None)


def try_load_model(spark: SparkSession, uri: str) -> Model | None:
    """The model under ``uri``, or None when it is missing, incomplete or unreadable (scoring then answers 500)."""
    try:
        return load_model(spark, uri)
    except (ModelNotLoaded, AnalysisException, Py4JJavaError, SparkRuntimeException):
        return None


def promote(spark: SparkSession, root: str, version: str) -> None:
    """Make ``version``, saved under ``<root>/models``, the production model of the store at ``root``.

    Promotions are appended to a table, so earlier models stay loadable and can be promoted again.
    """
    spark.createDataFrame([(version, dt.datetime.now(dt.timezone.utc))], "model_version string, promoted_at timestamp") \
        .write.mode("append").parquet(f"{root}/promotions")


def load_production(spark: SparkSession, root: str) -> Model:
    """The model promoted last in the store at ``root``; raises ModelNotLoaded when there is none."""
    if not exists(spark, f"{root}/promotions"):
        raise ModelNotLoaded(f"no model was promoted under {root}")
    last = spark.read.parquet(f"{root}/promotions").agg(F.max_by("model_version", "promoted_at")).first()[0]
    return load_model(spark, f"{root}/models/{last}")


def run_record(spark: SparkSession, run_id: str, preprocess_run_id: str | None, input_dim: int,
               f1: float | None, auc: float | None, model_type: str = "Autoencoder") -> DataFrame:
    return spark.createDataFrame(
        [(run_id, preprocess_run_id, model_type, int(input_dim),
          None if f1 is None else float(f1), None if auc is None else float(auc))], RUN_SCHEMA)


def append_run(record: DataFrame, runs_path: str) -> None:
    """Append run records to the runs table at ``runs_path``."""
    record.write.mode("append").parquet(runs_path)


def metrics_record(metrics: DataFrame, run_id: str, preprocess_run_id: str | None, input_dim: int,
                   model_type: str = "Autoencoder") -> DataFrame:
    """A run record built from a one-row ``f1, auc`` aggregate, without leaving Spark."""
    return metrics.select(
        F.lit(run_id).cast("string").alias("run_id"),
        F.lit(preprocess_run_id).cast("string").alias("preprocess_run_id"),
        F.lit(model_type).alias("model_type"),
        F.lit(int(input_dim)).cast("int").alias("input_dim"),
        F.col("f1").cast("double").alias("f1_score"),
        F.col("auc").cast("double").alias("roc_auc_score"),
    )
