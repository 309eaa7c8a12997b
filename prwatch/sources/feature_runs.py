"""Feature runs: versioned Parquet feature sets under ``<root>/preprocess-runs/<run_id>/``.

A run is written straight to the target file system by the executors; a
rerun with the same id replaces the run folder, so parts never accumulate.
Spark writes the ``_SUCCESS`` marker after all parts are committed. Reading
takes only the ``*.parquet`` parts of one run folder, combined by column name.
"""

from __future__ import annotations

import datetime as dt
import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from prwatch.functions.records import instant_to_utc_ntz
from prwatch.sources.snapshots import exists, list_names

RUNS_FOLDER = "preprocess-runs"
RUN_ID_FORMAT = "yyyyMMdd_HHmmss"
_TIME_ID = re.compile(r"^[0-9]{8}_[0-9]{6}\Z")
_SAFE_ID = re.compile(r"^[A-Za-z0-9._-]+$")


class FeatureRunError(RuntimeError):
    """A feature run is missing, empty or named by a blank id."""


def run_id_or_now(spark: SparkSession, run_id: str | None = None) -> str:
    """The given run id, else the current UTC time formatted as ``yyyyMMdd_HHmmss``."""
    given = F.lit(run_id).cast("string") if run_id else F.lit(None).cast("string")
    now = F.date_format(instant_to_utc_ntz(F.current_timestamp()), RUN_ID_FORMAT)
    return spark.range(1).select(F.coalesce(given, now).alias("id")).first()["id"]


def run_time(run_id: str | None) -> dt.datetime | None:
    """The UTC time that a run id names, or None if it was chosen otherwise."""
    if not _TIME_ID.match(run_id or ""):
        return None
    try:
        return dt.datetime.strptime(run_id, "%Y%m%d_%H%M%S").replace(tzinfo=dt.timezone.utc)
    except ValueError:
        return None


def run_path(root: str, run_id: str) -> str:
    if run_id is None or not str(run_id).strip():
        raise FeatureRunError("a feature run id must not be blank")
    if not _SAFE_ID.match(run_id):
        raise FeatureRunError(f"feature run id {run_id!r} holds characters outside [A-Za-z0-9._-]")
    return f"{root.rstrip('/')}/{RUNS_FOLDER}/{run_id}"


def write_run(features: DataFrame, root: str, run_id: str) -> str:
    """Write (or replace) one feature run and return its folder."""
    path = run_path(root, run_id)
    features.write.mode("overwrite").parquet(path)
    return path


def read_run(spark: SparkSession, root: str, run_id: str) -> DataFrame:
    """Read the Parquet parts of one run; raise on a blank id, unknown run or no parts."""
    path = run_path(root, run_id)
    if not exists(spark, path):
        raise FeatureRunError(f"feature run {run_id!r} not found under {root}")
    if not any(name.endswith(".parquet") for name in list_names(spark, path)):
        raise FeatureRunError(f"feature run {run_id!r} has no Parquet parts")
    return spark.read.option("pathGlobFilter", "*.parquet").option("mergeSchema", "true").parquet(path)
