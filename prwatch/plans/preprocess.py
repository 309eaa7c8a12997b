"""Preprocess job: the stored collection to a versioned feature run.

Scan, fill, label and project run in one stage with no shuffle; the rows
go straight from the executors to ``<root>/preprocess-runs/<run_id>/``.
"""

from __future__ import annotations

import logging
from typing import NamedTuple

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from prwatch.functions.records import OVERSIZED_LINES, fill_defaults, size_label
from prwatch.operators import versions
from prwatch.schemas import COUNT_FIELDS
from prwatch.session import new_work_dir
from prwatch.sources import feature_runs
from prwatch.sources.tables import Tables

log = logging.getLogger(__name__)

FEATURE_COLUMNS = (*COUNT_FIELDS, "author_association", "labels", "title", "body")


class FeatureRun(NamedTuple):
    run_id: str
    path: str
    documents: int


class EmptyCollection(RuntimeError):
    """The collection holds no document, so no feature run is written."""


def feature_rows(store: DataFrame, threshold: int = OVERSIZED_LINES, keep: tuple[str, ...] = ("pr_id",)) -> DataFrame:
    """Filled feature columns plus the size label, one row per stored document."""
    labelled = size_label(fill_defaults(store), threshold)
    return labelled.select(*keep, *FEATURE_COLUMNS, F.col("label").cast("int"))


def preprocess(spark: SparkSession, store: DataFrame, root: str, run_id: str | None = None,
               threshold: int = OVERSIZED_LINES, keep: tuple[str, ...] = ("pr_id",)) -> FeatureRun:
    """Write the feature run of ``store``, with the key columns ``keep``, and count its documents on the way.

    An empty collection raises before anything is written.
    """
    if store.isEmpty():
        raise EmptyCollection("the stored collection is empty; no feature run written")
    run_id = feature_runs.run_id_or_now(spark, run_id)
    seen = Observation()
    rows = feature_rows(store, threshold, keep).observe(seen, F.count(F.lit(1)).alias("documents"))
    path = feature_runs.write_run(rows, root, run_id)
    run = FeatureRun(run_id, path, seen.get["documents"])
    log.info("feature run %s: %d documents loaded", run.run_id, run.documents)
    return run


def preprocess_features(spark: SparkSession, tables_dir: str, run_id: str | None = None) -> DataFrame:
    """Write the stored collection as a feature run and return the rows read back."""
    root = new_work_dir(spark, "features")
    run_id = preprocess(spark, Tables(spark, tables_dir).store(), root, run_id).run_id
    return feature_runs.read_run(spark, root, run_id)


def feature_run_write(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the same run twice; the run folder then holds the second write only."""
    root = new_work_dir(spark, "features")
    store = Tables(spark, tables_dir).store()
    preprocess(spark, store, root, "rewrite_check")
    preprocess(spark, store, root, "rewrite_check")
    return feature_runs.read_run(spark, root, "rewrite_check")


def feature_run_read(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Read a written run back by id, through the ``*.parquet`` filter."""
    root = new_work_dir(spark, "features")
    run_id = preprocess(spark, Tables(spark, tables_dir).store(), root).run_id
    return feature_runs.read_run(spark, root, run_id)


def feature_run_as_of(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """The feature rows that each model version could have been trained on, from the feed as it stood then.

    A version's time is that of its feature run's id. Each such run is written
    under ``root``, and the result has the rows of all, by ``model_version``.
    Versions whose run id names no time are logged and have no rows.
    """
    t = Tables(spark, tables_dir)
    root = root or new_work_dir(spark, "as_of")
    history_path = f"{new_work_dir(spark, 'history')}/periods"
    versions.version_periods(versions.incoming_records(t.raw_prs())).write.parquet(history_path)
    history = spark.read.parquet(history_path)
    rows_at = lambda time: feature_rows(history.filter(
        (F.col("known_from") <= F.lit(time)) & (F.col("known_until").isNull() | (F.col("known_until") > F.lit(time)))),
        keep=("pr_id", "updated_at"))
    trained = {row["model_version"]: row["preprocess_run_id"]
               for row in t.model_versions().select("model_version", "preprocess_run_id").distinct().collect()}
    times = {run_id: feature_runs.run_time(run_id) for run_id in set(trained.values())}
    for run_id, time in times.items():
        if time:
            feature_runs.write_run(rows_at(time), root, run_id)
    result = feature_rows(history.limit(0), keep=("pr_id", "updated_at")).select(F.lit("").alias("model_version"), "*")
    for version, run_id in sorted(trained.items()):
        if times[run_id]:
            result = result.union(feature_runs.read_run(spark, root, run_id).select(F.lit(version).alias("model_version"), "*"))
        else:
            log.warning("model version %s: run id %r names no time, so its feature rows are unknown", version, run_id)
    return result
