"""Session settings and the shared working folder for written tables."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.sql.variant.allowDuplicateKeys": "true",
    # Streaming state (de-duplicated request ids, window counts) lives in
    # RocksDB on local disk and in the checkpoint, not on the JVM heap.
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
}


def build_session(master: str | None = None, app_name: str = "prwatch", **conf: str) -> SparkSession:
    """Create or reuse a session with the settings the jobs expect."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **conf}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and intermediate tables.

    It comes from ``spark.checkpoint.dir``. Only a local-mode session without
    that setting gets a fresh folder of its own; on a cluster a missing
    setting is an error, because executors need a folder they all share.
    """
    sc = spark.sparkContext
    jdir = sc._jsc.sc().getCheckpointDir()
    root = jdir.get() if jdir.isDefined() else None
    if not root:
        root = sc.getConf().get("spark.checkpoint.dir", None) or spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        if not sc.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder that every executor can reach")
        root = tempfile.mkdtemp(prefix="prwatch-checkpoints-")
    if jdir.isEmpty():
        sc.setCheckpointDir(root)
        root = sc._jsc.sc().getCheckpointDir().get()
    return root.rstrip("/")


def new_work_dir(spark: SparkSession, job: str) -> str:
    """A new, unique folder under the checkpoint root for one job run."""
    path = f"{checkpoint_root(spark)}/prwatch/{job}-{uuid.uuid4().hex[:12]}"
    if "://" not in path or path.startswith("file:"):
        os.makedirs(path.removeprefix("file:"), exist_ok=True)
    return path


def table_path(tables_dir: str, name: str) -> str:
    """Location of one Parquet table inside a tables folder."""
    return f"{tables_dir.rstrip('/')}/{name}.parquet"
