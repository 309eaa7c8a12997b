"""Shared pieces of the streaming jobs: file-source readers and run-to-completion helpers.

Every job writes through a checkpoint under its output folder, so a
restarted query resumes after its last committed micro-batch: the file
source log says which input files were taken, the state store holds
de-duplication and window state, and the sinks are idempotent per batch id.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T
from pyspark.sql.streaming import DataStreamWriter

from prwatch import schemas
from prwatch.sources.snapshots import is_file


def read_stream(spark: SparkSession, path: str, schema: T.StructType, max_files: int | None = None) -> DataFrame:
    """A Parquet file stream with a declared schema (streams never infer one).

    ``path`` is a folder that new files land in, or a single file; a file is
    read as the one matching file of its folder.
    """
    reader = spark.readStream.schema(schema)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    if is_file(spark, path):
        folder, _, name = path.rstrip("/").rpartition("/")
        return reader.option("pathGlobFilter", name).parquet(folder)
    return reader.parquet(path)


def raw_pr_stream(spark: SparkSession, path: str, max_files: int | None = None) -> DataFrame:
    return read_stream(spark, path, schemas.RAW_PR_SCHEMA, max_files)


def request_stream(spark: SparkSession, path: str, max_files: int | None = None) -> DataFrame:
    return read_stream(spark, path, schemas.SCORE_REQUEST_SCHEMA, max_files)


def run_available(writer: DataStreamWriter, checkpoint: str, name: str | None = None) -> None:
    """Process everything available now, then stop; raise if the query failed."""
    writer = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True)
    if name:
        writer = writer.queryName(name)
    query = writer.start()
    query.awaitTermination()
    if query.exception() is not None:
        raise RuntimeError(f"streaming query failed: {query.exception()}")
