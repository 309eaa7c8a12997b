"""Versioned Parquet snapshots of a table, for upserts without a MERGE statement.

Plain Parquet has no MERGE, and a path must never be overwritten while a
plan still reads it. A snapshot table is therefore a folder of numbered
versions, ``<root>/v=000001/``, ``<root>/v=000002/`` ...; a write always goes
to a new version and is current only once its ``_SUCCESS`` marker exists.
A failed or interrupted write leaves an unmarked folder that readers ignore.
One writer per table is assumed.

File-system calls go through Hadoop's FileSystem API, so any URI the
cluster can reach (HDFS, object stores, local paths) works the same way.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession

_VERSION = re.compile(r"^v=(\d{6,})$")


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    return jpath.getFileSystem(conf), jpath


def exists(spark: SparkSession, path: str) -> bool:
    fs, jpath = _fs(spark, path)
    return bool(fs.exists(jpath))


def is_file(spark: SparkSession, path: str) -> bool:
    fs, jpath = _fs(spark, path)
    return bool(fs.exists(jpath)) and bool(fs.getFileStatus(jpath).isFile())


def list_names(spark: SparkSession, path: str) -> list[str]:
    """Names of the entries directly inside ``path`` (empty when it is missing)."""
    fs, jpath = _fs(spark, path)
    if not fs.exists(jpath):
        return []
    return [status.getPath().getName() for status in fs.listStatus(jpath)]


def write_marker(spark: SparkSession, path: str, name: str, text: str = "") -> None:
    """Create (or replace) a small marker file ``path/name``."""
    fs, jpath = _fs(spark, f"{path.rstrip('/')}/{name}")
    out = fs.create(jpath, True)
    out.write(bytearray(text.encode("utf-8")))
    out.close()


def read_marker(spark: SparkSession, path: str) -> str | None:
    fs, jpath = _fs(spark, path)
    if not fs.exists(jpath):
        return None
    stream = fs.open(jpath)
    reader = spark.sparkContext._jvm.java.io.BufferedReader(
        spark.sparkContext._jvm.java.io.InputStreamReader(stream, "UTF-8"))
    lines = []
    line = reader.readLine()
    while line is not None:
        lines.append(line)
        line = reader.readLine()
    reader.close()
    return "\n".join(lines)


class SnapshotTable:
    """A table kept as numbered, write-once Parquet versions under ``root``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def versions(self) -> list[int]:
        """Committed versions, oldest first."""
        found = []
        for name in list_names(self.spark, self.root):
            m = _VERSION.match(name)
            if m and exists(self.spark, f"{self.root}/{name}/_SUCCESS"):
                found.append(int(m.group(1)))
        return sorted(found)

    def path_of(self, version: int) -> str:
        return f"{self.root}/v={version:06d}"

    def current_version(self) -> int | None:
        found = self.versions()
        return found[-1] if found else None

    def read(self, *versions: int) -> DataFrame:
        """The rows of the given versions together, or of the newest."""
        versions = versions or tuple(self.versions()[-1:])
        if not versions:
            raise FileNotFoundError(f"no committed snapshot under {self.root}")
        return self.spark.read.parquet(*map(self.path_of, versions))

    def write(self, df: DataFrame, version: int | None = None) -> int:
        """Write ``df`` as a new version and return its number.

        By default the number is one above every folder present, committed or
        not, so a retried write never reuses a half-written folder. A caller
        that numbers versions itself may name one; an uncommitted folder of
        that number is replaced, a committed one is an error.
        """
        if version is None:
            taken = [int(m.group(1)) for m in (_VERSION.match(n) for n in list_names(self.spark, self.root)) if m]
            version = max(taken, default=0) + 1
            df.write.mode("errorifexists").parquet(self.path_of(version))
            return version
        if version in self.versions():
            raise FileExistsError(f"snapshot {self.path_of(version)} is already committed")
        df.write.mode("overwrite").parquet(self.path_of(version))
        return version
