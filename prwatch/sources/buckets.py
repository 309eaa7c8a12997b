"""A table in buckets of its key, of which a write replaces only some.

Every write puts its buckets into a folder of its own and then commits a list of
the folder that each bucket is read from. Readers go by the newest committed
list, so they see the table before a write or after it, and files of buckets
that a write does not touch stay as they are. One writer per table is assumed.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from prwatch.sources.snapshots import SnapshotTable, list_names

BUCKETS = 256


class BucketedTable:
    """``buckets`` parts of a table by the remainder of an integer key; rows with a null key are in bucket 0."""

    def __init__(self, spark: SparkSession, root: str, schema: T.StructType, key: str, buckets: int = BUCKETS):
        self.spark, self.root, self.schema, self.key, self.buckets = spark, root.rstrip("/"), schema, key, buckets
        self.lists = SnapshotTable(spark, f"{self.root}/lists")

    def bucket(self) -> Column:
        return F.coalesce(F.pmod(self.key, F.lit(self.buckets)), F.lit(0)).cast("int")

    def folders(self) -> dict[int, str]:
        """The folder of each bucket that has rows."""
        return {r["bucket"]: r["folder"] for r in self.lists.read().collect()}

    def read(self, buckets: Iterable[int] | None = None) -> DataFrame:
        """The rows of the given buckets, or of all."""
        folders = self.folders()
        paths = [f"{self.root}/{folders[b]}" for b in sorted(folders if buckets is None else folders.keys() & set(buckets))]
        return self.spark.read.schema(self.schema).parquet(*paths) if paths else self.spark.createDataFrame([], self.schema)

    def create(self, rows: DataFrame) -> None:
        self._commit({}, rows)

    def replace(self, buckets: Iterable[int], rows: DataFrame) -> None:
        """Let ``rows`` take the place of all rows in ``buckets``; they must belong there."""
        gone = set(buckets)
        self._commit({b: f for b, f in self.folders().items() if b not in gone}, rows)

    def _commit(self, kept: dict[int, str], rows: DataFrame) -> None:
        write = f"data/{uuid.uuid4().hex}"
        # Rebalancing cuts large buckets into several files and puts small ones into one task.
        (rows.select(*self.schema.names, self.bucket().alias("_bucket")).hint("rebalance", "_bucket")
         .write.partitionBy("_bucket").parquet(f"{self.root}/{write}"))
        new = {int(name.partition("=")[2]): f"{write}/{name}" for name in list_names(self.spark, f"{self.root}/{write}")
               if name.startswith("_bucket=")}
        self.lists.write(self.spark.createDataFrame(sorted((kept | new).items()), "bucket int, folder string").coalesce(1))
