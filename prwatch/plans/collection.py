"""The collection while batches of records are applied to it, one after the other.

Each batch commits only the records that it inserts or updates. The collection
after it is the newest snapshot together with the changes committed since, so a
batch costs as much as its own records and the keys of the collection, and not a
new copy of every document. ``snapshot`` writes the collection in full.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from prwatch.operators import versions
from prwatch.sources.snapshots import SnapshotTable


class BatchedCollection:
    """Snapshots and changes under ``root``, both numbered by the batches applied so far; snapshot 0 is ``initial``."""

    def __init__(self, spark: SparkSession, root: str, initial: DataFrame):
        self.snapshots = SnapshotTable(spark, f"{root}/collection")
        self.changes = SnapshotTable(spark, f"{root}/changes")
        if not self.snapshots.versions():
            self.snapshots.write(initial, version=0)

    def _parts(self) -> tuple[int, DataFrame, DataFrame | None]:
        """How many batches are applied, the newest snapshot and the changes since."""
        base = self.snapshots.current_version()
        later = [v for v in self.changes.versions() if v > base]
        return max([base, *later]), self.snapshots.read(base), self.changes.read(*later) if later else None

    def apply(self, records: DataFrame, batch: int) -> None:
        """Commit what batch number ``batch`` (from 1) of flattened records inserts and updates."""
        _, store, changes = self._parts()
        classified = versions.classify(versions.newest_versions(records), store, changes)
        self.changes.write(classified.filter(F.col("outcome") != versions.SKIP), version=batch)

    def snapshot(self) -> DataFrame:
        """The collection after all batches so far, written in full unless it already is."""
        applied, store, changes = self._parts()
        if changes is not None:
            self.snapshots.write(versions.apply_changes(store, versions.last_changes(changes)), version=applied)
        return self.snapshots.read(applied)
