"""Ingest jobs: sync the top repositories' PRs from the raw feed into the stored collection.

The sync reads the listing and the feed with declared schemas, picks the
top repositories, quarantines null-key rows in a reject table, flattens the
rest, reduces them to one winner per PR and upserts the winners into the
collection. The new collection is written as a new snapshot version, never
over the version being read, next to the rejects and the per-repository
counts. Replaying the same feed leaves the collection unchanged.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from prwatch.functions.records import flatten
from prwatch.operators import repos, versions
from prwatch.plans.collection import BatchedCollection
from prwatch.schemas import STORE_SCHEMA
from prwatch.session import new_work_dir
from prwatch.sources import json_lines
from prwatch.sources.buckets import BucketedTable
from prwatch.sources.snapshots import SnapshotTable, exists, write_marker
from prwatch.sources.tables import Tables


@dataclass
class FeedChanges:
    """What a feed changes in a collection: ``changes`` has the inserted and updated records, ``feed`` the top repositories' rows."""

    top: DataFrame
    feed: DataFrame
    changes: DataFrame
    rejects: DataFrame


@dataclass
class SyncResult:
    collection: DataFrame
    changes: DataFrame
    counts: DataFrame
    rejects: DataFrame
    snapshot: str


def find_changes(t: Tables, store: DataFrame, out_dir: str, raw: DataFrame | None = None) -> FeedChanges:
    """Compare the feed (``raw``, or the one in ``t``) with ``store``; write the changes and the rejects under ``out_dir``."""
    top = repos.top_repos(t.repositories())
    feed = repos.top_repo_prs(top, t.raw_prs() if raw is None else raw).drop("rank")
    accepted, rejects = versions.split_rejects(feed)
    classified = versions.classify(versions.newest_versions(flatten(accepted)), store)
    return FeedChanges(top, feed, _written(classified.filter(F.col("outcome") != versions.SKIP), f"{out_dir}/changes"),
                       _written(rejects, f"{out_dir}/rejects"))


def sync(spark: SparkSession, tables_dir: str, out_dir: str | None = None, store: DataFrame | None = None,
         raw: DataFrame | None = None) -> SyncResult:
    """Sync a feed into ``store`` and write the outputs; both are the tables in ``tables_dir`` by default.

    The collection snapshot, the inserted and updated records, the rejects and
    the counts go under ``out_dir`` (a new folder under the checkpoint root by
    default). The changes are written first, and the collection and the counts
    follow from them, so the feed is reduced to its winners once.
    """
    t = Tables(spark, tables_dir)
    out_dir = out_dir or new_work_dir(spark, "ingest")
    store = t.store() if store is None else store
    found = find_changes(t, store, out_dir, raw)
    snapshots = SnapshotTable(spark, f"{out_dir}/collection")
    version = snapshots.write(versions.apply_changes(store, found.changes))
    counts = _written(versions.repo_pr_counts(found.top, found.feed, found.changes), f"{out_dir}/counts")
    return SyncResult(snapshots.read(version), found.changes, counts, found.rejects, snapshots.path_of(version))


def sync_json_lines(spark: SparkSession, tables_dir: str, feed_path: str, out_dir: str | None = None) -> SyncResult:
    """Sync a feed of JSON lines. Lines that hold no usable record are written to ``out_dir/rejected_lines`` with a reason."""
    out_dir = out_dir or new_work_dir(spark, "json-sync")
    records, rejected = json_lines.read_prs(spark, feed_path)
    rejected.write.parquet(f"{out_dir}/rejected_lines")
    return sync(spark, tables_dir, out_dir, raw=records)


def sync_buckets(spark: SparkSession, tables_dir: str, collection: BucketedTable, out_dir: str,
                 raw: DataFrame | None = None) -> DataFrame:
    """Sync a feed into a bucketed collection, of which only buckets with a change are written anew.

    Of the others, no more than ids and versions are read. Returns one row per
    bucket that holds a document: bucket, documents, inserted, updated and
    whether it was rewritten. Rejects are written under ``out_dir``.
    """
    changes = find_changes(Tables(spark, tables_dir), collection.read(), out_dir, raw).changes
    outcomes = changes.groupBy(collection.bucket().alias("bucket")).agg(
        *(F.count_if(F.col("outcome") == o).alias(o) for o in (versions.INSERT, versions.UPDATE)))
    touched = [r["bucket"] for r in outcomes.collect()]
    if touched:
        collection.replace(touched, versions.apply_changes(collection.read(touched), changes))
    documents = collection.read().groupBy(collection.bucket().alias("bucket")).agg(F.count("*").alias("documents"))
    counts = [F.coalesce(o, F.lit(0)).alias(o) for o in (versions.INSERT, versions.UPDATE)]
    return (documents.join(outcomes, "bucket", "left").select("bucket", "documents", *counts)
            .withColumn("rewritten", F.col(versions.INSERT) + F.col(versions.UPDATE) > 0))


def bucketed_sync(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store the collection in buckets, then sync the top repositories' PRs into it."""
    work_dir = new_work_dir(spark, "bucketed-sync")
    collection = BucketedTable(spark, f"{work_dir}/collection", STORE_SCHEMA, "pr_id")
    collection.create(Tables(spark, tables_dir).store())
    return sync_buckets(spark, tables_dir, collection, work_dir)


def _written(frame: DataFrame, path: str) -> DataFrame:
    frame.write.mode("overwrite").parquet(path)
    return frame.sparkSession.read.parquet(path)


def ingest_sync(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The collection after syncing the top repositories' PRs from the whole feed."""
    return sync(spark, tables_dir).collection


def repo_pr_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per top repository: raw rows fetched and PRs inserted or updated by one sync."""
    return sync(spark, tables_dir).counts


def pr_upsert(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Merge every accepted raw PR version (all repositories) into the collection."""
    t = Tables(spark, tables_dir)
    store = t.store()
    merged = versions.upsert(store, versions.incoming_records(t.raw_prs()))
    snapshots = SnapshotTable(spark, f"{new_work_dir(spark, 'upsert')}/collection")
    return snapshots.read(snapshots.write(merged))


def pr_upsert_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Split the feed into accepted rows and rejects; both are written, the rejects returned."""
    accepted, rejects = versions.split_rejects(Tables(spark, tables_dir).raw_prs())
    out = new_work_dir(spark, "rejects")
    accepted.write.mode("overwrite").parquet(f"{out}/accepted")
    rejects.write.mode("overwrite").parquet(f"{out}/rejects")
    return spark.read.parquet(f"{out}/rejects")


def store_dedup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compact the collection to one document per PR id, written as a new snapshot."""
    compact = versions.dedup_store(Tables(spark, tables_dir).store())
    snapshots = SnapshotTable(spark, f"{new_work_dir(spark, 'dedup')}/collection")
    return snapshots.read(snapshots.write(compact))


# Replay in fetch-batch order ---------------------------------------------------------------

PROGRESS = "PROGRESS"


def replay(spark: SparkSession, tables_dir: str, work_dir: str, stop_after: int | None = None) -> DataFrame | None:
    """Apply the top repositories' feed one fetch batch at a time, in ``fetched_at`` order.

    Every batch commits its changes to the collection and then its statistics,
    which say that the batch is done; a restarted run continues after the last
    one, and does not apply a batch again of which only the statistics are
    missing. After the last batch, the collection is written as a snapshot.
    Only the batch times and counts reach the driver (one row per weekly
    fetch). Returns the per-batch statistics once every batch is applied, or
    None when stopped early.
    """
    t = Tables(spark, tables_dir)
    top = repos.top_repos(t.repositories())
    feed = repos.top_repo_prs(top, t.raw_prs()).drop("rank")
    counts = F.count(F.lit(1)).alias("rows"), F.count_if(F.col("id").isNull()).alias("rejected")
    batches = feed.groupBy("fetched_at").agg(*counts).orderBy("fetched_at").collect()
    collection = BatchedCollection(spark, work_dir, t.store())
    applied = 0
    for i, (fetched_at, rows, rejected) in enumerate(batches):
        stats_path = f"{work_dir}/stats/batch={i:06d}"
        if exists(spark, f"{stats_path}/_SUCCESS"):
            continue
        if stop_after is not None and applied >= stop_after:
            return None
        if i + 1 not in collection.changes.versions():
            accepted, _ = versions.split_rejects(feed.filter(F.col("fetched_at") == F.lit(fetched_at)))
            collection.apply(flatten(accepted), batch=i + 1)
        inserted, updated = collection.changes.read(i + 1).agg(
            *(F.count_if(F.col("outcome") == o) for o in (versions.INSERT, versions.UPDATE))).first()
        stats = spark.createDataFrame(
            [(fetched_at, rows, rejected, inserted, updated, rows - rejected - inserted - updated)],
            "fetched_at timestamp, rows bigint, rejected bigint, inserted bigint, updated bigint, skipped bigint")
        stats.write.mode("overwrite").parquet(stats_path)
        write_marker(spark, work_dir, PROGRESS, f"batch={i:06d}")
        applied += 1
    collection.snapshot()
    return spark.read.parquet(f"{work_dir}/stats").drop("batch")


def ingest_replay_restart(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Replay batch by batch, stopping after two batches and restarting to finish."""
    work = new_work_dir(spark, "replay")
    replay(spark, tables_dir, work, stop_after=2)
    return replay(spark, tables_dir, work)



# Reference SQL ------------------------------------------------------------------------------
# A DuckDB statement over views named after the input tables, stating what the
# job of the same name returns, so the two can be checked against each other.

PR_UPSERT_REJECTS_SQL = "SELECT *, 'null key' AS reason FROM pr_raw WHERE id IS NULL"

STORE_DEDUP_SQL = """
SELECT * FROM pr_store
QUALIFY row_number() OVER (PARTITION BY pr_id ORDER BY updated_at DESC NULLS LAST, doc_oid) = 1
"""

REPO_PR_COUNTS_SQL = """
WITH best AS (SELECT full_name, max(stars) AS stars FROM repositories GROUP BY full_name),
top AS (
  SELECT full_name FROM best WHERE stars > 100
  QUALIFY row_number() OVER (ORDER BY stars DESC, full_name) <= 10
),
feed AS (SELECT r.* FROM pr_raw r JOIN top t ON r.repo_name = t.full_name),
win AS (
  SELECT id, max(coalesce(updated_at, TIMESTAMPTZ '1970-01-01 00:00:00+00')) AS u
  FROM feed WHERE id IS NOT NULL GROUP BY id
),
stored AS (
  SELECT pr_id, updated_at FROM pr_store
  QUALIFY row_number() OVER (PARTITION BY pr_id ORDER BY doc_oid) = 1
),
changed AS (
  SELECT w.id FROM win w LEFT JOIN stored s ON s.pr_id = w.id
  WHERE s.pr_id IS NULL OR s.updated_at IS NULL OR timezone('UTC', s.updated_at) < w.u
),
per_repo AS (SELECT DISTINCT f.repo_name, f.id FROM feed f JOIN changed c ON c.id = f.id)
SELECT t.full_name AS repo_name,
       (SELECT count(*) FROM pr_raw r WHERE r.repo_name = t.full_name) AS fetched,
       (SELECT count(*) FROM per_repo p WHERE p.repo_name = t.full_name) AS upserted
FROM top t
"""
