"""Batches applied to a collection one after the other commit only what they change."""

from __future__ import annotations

import datetime as dt

from helpers import assert_same_rows, spark_rows
from pyspark.sql import functions as F

from prwatch.operators import versions
from prwatch.plans.collection import BatchedCollection
from prwatch.schemas import RECORD_FIELDS, STORE_SCHEMA


def documents(spark, *rows):
    """Stored documents of (doc_oid, pr_id, day of the version or None, title); other fields are alike."""
    same = {"repo_name": "a/b", "number": 1, "assignees_count": 0, "author_association": "", "labels": [], "body": "",
            "created_at": dt.datetime(2024, 1, 1), "state": "open"}
    return spark.createDataFrame(
        [tuple(({**same, "doc_oid": oid, "pr_id": pr, "title": title, "updated_at": day and dt.datetime(2024, 1, day)}).get(f)
               for f in STORE_SCHEMA.names) for oid, pr, day, title in rows], STORE_SCHEMA)


def records(spark, day, *rows):
    fetched = F.lit(dt.datetime(2024, 2, day)).alias("fetched_at")
    return documents(spark, *((None, *row) for row in rows)).select(*RECORD_FIELDS, fetched)


def test_batches_commit_changes_and_the_snapshot_has_them_all(spark, tmp_path):
    store = documents(spark, ("a", 1, 5, "first"), ("b", 1, 9, "second document"), ("c", 2, None, "no version"), ("d", 9, 5, "other"))
    batches = [records(spark, 1, (1, 6, "newer"), (3, 2, "new")),
               records(spark, 2, (1, 5, "late"), (2, 1, "versioned"), (3, 4, "new, changed")),
               records(spark, 3, (1, 6, "again"), (2, 1, "again"), (3, 3, "late")),
               records(spark, 4, (1, 7, "newest"))]
    merged = store
    for number, batch in enumerate(batches, 1):
        BatchedCollection(spark, str(tmp_path), store).apply(batch, number)
        merged = versions.upsert(merged, batch)
        if number == 2:
            assert_same_rows(spark_rows(BatchedCollection(spark, str(tmp_path), store).snapshot()), spark_rows(merged))
    collection = BatchedCollection(spark, str(tmp_path), store)
    outcomes = [sorted((r["pr_id"], r["outcome"]) for r in collection.changes.read(n).collect()) for n in (1, 2, 3, 4)]
    assert outcomes == [[(1, "updated"), (3, "inserted")], [(2, "updated"), (3, "updated")], [], [(1, "updated")]]
    assert_same_rows(spark_rows(collection.snapshot()), spark_rows(merged))
    assert collection.snapshots.versions() == [0, 2, 4]
