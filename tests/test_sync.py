"""Laws of the sync: replaying a feed changes nothing, nothing is deleted, streams equal batches."""

from __future__ import annotations

import pytest
from conftest import data_dir
from helpers import assert_same_rows, spark_rows

from prwatch.operators import versions
from prwatch.plans import ingest, requests
from prwatch.plans.detector import production_model
from prwatch.sources.snapshots import SnapshotTable
from prwatch.sources.tables import Tables
from prwatch.streaming import feed as feed_stream
from prwatch.streaming import requests as request_stream


@pytest.mark.parametrize("tables", ["sf0.001", "odd"])
def test_replaying_the_feed_changes_nothing(spark, tables):
    first = ingest.sync(spark, data_dir(tables)).collection
    again = ingest.sync(spark, data_dir(tables), store=first)
    assert again.changes.count() == 0
    assert_same_rows(spark_rows(again.collection), spark_rows(first))


@pytest.mark.parametrize("tables", ["sf0.001", "odd"])
def test_upsert_deletes_nothing_and_is_idempotent(spark, tables):
    t = Tables(spark, data_dir(tables))
    store = t.store()
    merged = versions.upsert(store, versions.incoming_records(t.raw_prs())).cache()
    kept = {r["doc_oid"] for r in merged.select("doc_oid").collect()}
    assert {r["doc_oid"] for r in store.select("doc_oid").collect()} <= kept
    assert_same_rows(spark_rows(versions.upsert(merged, versions.incoming_records(t.raw_prs()))),
                     spark_rows(merged))


def test_stream_upserts_equal_one_batch_sync(spark):
    tables_dir = data_dir("sf0.001")
    assert_same_rows(spark_rows(feed_stream.ingest_stream(spark, tables_dir)),
                     spark_rows(ingest.ingest_sync(spark, tables_dir)))


def test_replay_with_restart_equals_one_batch_sync(spark, tmp_path):
    tables_dir = data_dir("sf0.001")
    work = str(tmp_path / "replay")
    assert ingest.replay(spark, tables_dir, work, stop_after=2) is None
    stats = ingest.replay(spark, tables_dir, work)
    snapshots = SnapshotTable(spark, f"{work}/collection")
    final = snapshots.read(max(snapshots.versions()))
    assert_same_rows(spark_rows(final), spark_rows(ingest.ingest_sync(spark, tables_dir)))
    fetched = ingest.repo_pr_counts(spark, tables_dir).agg({"fetched": "sum"}).first()[0]
    assert stats.agg({"rows": "sum"}).first()[0] == fetched


def test_replay_writes_the_collection_once_and_not_per_batch(spark, tmp_path):
    tables_dir, work = data_dir("sf0.001"), str(tmp_path / "replay")
    stats = ingest.replay(spark, tables_dir, work).orderBy("fetched_at").collect()
    assert SnapshotTable(spark, f"{work}/collection").versions() == [0, len(stats)]
    changes = SnapshotTable(spark, f"{work}/changes")
    assert [changes.read(i).count() for i in range(1, len(stats) + 1)] == [r["inserted"] + r["updated"] for r in stats]


def test_stream_answers_equal_batch_answers(spark):
    tables_dir = data_dir("sf0.001")
    assert_same_rows(spark_rows(request_stream.score_requests_stream(spark, tables_dir)),
                     spark_rows(requests.score_requests_batch(spark, tables_dir)))


def test_scoring_stream_restarts_after_a_crash_in_its_first_write(spark, tmp_path):
    tables_dir = data_dir("sf0.001")
    t = Tables(spark, tables_dir)
    model = production_model(t)
    rows = t.raw_prs().orderBy("fetched_at").collect()
    landing = str(tmp_path / "landing")

    def land(part):
        spark.createDataFrame(part, t.raw_prs().schema).coalesce(1).write.mode("append").parquet(landing)

    out = tmp_path / "out"
    (out / "scored" / "batch=0" / "_temporary").mkdir(parents=True)
    step = len(rows) // 5 + 1
    for at in (0, step):
        land(rows[at:at + step])
    feed_stream.score_stream_to(spark, landing, model, str(out), max_files=1)
    for at in range(2 * step, len(rows), step):
        land(rows[at:at + step])
    pieces = feed_stream.score_stream_to(spark, landing, model, str(out), max_files=1)
    whole = feed_stream.score_prs_stream(spark, tables_dir)
    keys = ["id", "updated_at"]
    assert pieces.count() == pieces.select(*keys).distinct().count()
    assert_same_rows(spark_rows(pieces.select(*keys)), spark_rows(whole.select(*keys)))
