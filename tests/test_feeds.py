"""Broken JSON lines, bucketed collections, vocabulary upkeep and gaps in PR numbers."""

from __future__ import annotations

import json
import os

import pytest
from conftest import data_dir
from helpers import assert_same_rows, spark_rows

from prwatch.operators import gaps, tfidf
from prwatch.plans import ingest, vocabulary
from prwatch.schemas import STORE_SCHEMA
from prwatch.sources import json_lines
from prwatch.sources.buckets import BucketedTable
from prwatch.sources.snapshots import SnapshotTable
from prwatch.sources.tables import Tables


def test_broken_lines_are_rejected_whole_and_the_others_read(spark, tmp_path):
    title = "Ünï \\ \" \t\n\r\x01\x7f   🙂  end "
    good = [{"id": 1, "title": title, "labels": [{"name": "bug"}], "updated_at": "2024-02-29T23:59:59.123456Z", "more": [1]},
            {"id": 2, "additions": None}, {"id": 3, "body": "{\"id\": 4"}]
    lines = {json.dumps(r, ensure_ascii=i == 0): None for i, r in enumerate(good)}
    lines |= {json.dumps({"title": "x"}): "null key", '{"id": null}': "null key"}
    lines |= dict.fromkeys(['{"id": 5, "title": "cut', '{"id": 6', '{"id": 7} {"id": 8}', '{"id": 9}]', "[1]", "null", "17", "no JSON", "",
                            '{"id": "ten"}', '{"id": 11, "labels": 3}'], "unparsable record")
    path = tmp_path / "feed.json"
    path.write_bytes("\n".join(lines).encode() + b"\n")
    read, rejected = json_lines.read_prs(spark, str(path))
    rows = {r["id"]: r for r in read.collect()}
    assert set(rows) == {1, 2, 3}
    assert rows[1]["title"] == title and rows[1]["labels"][0]["name"] == "bug"
    assert rows[1]["updated_at"].microsecond == 123456
    assert rows[3]["body"] == '{"id": 4' and rows[2]["title"] is None
    assert {r["line"]: r["reason"] for r in rejected.collect()} == {k: v for k, v in lines.items() if v}


@pytest.mark.parametrize("tables", ["sf0.001", "odd"])
def test_buckets_together_equal_the_plain_sync(spark, tmp_path, tables):
    tables_dir = data_dir(tables)
    t = Tables(spark, tables_dir)
    collection = BucketedTable(spark, str(tmp_path / "collection"), STORE_SCHEMA, "pr_id", 16)
    collection.create(t.store())
    old = collection.read()
    first = {r["bucket"]: r for r in ingest.sync_buckets(spark, tables_dir, collection, str(tmp_path / "first")).collect()}
    plain = ingest.sync(spark, tables_dir)
    assert_same_rows(spark_rows(collection.read()), spark_rows(plain.collection))
    assert_same_rows(spark_rows(old), spark_rows(t.store()))
    assert sum(r["inserted"] + r["updated"] for r in first.values()) == plain.changes.count()
    assert sum(r["documents"] for r in first.values()) == plain.collection.count()

    folders = collection.folders()
    again = ingest.sync_buckets(spark, tables_dir, collection, str(tmp_path / "again")).collect()
    assert not any(r["rewritten"] for r in again) and collection.folders() == folders

    one = t.raw_prs().where("id is not null").join(plain.changes.select("repo_name").distinct(), "repo_name", "left_semi").limit(1)
    newer = spark.createDataFrame([{**r.asDict(recursive=True), "updated_at": r["updated_at"].replace(year=2200)} for r in one.collect()],
                                  t.raw_prs().schema)
    ingest.sync_buckets(spark, tables_dir, collection, str(tmp_path / "one"), newer)
    changed = {b for b, folder in collection.folders().items() if folders[b] != folder}
    assert changed == {newer.first()["id"] % 16}
    assert all(os.path.isdir(tmp_path / "collection" / folder) for folder in folders.values())


def test_an_empty_bucketed_table(spark, tmp_path):
    collection = BucketedTable(spark, str(tmp_path / "collection"), STORE_SCHEMA, "pr_id")
    collection.create(spark.createDataFrame([], STORE_SCHEMA))
    assert collection.read().collect() == [] and collection.folders() == {}


@pytest.mark.parametrize("tables", ["sf0.001", "odd"])
def test_refreshed_vocabulary_equals_a_full_count(spark, tmp_path, tables):
    tables_dir = data_dir(tables)
    store = Tables(spark, tables_dir).store()
    stats = SnapshotTable(spark, str(tmp_path / "terms"))
    stats.write(tfidf.term_stats(tfidf.with_tokens(store)))
    synced = ingest.sync(spark, tables_dir)
    rows = vocabulary.refresh(store, synced.changes, stats)
    full = tfidf.with_tokens(synced.collection)
    assert_same_rows(spark_rows(stats.read()), spark_rows(tfidf.term_stats(full)))
    assert_same_rows(spark_rows(rows.drop("old_index")), spark_rows(tfidf.vocabulary_table(full)))
    before = {r["term"]: r["term_index"] for r in tfidf.vocabulary_table(tfidf.with_tokens(store)).collect()}
    assert {r["term"]: r["old_index"] for r in rows.collect()} == {r["term"]: before.get(r["term"]) for r in rows.collect()}
    again = vocabulary.refresh(synced.collection, ingest.sync(spark, tables_dir, store=synced.collection).changes, stats)
    assert_same_rows(spark_rows(again.drop("old_index")), spark_rows(rows.drop("old_index")))
    assert all(r["old_index"] == r["term_index"] for r in again.collect())


@pytest.mark.parametrize("block", [1, 3, 1000])
def test_gaps_between_delivered_numbers(spark, block):
    delivered = {"a": [2, 3, 3, 7, 0, -5], "b": [], "c": [1, 2], "A ": [5], None: [2]}
    stored = {"a": [3, 5, 5, 9], "b": [2, 4], "c": [2], "d": [0]}
    frame = lambda numbers: spark.createDataFrame([(r, n) for r, own in numbers.items() for n in own], "repo_name string, number long")
    got = gaps.number_gaps(frame(delivered), frame(stored), block).collect()
    assert sorted(tuple(r) for r in got if r["repo_name"]) == [
        ("A ", 1, 4, 4, 0), ("a", 1, 1, 1, 0), ("a", 4, 6, 3, 1), ("a", 8, 9, 2, 1), ("b", 1, 4, 4, 2)]
