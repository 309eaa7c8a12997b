"""Which version of a PR wins, and which differences a sync skips, against plain Python."""

from __future__ import annotations

import datetime as dt
import os
from collections import defaultdict

import pyarrow.parquet as pq
import pytest
from conftest import data_dir
from helpers import norm

from prwatch.plans import feed

EPOCH = dt.datetime(1970, 1, 1)
FIELDS = ("repo_name", "pr_id", "number", "additions", "deletions", "changed_files", "assignees_count", "commits_count",
          "author_association", "labels", "title", "body", "created_at", "merged_at", "updated_at", "closed_at", "state")


def python_newest(tables_dir: str) -> dict[int, list[dict]]:
    """The rows of each PR that may win: highest ``updated_at``, then earliest ``fetched_at``."""
    versions = defaultdict(list)
    for raw in pq.read_table(os.path.join(tables_dir, "pr_raw.parquet")).to_pylist():
        row = {k: norm(v) for k, v in raw.items() if k not in ("labels", "assignees")}
        row |= {k: row[k] or "" for k in ("author_association", "title", "body")}
        row |= {"pr_id": row["id"], "commits_count": row["commits"], "updated_at": row["updated_at"] or EPOCH,
                "assignees_count": len(raw["assignees"] or []),
                "labels": tuple(None if x is None else x["name"] for x in raw["labels"] or [])}
        if row["id"] is not None:
            versions[row["id"]].append(row)
    best = {}
    for pr_id, rows in versions.items():
        order = lambda r: (EPOCH - r["updated_at"], r["fetched_at"] is None, r["fetched_at"] or EPOCH)
        least = min(map(order, rows))
        best[pr_id] = [r for r in rows if order(r) == least]
    return best


@pytest.mark.parametrize("tables", ["sf0.001", "odd"])
def test_newest_version_of_each_pr(spark, tables):
    best = python_newest(data_dir(tables))
    rows = feed.raw_latest_versions(spark, data_dir(tables)).collect()
    assert sorted(r["pr_id"] for r in rows) == sorted(best)
    for r in rows:
        got = {k: norm(r[k]) for k in (*FIELDS, "fetched_at")}
        assert got in [{k: w[k] for k in got} for w in best[r["pr_id"]]]


@pytest.mark.parametrize("tables", ["sf0.001", "odd"])
def test_skipped_conflicts_list_the_fields_that_differ(spark, tables):
    best = python_newest(data_dir(tables))
    stored = {}
    for raw in pq.read_table(os.path.join(data_dir(tables), "pr_store.parquet")).to_pylist():
        row = {k: norm(v) for k, v in raw.items()}
        if row["pr_id"] not in stored or row["doc_oid"] < stored[row["pr_id"]]["doc_oid"]:
            stored[row["pr_id"]] = row
    want = {}
    for pr_id in best.keys() & stored.keys():
        s = stored[pr_id]
        if s["updated_at"] == best[pr_id][0]["updated_at"]:
            want[pr_id] = [sorted(f for f in FIELDS if w[f] != s[f]) for w in best[pr_id]]
    got = {r["pr_id"]: r for r in feed.skipped_conflicts(spark, data_dir(tables)).collect()}
    assert got.keys() <= want.keys()
    for pr_id, fields in want.items():
        assert (got[pr_id]["fields"] if pr_id in got else []) in fields
        assert pr_id not in got or got[pr_id]["doc_oid"] == stored[pr_id]["doc_oid"]
