"""Refreshes, alerts, back-tests and reports on flags against pandas and NumPy versions of the same rules."""

from __future__ import annotations

import json
import os
import statistics

import numpy as np
import pandas as pd
import pytest
from conftest import data_dir
from helpers import COUNTS, numpy_errors, numpy_squares, numpy_vectors, threshold_of

from prwatch.operators import metrics
from prwatch.plans import ingest, monitoring, requests
from prwatch.plans.preprocess import EmptyCollection

EPOCH = pd.Timestamp("1970-01-01")


def table(tables_dir: str, name: str) -> pd.DataFrame:
    return pd.read_parquet(os.path.join(tables_dir, f"{name}.parquet"))


def feed(tables_dir: str) -> pd.DataFrame:
    """Raw rows with a key as stored records, in fetch order; a missing version is the epoch."""
    raw = table(tables_dir, "pr_raw").dropna(subset=["id"]).sort_values("fetched_at", kind="stable")
    size = lambda names: 0 if names is None else len(names)
    return raw.assign(pr_id=raw["id"].astype(int), updated_at=raw["updated_at"].dt.tz_localize(None).fillna(EPOCH),
                      assignees_count=raw["assignees"].map(size), commits_count=raw["commits"],
                      labels=raw["labels"].map(lambda ls: [x["name"] for x in ls] if ls is not None else []))


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
def test_synced_changes_match_a_plain_search(spark, tables):
    tables_dir = data_dir(tables)
    stars = table(tables_dir, "repositories").groupby("full_name")["stars"].max()
    top = sorted(stars[stars > 100].items(), key=lambda r: (-r[1], r[0]))[:10]
    rows = feed(tables_dir)
    rows = rows[rows["repo_name"].isin([name for name, _ in top])]
    stored = table(tables_dir, "pr_store").sort_values("doc_oid").drop_duplicates("pr_id").set_index("pr_id")["updated_at"]
    want = {}
    for pr_id, version in rows.groupby("pr_id")["updated_at"].max().items():
        if pr_id not in stored.index:
            want[pr_id] = (version, "inserted")
        elif pd.isna(stored[pr_id]) or stored[pr_id] < version:
            want[pr_id] = (version, "updated")
    changes = ingest.sync(spark, tables_dir).changes.select("pr_id", "updated_at", "outcome", "fetched_at").toPandas()
    assert {r.pr_id: (r.updated_at, r.outcome) for r in changes.itertuples()} == want
    first_fetch = rows.groupby(["pr_id", "updated_at"])["fetched_at"].min()
    for r in changes.itertuples():
        assert r.fetched_at == first_fetch[r.pr_id, r.updated_at].tz_localize(None)


def test_alerts_compare_with_the_replaced_document(spark):
    tables_dir = data_dir("sf0.001")
    got = monitoring.sync_anomaly_alerts(spark, tables_dir).toPandas()
    store = table(tables_dir, "pr_store").sort_values("doc_oid").drop_duplicates("pr_id")
    old = dict(zip(store["pr_id"], numpy_errors(store, tables_dir)))
    limit = threshold_of(tables_dir)
    for r in got.itertuples():
        assert pd.isna(r.old_error) if r.outcome == "inserted" else r.old_error == pytest.approx(old[r.pr_id])
        assert r.alert == int(r.new_error > limit and not r.old_error > limit)
    assert set(got["outcome"]) == {"inserted", "updated"}
    synced = ingest.sync(spark, tables_dir).collection
    assert monitoring.sync_anomaly_alerts(spark, tables_dir, store=synced).count() == 0


def test_refreshed_detector_follows_its_own_errors(spark):
    tables_dir = data_dir("sf0.001")
    got = monitoring.refresh_detector(spark, tables_dir).toPandas()
    assert len(got) == ingest.sync(spark, tables_dir).collection.count()
    errors = got["reconstruction_error"]
    assert (got["prediction"] == (errors > errors.mean() + 2 * errors.std(ddof=0)).astype(int)).all()


def test_backtest_learns_nothing_from_later_prs(spark, tmp_path):
    store = table(data_dir("sf0.001"), "pr_store")
    split = pd.Timestamp(store["created_at"].max().year, 1, 1)
    later = store.index[store["created_at"] >= split]
    columns = ["doc_oid", "reconstruction_error", "threshold", "prediction"]
    plain = monitoring.backtest_detector(spark, data_dir("sf0.001")).select(columns).toPandas().set_index("doc_oid")
    assert set(plain.index) == set(store.loc[later, "doc_oid"])
    assert (plain["prediction"] == (plain["reconstruction_error"] > plain["threshold"]).astype(int)).all()

    spark.read.parquet(os.path.join(data_dir("sf0.001"), "pr_store.parquet")).filter(
        f"doc_oid <> '{store.loc[later[0], 'doc_oid']}'").write.parquet(str(tmp_path / "pr_store.parquet"))
    without = monitoring.backtest_detector(spark, str(tmp_path)).select(columns).toPandas().set_index("doc_oid")
    assert len(without) == len(plain) - 1
    pd.testing.assert_frame_equal(without.sort_index(), plain.loc[without.index].sort_index(), rtol=1e-6)
    with pytest.raises(EmptyCollection):
        monitoring.backtest_detector(spark, data_dir("sf0.001"), split=pd.Timestamp("1999-01-01").to_pydatetime())


@pytest.mark.parametrize("tables", ["sf0.001", "odd"])
def test_flag_history_scores_every_version(spark, tables):
    tables_dir = data_dir(tables)
    names = table(tables_dir, "model_versions").set_index("stage")["model_version"]
    store = table(tables_dir, "pr_store").sort_values("doc_oid")
    store["updated_at"] = store["updated_at"].fillna(EPOCH)
    stored = store.drop_duplicates(["pr_id", "updated_at"]).assign(fetched_at=None)
    columns = ["pr_id", "updated_at", "fetched_at", "title", "body", "labels", "author_association", *COUNTS]
    rows = feed(tables_dir)
    earliest = rows[rows["fetched_at"] == rows.groupby(["pr_id", "updated_at"])["fetched_at"].transform("min")]
    known = set(zip(stored["pr_id"], stored["updated_at"]))
    earliest = earliest[[key not in known for key in zip(earliest["pr_id"], earliest["updated_at"])]]
    versions = pd.concat([stored[columns].astype(object), earliest[columns].astype(object)])
    want = {}
    for stage, name in names.items():
        for pr_id, version, error in zip(versions["pr_id"], versions["updated_at"], numpy_errors(versions, tables_dir, stage)):
            key = (pr_id, version, name)
            want[key] = max(error, want.get(key, 0))
    got = monitoring.pr_flag_history(spark, tables_dir).toPandas()
    assert len(got) == len(want)
    limits = {name: threshold_of(tables_dir, stage) for stage, name in names.items()}
    first = {}
    for (pr_id, version, name), error in sorted(want.items()):
        if error > limits[name]:
            first.setdefault((pr_id, name), version)
    for r in got.itertuples():
        assert r.reconstruction_error == pytest.approx(want[r.pr_id, r.updated_at, r.model_version], rel=1e-9, abs=1e-12)
        assert r.prediction == int(r.reconstruction_error > limits[r.model_version])
        flagged = first.get((r.pr_id, r.model_version))
        assert pd.isna(r.first_flagged_at) if flagged is None else r.first_flagged_at == flagged


def test_serving_skew_matches_numpy(spark):
    tables_dir = data_dir("sf0.01")
    got = monitoring.serving_skew(spark, tables_dir).orderBy("position").toPandas()
    answered = {r["request_id"] for r in requests.score_requests_batch(spark, tables_dir).filter("status = 200").collect()}
    log = table(tables_dir, "score_requests").drop_duplicates("request_id")
    served = np.array([json.loads(p)["features"] for i, p in zip(log["request_id"], log["payload"]) if i in answered], dtype=np.float32)
    for name, x in (("stored", numpy_vectors(table(tables_dir, "pr_store"), tables_dir)), ("served", served.astype(float))):
        np.testing.assert_allclose(got[f"{name}_mean"], x.mean(axis=0), rtol=1e-9, atol=1e-12)
        np.testing.assert_allclose(got[f"{name}_std"], x.std(axis=0), rtol=1e-9, atol=1e-12)
    assert (got["shift"].isna() == (got["stored_std"] == 0)).all()
    assert got["term"].isna().sum() == 5


def test_explanations_and_outcomes_match_numpy(spark):
    tables_dir = data_dir("sf0.01")
    store = table(tables_dir, "pr_store")
    squares = numpy_squares(store, tables_dir)
    store["prediction"] = (squares.mean(axis=1) > threshold_of(tables_dir)).astype(int)
    shares = np.column_stack([squares[:, :5], squares[:, 5:].sum(axis=1)]) / squares.sum(axis=1, keepdims=True)
    want = {d: s for d, s, p in zip(store["doc_oid"], shares, store["prediction"]) if p}
    got = monitoring.flagged_pr_explanation(spark, tables_dir).collect()
    assert want and {r["doc_oid"] for r in got} == set(want)
    for r in got:
        np.testing.assert_allclose(r[3:], want[r["doc_oid"]], rtol=1e-6, atol=1e-12)

    ends = {r["prediction"]: r for r in monitoring.flagged_pr_outcomes(spark, tables_dir).collect()}
    assert set(ends) == set(store["prediction"])
    for prediction, prs in store.groupby("prediction"):
        merged = prs[prs["merged_at"].notna()]
        hours = (merged["merged_at"] - merged["created_at"]).dt.total_seconds() / 3600
        unmerged = prs[prs["merged_at"].isna()]["state"]
        assert tuple(ends[prediction])[1:5] == (len(prs), len(merged), (unmerged == "closed").sum(), (unmerged == "open").sum())
        assert ends[prediction]["median_hours_to_merge"] == (pytest.approx(hours.median()) if len(hours) else None)


@pytest.mark.parametrize("values", [[3], [1, 2], [5, 5, 5, 1], [9, 7, None, 1, 3, 3], list(range(100, 0, -7))])
def test_exact_median(spark, values):
    rows = spark.createDataFrame([(v,) for v in values], "v long")
    assert metrics.exact_median(rows, "v").first()["median"] == statistics.median(v for v in values if v is not None)
