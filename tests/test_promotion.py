"""Promotion of retrained detectors, features as of a model's time, and comparison PRs, against pandas and NumPy."""

from __future__ import annotations

import os

import numpy as np
import pandas as pd
import pytest
from conftest import data_dir
from helpers import COUNTS, numpy_errors, numpy_vectors, threshold_of
from test_monitoring import feed, table

from prwatch.operators import neighbours
from prwatch.operators.model import ModelNotLoaded
from prwatch.plans import detector, monitoring, preprocess
from prwatch.sources import feature_runs, model_store

#: More changed lines than these make a PR oversized.
OVERSIZED = 5000


def f1_of(prediction: pd.Series, label: pd.Series) -> float:
    hits = int((prediction & label).sum())
    return 2 * hits / (int(prediction.sum()) + int(label.sum())) if hits else 0.0


def copy_tables(spark, tables_dir: str, out, **changed) -> str:
    """The tables that promotion reads, with those in ``changed`` filtered by a condition."""
    for name in ("pr_store", "model_versions", "model_terms", "model_layers"):
        spark.read.parquet(os.path.join(tables_dir, f"{name}.parquet")).filter(changed.get(name, "true")) \
            .write.parquet(str(out / f"{name}.parquet"))
    return str(out)


def test_the_better_detector_is_promoted_and_the_other_stays_loadable(spark, tmp_path):
    tables_dir, root = data_dir("sf0.001"), str(tmp_path / "store")
    row = monitoring.retrain_and_promote(spark, tables_dir, root=root, run_id="candidate").first()
    store = table(tables_dir, "pr_store")
    later = store[~(store["created_at"] < row["split"])]
    assert row["test_rows"] == len(later)
    label = later["additions"].fillna(0) + later["deletions"].fillna(0) > OVERSIZED
    assert row["production_f1"] == pytest.approx(f1_of(numpy_errors(later, tables_dir) > threshold_of(tables_dir), label))
    tested = monitoring.backtest_detector(spark, tables_dir).toPandas()
    assert row["candidate_f1"] == pytest.approx(f1_of(tested["prediction"] == 1, tested["label"] == 1))
    assert row["promoted"] == (row["candidate_f1"] > row["production_f1"])

    versions = table(tables_dir, "model_versions").set_index("stage")["model_version"]
    assert model_store.load_production(spark, root).version == ("candidate" if row["promoted"] else versions["production"])
    for version in ("candidate", versions["production"]):
        assert len(model_store.load_model(spark, f"{root}/models/{version}").terms)
    run = spark.read.parquet(f"{root}/runs").first()
    assert (run["run_id"], run["f1_score"], run["roc_auc_score"]) == ("candidate", row["candidate_f1"], row["candidate_auc"])


def test_without_a_production_model_the_candidate_is_promoted(spark, tmp_path):
    tables_dir = copy_tables(spark, data_dir("sf0.001"), tmp_path, model_versions="stage <> 'production'")
    root = str(tmp_path / "store")
    with pytest.raises(ModelNotLoaded):
        model_store.load_production(spark, root)
    row = monitoring.retrain_and_promote(spark, tables_dir, root=root, run_id="first").first()
    assert row["promoted"] and row["production_f1"] is None and row["production_auc"] is None
    assert model_store.load_production(spark, root).version == "first"


@pytest.mark.parametrize("tables", ["sf0.001", "odd"])
def test_features_as_of_each_version_match_a_plain_search(spark, tables, tmp_path):
    tables_dir = data_dir(tables)
    got = preprocess.feature_run_as_of(spark, tables_dir, str(tmp_path)).toPandas()
    rows = feed(tables_dir).dropna(subset=["fetched_at"])
    want = {}
    for r in table(tables_dir, "model_versions").drop_duplicates("model_version").itertuples():
        cut = feature_runs.run_time(r.preprocess_run_id)
        if cut is None:
            continue
        fetched = rows["fetched_at"] if rows["fetched_at"].dt.tz else rows["fetched_at"].dt.tz_localize("UTC")
        known = rows[fetched <= cut].sort_values(["updated_at", "fetched_at"], ascending=[False, True], kind="stable")
        best = known.groupby("pr_id")[["updated_at", "fetched_at"]].transform("first")
        tied = known[(known["updated_at"] == best["updated_at"]) & (known["fetched_at"] == best["fetched_at"])]
        for pr in tied.itertuples():
            counts = tuple(0 if pd.isna(getattr(pr, c)) else int(getattr(pr, c)) for c in COUNTS)
            want.setdefault((r.model_version, pr.pr_id), set()).add((pr.updated_at, *counts, pr.title or "", int(counts[0] + counts[1] > OVERSIZED)))
        assert spark.read.parquet(feature_runs.run_path(str(tmp_path), r.preprocess_run_id)).count() == known["pr_id"].nunique()
    assert want and len(got) == len(want)
    for r in got.itertuples():
        assert (r.updated_at, *(getattr(r, c) for c in COUNTS), r.title, r.label) in want[r.model_version, r.pr_id]


@pytest.mark.parametrize("run_id, year", [("20240229_235959", 2024), ("20230229_000000", None), ("nightly", None), ("", None), (None, None)])
def test_times_of_run_ids(run_id, year):
    time = feature_runs.run_time(run_id)
    assert time is None if year is None else time.year == year


def test_similar_normal_prs_match_an_exact_search(spark):
    tables_dir = data_dir("sf0.01")
    got = monitoring.similar_normal_prs(spark, tables_dir).toPandas()
    store = table(tables_dir, "pr_store")
    flagged = (numpy_errors(store, tables_dir) > threshold_of(tables_dir)).to_numpy()
    x, pr_id = numpy_vectors(store, tables_dir)[:, 5:], store["pr_id"].to_numpy()
    similarity = np.round(x[flagged] @ x[~flagged].T, neighbours.DIGITS)
    similarity[pr_id[flagged][:, None] == pr_id[~flagged]] = 0
    row_of = {oid: i for i, oid in enumerate(store["doc_oid"][flagged])}
    column_of = {oid: i for i, oid in enumerate(store["doc_oid"][~flagged])}
    best = -np.sort(-similarity, axis=1)[:, :5]
    fifth = np.where(best > 0, best, np.inf).min(axis=1)
    right = 0
    for r in got.itertuples():
        exact = similarity[row_of[r.doc_oid], column_of[r.neighbour_oid]]
        assert r.similarity == pytest.approx(exact, abs=1e-9) and exact > 0
        right += exact >= fifth[row_of[r.doc_oid]] - 1e-9
    assert right >= 0.9 * (best > 0).sum() > 0
    assert not got.duplicated(["doc_oid", "neighbour_oid"]).any()
    for _, rows in got.groupby("doc_oid"):
        assert sorted(rows["rank"]) == list(range(1, len(rows) + 1))


def test_large_cells_are_compared_in_blocks_without_loss(spark):
    rng = np.random.default_rng(5)
    rows = [(f"d{i:03}", int(i), [0, 1 + int(i) % 7], [float(a), float(np.sqrt(1 - a * a))])
            for i, a in enumerate(rng.uniform(0.1, 0.9, 200))]
    ddl = "doc_oid string, pr_id long, term_index array<int>, weight array<double>"
    candidates, queries = spark.createDataFrame(rows, ddl), spark.createDataFrame([*rows[:40], ("empty", 999, [], [])], ddl)
    got = neighbours.most_similar(queries, candidates, 8, 3, probes=100, block_rows=10).collect()
    x = np.zeros((200, 8))
    for i, (_, _, at, weight) in enumerate(rows):
        x[i, at] = weight
    similarity = np.round(x[:40] @ x.T, neighbours.DIGITS)
    np.fill_diagonal(similarity, 0)
    want = {(f"d{i:03}", rank + 1): f"d{j:03}" for i in range(40)
            for rank, j in enumerate(np.lexsort((np.arange(200), -similarity[i]))[:3])}
    assert {(r["doc_oid"], r["rank"]): r["neighbour_oid"] for r in got} == want
    assert neighbours.most_similar(queries, candidates.limit(0), 8, 3).count() == 0
