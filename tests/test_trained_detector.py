"""Training, evaluation and monitoring figures of whole jobs against NumPy."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pytest
from conftest import data_dir
from helpers import numpy_errors, threshold_of
from test_monitoring import feed, table

from prwatch.plans import detector, preprocess
from prwatch.sources import model_store
from prwatch.sources.tables import Tables

#: More changed lines than these make a PR oversized.
OVERSIZED = 5000


def oversized(prs: pd.DataFrame) -> np.ndarray:
    return (prs["additions"].fillna(0) + prs["deletions"].fillna(0) > OVERSIZED).to_numpy()


def f1_and_auc(errors: np.ndarray, threshold: float, label: np.ndarray) -> tuple[float, float | None]:
    flagged = errors > threshold
    wrong, hits = int((flagged != label).sum()), int((flagged & label).sum())
    pos, neg = errors[label], errors[~label]
    above = (pos[:, None] > neg).sum() + (pos[:, None] == neg).sum() / 2
    return 2 * hits / (2 * hits + wrong) if hits else 0.0, above / (len(pos) * len(neg)) if len(pos) and len(neg) else None


@pytest.fixture(scope="module")
def trained(spark, tmp_path_factory):
    """A detector trained on the small tables, and the folder with its tables for the NumPy version."""
    root = str(tmp_path_factory.mktemp("trained"))
    run_id = preprocess.preprocess(spark, Tables(spark, data_dir("sf0.001")).store(), root, "features").run_id
    result = detector.train_job(spark, root, run_id)
    for name, rows in zip(("model_versions", "model_terms", "model_layers"), model_store.model_tables(spark, result.uri), strict=True):
        rows.write.parquet(f"{root}/{name}.parquet")
    return result, root


def test_trained_detector_scores_its_own_rows(spark, trained):
    result, root = trained
    store = table(data_dir("sf0.001"), "pr_store")
    want = numpy_errors(store, root, "candidate").to_numpy()
    got = detector.train_detector(spark, data_dir("sf0.001")).toPandas()
    np.testing.assert_allclose(np.sort(got["reconstruction_error"]), np.sort(want), rtol=1e-3)
    threshold = got["reconstruction_error"].mean() + 2 * got["reconstruction_error"].std(ddof=0)
    assert result.model.threshold == pytest.approx(threshold)
    assert (got["prediction"] == (got["reconstruction_error"] > threshold)).all()
    assert got["label"].sum() == oversized(store).sum()
    assert len(result.losses) == 10 and result.losses[-1] < result.losses[0]

    run = result.run.first()
    f1, auc = f1_and_auc(got["reconstruction_error"].to_numpy(), threshold, got["label"].to_numpy() == 1)
    assert (run["preprocess_run_id"], run["model_type"], run["input_dim"]) == ("features", "Autoencoder", result.model.input_dim)
    assert (run["f1_score"], run["roc_auc_score"]) == (pytest.approx(f1), pytest.approx(auc))


def test_retrained_detector_scores_the_newest_feed_versions(spark, trained):
    result, root = trained
    rows = feed(data_dir("sf0.001")).sort_values(["updated_at", "fetched_at"], ascending=[False, True], kind="stable")
    best = rows.groupby("pr_id")[["updated_at", "fetched_at"]].transform("first")
    tied = rows[(rows["updated_at"] == best["updated_at"]) & (rows["fetched_at"] == best["fetched_at"])]
    want: dict[int, list[float]] = {}
    for pr_id, error in zip(tied["pr_id"], numpy_errors(tied, root, "candidate"), strict=True):
        want.setdefault(pr_id, []).append(error)
    got = detector.retrain_and_score_feed(spark, data_dir("sf0.001")).toPandas()
    assert len(got) == len(want)
    for r in got.itertuples():
        assert any(r.reconstruction_error == pytest.approx(error, rel=1e-3) for error in want[r.id])
        assert r.prediction == int(r.reconstruction_error > result.model.threshold)


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
def test_evaluation_and_approximate_figures(spark, tables, tmp_path):
    tables_dir = data_dir(tables)
    store = table(tables_dir, "pr_store")
    errors = numpy_errors(store, tables_dir).to_numpy()
    f1, auc = f1_and_auc(errors, threshold_of(tables_dir), oversized(store))
    for run_id in ("monday", "tuesday"):
        run = detector.evaluate_deployed_model(spark, tables_dir, run_id, str(tmp_path / "runs")).collect()
        assert [(r["run_id"], r["f1_score"], r["roc_auc_score"]) for r in run] == [(run_id, pytest.approx(f1), pytest.approx(auc))]
    assert spark.read.parquet(str(tmp_path / "runs")).count() == 2

    estimate = detector.roc_auc_binned(spark, tables_dir).first()["auc_approx"]
    assert estimate is None if auc is None else abs(estimate - auc) <= 0.01
    n = len(errors)
    for p, value in detector.approx_error_quantiles(spark, tables_dir).collect():
        low, high = (errors < value * (1 - 1e-9)).sum() + 1, (errors <= value * (1 + 1e-9)).sum()
        assert low - 0.001 * n - 1 <= p * n <= high + 0.001 * n + 1
