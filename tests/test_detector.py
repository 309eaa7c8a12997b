"""Tokens, vectors, network scores and metrics against independent NumPy and Python versions."""

from __future__ import annotations

import os

import numpy as np
import pandas as pd
import pytest
from conftest import data_dir
from helpers import numpy_errors, python_tokens
from hypothesis import given, settings
from hypothesis import strategies as st

from prwatch.functions.text import tokenize
from prwatch.operators import metrics
from prwatch.plans import detector, text
from prwatch.sources import model_store


@pytest.mark.parametrize("tables", ["sf0.001", "odd"])
def test_tokens_follow_the_word_rule(spark, tables):
    tables_dir = data_dir(tables)
    store = pd.read_parquet(os.path.join(tables_dir, "pr_store.parquet"))
    want = {r.doc_oid: python_tokens(r.title, r.body, r.labels, r.author_association)
            for r in store.itertuples(index=False)}
    got = {r["doc_oid"]: list(r["tokens"]) for r in text.text_feature_tokens(spark, tables_dir).collect()}
    assert got == want


def test_token_examples(spark):
    df = spark.createDataFrame([("Fix a bug_2 in C++ v1.10",), ("x² ½½",), ("İstanbul ünïcode",)], "t string")
    got = [list(r[0]) for r in df.select(tokenize(df["t"])).collect()]
    assert got == [["fix", "bug_2", "in", "v1", "10"], ["x²", "½½"], ["stanbul", "ünïcode"]]


@pytest.mark.parametrize("tables", ["sf0.001", "odd"])
def test_reconstruction_error_matches_numpy(spark, tables):
    tables_dir = data_dir(tables)
    store = pd.read_parquet(os.path.join(tables_dir, "pr_store.parquet"))
    want = dict(zip(store["doc_oid"], numpy_errors(store, tables_dir)))
    got = {r["doc_oid"]: r["reconstruction_error"]
           for r in detector.reconstruction_error(spark, tables_dir).collect()}
    assert set(got) == set(want)
    for key, value in want.items():
        assert got[key] == pytest.approx(value, rel=1e-9, abs=1e-12)


ERRORS = [1, 1, 1, 1, 2, 2, 2, 3, 3, 20]
LABELS = [0, 0, 0, 0, 0, 0, 1, 0, 1, 1]


def test_threshold_flags_f1_and_auc_example(spark):
    scored = spark.createDataFrame([(float(e), int(y)) for e, y in zip(ERRORS, LABELS)],
                                   "reconstruction_error double, label int")
    stats = metrics.threshold_stats(scored).first()
    assert stats["documents"] == 10
    assert stats["mean"] == pytest.approx(3.6)
    assert stats["std"] == pytest.approx(5.517246, abs=1e-6)
    assert stats["threshold"] == pytest.approx(14.634491, abs=1e-6)
    flagged = scored.withColumn("prediction", metrics.flag(scored["reconstruction_error"], stats["threshold"]))
    result = metrics.evaluation(flagged).first()
    assert result["flagged"] == 1
    assert result["f1"] == pytest.approx(0.5)
    assert result["auc"] == pytest.approx(0.880952, abs=1e-6)


def brute_force_auc(rows):
    pos = [s for s, y in rows if y == 1]
    neg = [s for s, y in rows if y != 1]
    if not pos or not neg:
        return None
    wins = sum((p > n) + 0.5 * (p == n) for p in pos for n in neg)
    return wins / (len(pos) * len(neg))


@settings(max_examples=12, deadline=None)
@given(st.lists(st.tuples(st.sampled_from([0.0, 0.5, 1.0, 1.5, 2.0, 7.25, 1e-9]), st.integers(0, 1)),
                min_size=1, max_size=40))
def test_exact_auc_equals_pair_count(spark, rows):
    scored = spark.createDataFrame(rows, "reconstruction_error double, label int")
    got = metrics.exact_auc(scored).first()["auc"]
    want = brute_force_auc(rows)
    if want is None:
        assert got is None
    else:
        assert got == pytest.approx(want, abs=1e-12)


def test_roc_points_match_brute_force(spark):
    rows = [(float(e), int(y)) for e, y in zip(ERRORS, LABELS)]
    scored = spark.createDataFrame(rows, "reconstruction_error double, label int")
    got = {r["threshold"]: (r["tpr"], r["fpr"]) for r in metrics.roc_points(scored).collect()}
    for s in set(ERRORS):
        tp = sum(1 for e, y in rows if e >= s and y == 1)
        fp = sum(1 for e, y in rows if e >= s and y == 0)
        assert got[float(s)] == pytest.approx((tp / 3, fp / 7))


@pytest.mark.parametrize("partitions", [1, 7, 40])
def test_exact_auc_does_not_depend_on_partitions(spark, partitions):
    rows = [(float((i * 37) % 601) / 7.0, int((i * 13) % 5 == 0)) for i in range(2000)]
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", partitions)
    try:
        auc = metrics.exact_auc(spark.createDataFrame(rows, "reconstruction_error double, label int")).first()["auc"]
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert auc == pytest.approx(brute_force_auc(rows), abs=1e-12)


def test_repo_baselines_match_numpy(spark):
    tables_dir = data_dir("sf0.001")
    store = pd.read_parquet(os.path.join(tables_dir, "pr_store.parquet"))
    errors = numpy_errors(store, tables_dir).groupby(store["repo_name"])
    got = {r["repo_name"]: r for r in detector.repo_error_baseline(spark, tables_dir).collect()}
    assert set(got) == set(errors.groups)
    for repo, e in errors:
        assert got[repo]["documents"] == len(e)
        assert got[repo]["mean_error"] == pytest.approx(e.mean())
        assert got[repo]["threshold"] == pytest.approx(e.mean() + 2 * e.std(ddof=0))


def test_trained_weights_can_be_loaded(spark, tmp_path):
    losses = detector.train_and_save(spark, data_dir("sf0.001"), str(tmp_path / "model"))
    model = model_store.load_model(spark, str(tmp_path / "model"))
    assert len(losses) == 10
    assert model.input_dim == len(model.terms) + 5 == model.params[0][0].shape[1]


@pytest.mark.parametrize("tables", ["sf0.001", "odd"])
def test_metrics_by_repo_match_brute_force(spark, tables):
    tables_dir = data_dir(tables)
    store = pd.read_parquet(os.path.join(tables_dir, "pr_store.parquet"))
    errors = dict(zip(store["doc_oid"], numpy_errors(store, tables_dir)))
    scores = np.array([errors[d] for d in store["doc_oid"]])
    threshold = scores.mean() + 2 * scores.std()
    lines = store["additions"].fillna(0) + store["deletions"].fillna(0)
    frame = pd.DataFrame({"repo": store["repo_name"], "score": scores,
                          "label": (lines > 5000).astype(int), "pred": (scores > threshold).astype(int)})
    want = {}
    for repo, g in frame.groupby("repo", dropna=False):
        tp = int(((g.pred == 1) & (g.label == 1)).sum())
        fp = int(((g.pred == 1) & (g.label == 0)).sum())
        fn = int(((g.pred == 0) & (g.label == 1)).sum())
        f1 = 2 * tp / (2 * tp + fp + fn) if 2 * tp + fp + fn else 0.0
        want[repo] = (len(g), int(g.pred.sum()), int(g.label.sum()), f1,
                      brute_force_auc(list(zip(g.score, g.label))))
    got = {r["repo_name"]: (r["documents"], r["flagged"], r["oversized"], r["f1"], r["auc"])
           for r in detector.metrics_by_repo(spark, tables_dir).collect()}
    assert set(got) == set(want)
    for repo, (n, flagged, oversized, f1, auc) in want.items():
        g = got[repo]
        assert g[:3] == (n, flagged, oversized), repo
        assert g[3] == pytest.approx(f1)
        assert (g[4] is None) == (auc is None)
        if auc is not None:
            assert g[4] == pytest.approx(auc, abs=1e-9)
