"""Jobs over the stored PRs against plain pandas and NumPy versions, on regular tables and on ones with odd rows."""

from __future__ import annotations

import os
from collections import Counter

import numpy as np
import pandas as pd
import pytest
from conftest import data_dir
from helpers import model_arrays, numpy_errors, numpy_vectors, python_tokens, threshold_of

from prwatch.operators import tfidf
from prwatch.plans import detector, text


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def stored(request):
    """The tables' folder and the stored PRs with their tokens, errors and oversized labels."""
    tables_dir = data_dir(request.param)
    prs = pd.read_parquet(os.path.join(tables_dir, "pr_store.parquet"))
    prs["tokens"] = [python_tokens(r.title, r.body, r.labels, r.author_association) for r in prs.itertuples(index=False)]
    prs["error"] = numpy_errors(prs, tables_dir)
    prs["label"] = prs["additions"].fillna(0) + prs["deletions"].fillna(0) > 5000
    return tables_dir, prs


def test_vocabulary_coverage(spark, stored):
    tables_dir, prs = stored
    index = model_arrays(tables_dir)[0]
    want = {}
    for repo, tokens in prs.groupby("repo_name")["tokens"]:
        every = [t for ts in tokens for t in ts]
        known = sum(t in index for t in every)
        want[repo] = (len(every), known, known / len(every) if every else None)
    got = {r["repo_name"]: (r["tokens"], r["known"], r["coverage"]) for r in text.vocabulary_coverage(spark, tables_dir).collect()}
    assert got == want


def test_coverage_and_distinct_terms_of_empty_and_unnamed_groups(spark):
    docs = spark.createDataFrame([("a", ["x1", "x2", "x1"]), ("b", []), (None, ["x1", "x3"])], "repo_name string, tokens array<string>")
    terms = spark.createDataFrame([("x1",), ("x1",)], "term string")
    got = {tuple(r) for r in tfidf.vocabulary_coverage(docs, terms).collect()}
    assert got == {("a", 3, 2, 2 / 3), ("b", 0, 0, None), (None, 2, 1, 0.5)}
    got = Counter(tuple(r) for r in tfidf.approx_distinct_terms(docs).collect())
    assert got == Counter([("a", 2), ("b", 0), (None, 2), (None, 3)])
    assert [tuple(r) for r in tfidf.approx_distinct_terms(docs.limit(0)).collect()] == [(None, 0)]


def test_distinct_terms_within_three_percent(spark, stored):
    tables_dir, prs = stored
    want = {repo: len({t for ts in tokens for t in ts}) for repo, tokens in prs.groupby("repo_name")["tokens"]}
    want[None] = len({t for ts in prs["tokens"] for t in ts})
    got = {r["repo_name"]: r["est_distinct"] for r in text.approx_distinct_terms(spark, tables_dir).collect()}
    assert set(got) == set(want)
    assert all(abs(got[repo] - n) <= 0.03 * n for repo, n in want.items())


def test_frequent_terms(spark, stored):
    tables_dir, prs = stored
    counts = Counter(t for ts in prs["tokens"] for t in ts)
    total = sum(counts.values())
    got = {r["term"]: r["est_count"] for r in text.approx_top_terms(spark, tables_dir).collect()}
    assert len(got) <= 200
    assert {t for t, n in counts.items() if n >= 0.005 * total} <= set(got)
    assert all(counts[t] >= 0.001 * total and n == counts[t] for t, n in got.items())


def test_vectors_under_the_saved_vocabulary(spark, stored):
    tables_dir, prs = stored
    vectors = numpy_vectors(prs, tables_dir)[:, 5:]
    want = {(prs["doc_oid"][i], j): vectors[i, j] for i, j in zip(*map(np.ndarray.tolist, np.nonzero(vectors)))}
    got = {(r["doc_oid"], r["term_index"]): r["weight"] for r in text.tfidf_vectors_saved_vocab(spark, tables_dir).collect()}
    assert got == pytest.approx(want)


def test_feature_vectors_join_counts_and_text_weights(spark, stored):
    tables_dir, prs = stored
    counts = prs[["additions", "deletions", "changed_files", "assignees_count", "commits_count"]].fillna(0).to_numpy()
    want = {(doc, i): v for doc, row in zip(prs["doc_oid"], counts) for i, v in enumerate(row)}
    want |= {(r["doc_oid"], 5 + r["term_index"]): r["weight"] for r in text.tfidf_vectors(spark, tables_dir).collect()}
    got = {(r["doc_oid"], r["position"]): r["value"] for r in text.feature_vector(spark, tables_dir).collect()}
    assert got == pytest.approx(want, rel=1e-6)


def test_codes_and_reconstructions(spark, stored):
    tables_dir, prs = stored
    (w1, b1), (w2, b2), (w3, b3), (w4, b4) = model_arrays(tables_dir)[2]
    code = np.maximum(np.maximum(numpy_vectors(prs, tables_dir) @ w1.T + b1, 0) @ w2.T + b2, 0)
    output = np.maximum(code @ w3.T + b3, 0) @ w4.T + b4
    got = {r["doc_oid"]: r for r in detector.autoencoder_reconstruct(spark, tables_dir).collect()}
    assert set(got) == set(prs["doc_oid"])
    for i, doc in enumerate(prs["doc_oid"]):
        np.testing.assert_allclose(got[doc]["code"], code[i], rtol=1e-9, atol=1e-9)
        np.testing.assert_allclose(got[doc]["reconstruction"], output[i], rtol=1e-9, atol=1e-9)


def test_loss_and_confusion_counts(spark, stored):
    tables_dir, prs = stored
    loss = detector.mse_loss(spark, tables_dir).first()
    assert (loss["documents"], loss["loss"]) == (len(prs), pytest.approx(prs["error"].mean()))
    threshold = prs["error"].mean() + 2 * prs["error"].std(ddof=0)
    flagged = prs["error"] > threshold
    got = detector.confusion_counts(spark, tables_dir).first()
    assert (got["tp"], got["fp"], got["fn"], got["tn"]) == (
        (flagged & prs["label"]).sum(), (flagged & ~prs["label"]).sum(), (~flagged & prs["label"]).sum(), (~flagged & ~prs["label"]).sum())
    assert got["threshold"] == pytest.approx(threshold)


def test_highest_errors_per_repository(spark, stored):
    tables_dir, prs = stored
    want = {}
    for repo, group in prs.groupby("repo_name"):
        for rank, error in enumerate(sorted(group["error"], reverse=True)[:5], 1):
            want[repo, rank] = error
    rows = detector.top_anomalous_prs(spark, tables_dir).collect()
    assert {(r["repo_name"], r["rank"]): r["reconstruction_error"] for r in rows} == pytest.approx(want)
    errors = dict(zip(prs["doc_oid"], prs["error"]))
    assert len({r["doc_oid"] for r in rows}) == len(rows)
    assert all(r["reconstruction_error"] == pytest.approx(errors[r["doc_oid"]]) for r in rows)


def test_flags_and_monthly_drift_use_the_models_threshold(spark, stored):
    tables_dir, prs = stored
    flagged = prs["error"] > threshold_of(tables_dir)
    got = {r["doc_oid"]: r["prediction"] for r in detector.score_prs_batch(spark, tables_dir).collect()}
    assert got == dict(zip(prs["doc_oid"], flagged.astype(int)))
    months = prs.assign(flagged=flagged).groupby(prs["created_at"].dt.to_period("M").dt.start_time.dt.date)
    want = {month: (len(g), g["flagged"].sum(), g["error"].mean()) for month, g in months}
    rows = detector.score_drift_by_month(spark, tables_dir).collect()
    assert {r["month"] for r in rows} == set(want)
    for r in rows:
        documents, n, mean = want[r["month"]]
        assert (r["documents"], r["flagged"]) == (documents, n)
        assert (r["mean_error"], r["flag_rate"]) == (pytest.approx(mean), pytest.approx(n / documents))
