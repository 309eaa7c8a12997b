"""Distributed full-batch training against a single-process NumPy run from the same weights."""

from __future__ import annotations

import numpy as np
import pytest

from prwatch.operators import training
from prwatch.operators.network import init_params

TERMS = 6
WIDTH = 5 + TERMS
SCHEMA = ("additions bigint, deletions bigint, changed_files bigint, assignees_count bigint, "
          "commits_count bigint, term_index array<int>, weight array<double>")


def made_up_rows(n: int = 30, seed: int = 7):
    """Small invented vectors: counts with nulls and zeros, sparse text parts (some empty)."""
    rng = np.random.default_rng(seed)
    rows = []
    for i in range(n):
        counts = [int(v) for v in rng.integers(0, 50, size=5)]
        if i % 7 == 0:
            counts[1] = None
        k = int(rng.integers(0, 4))
        idx = sorted(int(j) for j in rng.choice(TERMS, size=k, replace=False))
        w = rng.random(k)
        w = (w / np.linalg.norm(w)).tolist() if k else []
        rows.append((*counts, idx, w))
    return rows


def dense(rows) -> np.ndarray:
    x = np.zeros((len(rows), WIDTH))
    for r, row in enumerate(rows):
        x[r, :5] = [0 if v is None else v for v in row[:5]]
        for j, w in zip(row[5], row[6]):
            x[r, 5 + j] = w
    return x.astype(np.float32).astype(np.float64)


def numpy_training(x: np.ndarray, params, epochs: int = 10, lr: float = 1e-3):
    """Plain full-batch Adam on mean squared error, written out layer by layer."""
    ws = [w.copy() for w, _ in params]
    bs = [b.copy() for _, b in params]
    m = [np.zeros_like(a) for a in ws + bs]
    v = [np.zeros_like(a) for a in ws + bs]
    n, d = x.shape
    losses = []
    for step in range(1, epochs + 1):
        a0 = x
        z1 = a0 @ ws[0].T + bs[0]
        a1 = np.maximum(z1, 0)
        z2 = a1 @ ws[1].T + bs[1]
        a2 = np.maximum(z2, 0)
        z3 = a2 @ ws[2].T + bs[2]
        a3 = np.maximum(z3, 0)
        out = a3 @ ws[3].T + bs[3]
        losses.append(float(((out - x) ** 2).sum() / (n * d)))
        g4 = 2 * (out - x) / (n * d)
        g3 = (g4 @ ws[3]) * (z3 > 0)
        g2 = (g3 @ ws[2]) * (z2 > 0)
        g1 = (g2 @ ws[1]) * (z1 > 0)
        grads_w = [g1.T @ a0, g2.T @ a1, g3.T @ a2, g4.T @ a3]
        grads_b = [g1.sum(0), g2.sum(0), g3.sum(0), g4.sum(0)]
        tensors = ws + bs
        for i, g in enumerate(grads_w + grads_b):
            m[i] = 0.9 * m[i] + 0.1 * g
            v[i] = 0.999 * v[i] + 0.001 * g * g
            tensors[i] -= lr * (m[i] / (1 - 0.9 ** step)) / (np.sqrt(v[i] / (1 - 0.999 ** step)) + 1e-8)
    return losses, list(zip(ws, bs))


@pytest.fixture(scope="module")
def rows():
    return made_up_rows()


@pytest.mark.parametrize("partitions", [1, 3])
def test_matches_single_process_run(spark, rows, partitions):
    vectors = spark.createDataFrame(rows, SCHEMA).repartition(partitions)
    state = training.train_epochs(vectors, training.initial_state(WIDTH, seed=3))
    want_losses, want_params = numpy_training(dense(rows), init_params(WIDTH, seed=3))
    assert state.losses == pytest.approx(want_losses, rel=1e-9)
    for (w, b), (w_want, b_want) in zip(state.params(), want_params):
        np.testing.assert_allclose(w, w_want, rtol=1e-7, atol=1e-10)
        np.testing.assert_allclose(b, b_want, rtol=1e-7, atol=1e-10)


def test_partitioning_does_not_change_the_result(spark, rows):
    one = training.train_epochs(spark.createDataFrame(rows, SCHEMA).coalesce(1), training.initial_state(WIDTH, seed=5))
    four = training.train_epochs(spark.createDataFrame(rows, SCHEMA).repartition(4),
                                 training.initial_state(WIDTH, seed=5))
    assert one.losses == pytest.approx(four.losses, rel=1e-12)
    np.testing.assert_allclose(one.theta, four.theta, rtol=1e-9, atol=1e-12)


def test_resumed_run_equals_uninterrupted_run(spark, rows, tmp_path):
    vectors = spark.createDataFrame(rows, SCHEMA).repartition(2)
    full = training.train_epochs(vectors, training.initial_state(WIDTH, seed=9))
    state_dir = str(tmp_path / "state")
    training.train_epochs(vectors, training.initial_state(WIDTH, seed=9), state_dir=state_dir, stop_after=4)
    restarted = training.load_latest_state(spark, state_dir)
    assert restarted is not None and restarted.epoch == 4
    resumed = training.train_epochs(vectors, restarted, state_dir=state_dir)
    assert resumed.losses == pytest.approx(full.losses, rel=1e-12)
    np.testing.assert_allclose(resumed.theta, full.theta, rtol=1e-12, atol=1e-15)
