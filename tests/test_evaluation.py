"""Confidence intervals against plain redraws, and shifts of level against a plain search."""

from __future__ import annotations

import datetime as dt
import os

import numpy as np
import pandas as pd
import pytest
from conftest import data_dir
from helpers import numpy_errors, threshold_of

from prwatch.operators import intervals, shifts
from prwatch.plans import detector


def plain_metrics(error, label, flag):
    tp, wrong = (flag & label).sum(), (flag != label).sum()
    pos, neg = error[label], error[~label]
    auc = ((pos[:, None] > neg).sum() + (pos[:, None] == neg).sum() / 2) / (len(pos) * len(neg)) if len(pos) and len(neg) else np.nan
    return 2 * tp / max(2 * tp + wrong, 1), auc


def test_intervals_match_plain_redraws(spark):
    rng = np.random.default_rng(5)
    label = rng.random(400) < 0.3
    error = np.round(rng.normal(size=400) + label, 1)
    flag = error > 1
    rows = spark.createDataFrame(pd.DataFrame({"reconstruction_error": error, "label": label.astype(int), "prediction": flag.astype(int)}))
    got = intervals.metric_intervals(rows, redraws=4000).collect()
    assert got == intervals.metric_intervals(rows.repartition(7), redraws=4000).collect()
    draws = [plain_metrics(error[i], label[i], flag[i]) for i in (rng.integers(0, 400, 400) for _ in range(4000))]
    for row, value, found in zip(got, plain_metrics(error, label, flag), np.transpose(draws), strict=True):
        low, high = np.quantile(found, [0.025, 0.975])
        assert row["value"] == pytest.approx(value)
        assert [row["low"], row["high"]] == pytest.approx([low, high], abs=0.1 * (high - low))


def test_intervals_without_a_class_or_any_row(spark):
    schema = "reconstruction_error double, label int, prediction int"
    for rows, f1 in ([(0.5, 0, 0), (0.7, 0, 1)], (0.0, 0.0, 0.0)), ([], (0.0, None, None)):
        first, second = intervals.metric_intervals(spark.createDataFrame(rows, schema)).collect()
        assert tuple(first)[1:] == f1 and tuple(second)[1:] == (None, None, None)


@pytest.mark.parametrize("tables", ["sf0.001", "odd"])
def test_interval_values_are_the_models_metrics(spark, tables):
    tables_dir = data_dir(tables)
    prs = pd.read_parquet(os.path.join(tables_dir, "pr_store.parquet"))
    label = (prs["additions"].fillna(0) + prs["deletions"].fillna(0) > 5000).to_numpy()
    error = numpy_errors(prs, tables_dir).to_numpy()
    rows = detector.metric_intervals(spark, tables_dir).collect()
    assert [r["value"] for r in rows] == pytest.approx(plain_metrics(error, label, error > threshold_of(tables_dir)))
    assert all(r["low"] <= r["value"] <= r["high"] for r in rows)


def test_planted_shifts_are_found(spark):
    rng = np.random.default_rng(2)
    series = {"shift": np.concatenate([rng.normal(5, 1, 120), rng.normal(7, 1, 80)]), "steady": rng.normal(5, 1, 300), "flat": np.full(30, 2.0),
              "one": np.array([3.0]), "two": np.array([1.0, 2.0]), "zero": np.zeros(5)}
    start = dt.datetime(2024, 1, 1)
    rows = [(name, start + dt.timedelta(hours=i // 3), i, float(v)) for name, values in series.items() for i, v in enumerate(values)]
    got = {r["name"]: r for r in shifts.level_shifts(spark.createDataFrame(rows, "name string, at timestamp_ntz, i long, v double").repartition(5),
                                                      "name", ["at", "i"], "v").collect()}
    assert set(got) == set(series)
    for name, v in series.items():
        distance = np.abs(np.cumsum(v) - np.arange(1, len(v) + 1) * v.mean())[:-1]
        usual = len(v) == 1 or v.std() < 1e-9 * v.mean() or not v.std()
        assert got[name]["statistic"] == pytest.approx(0 if usual else distance.max() / (v.std() * np.sqrt(len(v)))), name
        assert got[name]["shifted"] == (name == "shift") and got[name]["documents"] == len(v)
    v, k = series["shift"], 1 + int(np.abs(np.cumsum(series["shift"]) - np.arange(1, 201) * series["shift"].mean())[:-1].argmax())
    assert got["shift"]["shifted_at"] == start + dt.timedelta(hours=k // 3)
    assert (got["shift"]["mean_before"], got["shift"]["mean_after"]) == pytest.approx((v[:k].mean(), v[k:].mean()))
    assert got["steady"]["shifted_at"] is None and got["steady"]["mean_before"] is None
