"""Isolation forest: trees against a walk row by row, and whether it finds what is unusual."""

from __future__ import annotations

import os

import numpy as np
import pandas as pd
import pytest
from conftest import data_dir
from helpers import numpy_errors, threshold_of

from prwatch.operators import isolation
from prwatch.plans import detector


def walk(row, nodes):
    at = 0
    while nodes[at][0] >= 0:
        feature, split, right, _ = nodes[at]
        at = at + 1 if row[feature] <= split else right
    return nodes[at][3]


def test_trees_part_all_rows_and_paths_add_up():
    rng = np.random.default_rng(1)
    x = np.floor(rng.exponential(20, (300, 3)))
    trees = [isolation.grow(x[:256], np.random.default_rng(i)) for i in range(5)]
    forest = [np.array(t, [("feature", int), ("split", float), ("right", int), ("path", float)]) for t in trees]
    want = [np.mean([walk(row, t) for t in trees]) for row in x]
    assert isolation.path_lengths(x, forest) == pytest.approx(want)
    assert isolation.usual_depth(1) == 0 and isolation.usual_depth(2) == pytest.approx(1)
    assert isolation.grow(np.zeros((9, 2)), rng) == [(-1, 0.0, 0, isolation.usual_depth(9))]


def test_unusual_rows_score_high_whatever_the_partitioning(spark):
    rng = np.random.default_rng(4)
    rows = pd.DataFrame({"key": range(2000), "a": rng.normal(size=2000), "b": rng.normal(size=2000)})
    rows.loc[:9, ["a", "b"]] += 12
    rows.loc[1000, ["a", "b"]] = rows.loc[1001, ["a", "b"]]
    frame = spark.createDataFrame(rows)
    first, again = (isolation.with_isolation(f, "key", ["a", "b"]).toPandas().set_index("key")["isolation_score"].sort_index()
                    for f in (frame, frame.repartition(6)))
    assert first.equals(again) and first[1000] == first[1001]
    assert set(first.nlargest(10).index) == set(range(10))
    assert isolation.with_isolation(frame.limit(0), "key", ["a", "b"]).collect() == []
    assert isolation.with_isolation(frame.limit(1), "key", ["a", "b"]).first()["isolation_score"] == 0.5


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
def test_oversized_prs_are_unusual(spark, tables):
    tables_dir = data_dir(tables)
    prs = pd.read_parquet(os.path.join(tables_dir, "pr_store.parquet")).set_index("doc_oid")
    got = detector.isolation_detector(spark, tables_dir).toPandas().set_index("doc_oid").loc[prs.index]
    large = prs["additions"].fillna(0) + prs["deletions"].fillna(0) > 5000
    ranks = got["isolation_score"].rank()
    auc = (ranks[large].sum() - large.sum() * (large.sum() + 1) / 2) / (large.sum() * (~large).sum())
    assert auc >= 0.85
    assert (got["detector_prediction"] == (numpy_errors(prs, tables_dir) > threshold_of(tables_dir))).all()
    limit = got["isolation_score"].mean() + 2 * got["isolation_score"].std(ddof=0)
    assert (got["prediction"] == (got["isolation_score"] > limit)).all()
