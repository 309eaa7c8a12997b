"""Round trips: feature runs written and read back, models saved and reloaded."""

from __future__ import annotations

import numpy as np
import pytest
from conftest import data_dir
from helpers import assert_same_rows, spark_rows

from prwatch.operators import tfidf
from prwatch.operators.vectors import score_tokens
from prwatch.plans import detector, preprocess
from prwatch.sources import feature_runs, model_store
from prwatch.sources.tables import Tables


@pytest.mark.parametrize("tables", ["sf0.001", "odd"])
def test_feature_run_reads_back_and_rewrite_replaces(spark, tables, tmp_path):
    store = Tables(spark, data_dir(tables)).store()
    root = str(tmp_path / "features")
    want = spark_rows(preprocess.feature_rows(store))
    preprocess.preprocess(spark, store, root, "run_a")
    preprocess.preprocess(spark, store, root, "run_a")
    assert_same_rows(spark_rows(feature_runs.read_run(spark, root, "run_a")), want)


def test_reading_a_missing_run_fails(spark, tmp_path):
    with pytest.raises(Exception):
        feature_runs.read_run(spark, str(tmp_path / "features"), "no_such_run").collect()


def test_empty_collection_writes_no_run(spark, tmp_path):
    store = Tables(spark, data_dir("sf0.001")).store().limit(0)
    with pytest.raises(preprocess.EmptyCollection):
        preprocess.preprocess(spark, store, str(tmp_path / "features"), "empty")


def test_reloaded_model_scores_the_same(spark, tmp_path):
    t = Tables(spark, data_dir("sf0.001"))
    model = detector.production_model(t)
    uri = model_store.save_model(spark, model, str(tmp_path / "models" / model.version))
    loaded = model_store.load_model(spark, uri)
    assert loaded.terms == model.terms
    np.testing.assert_array_equal(loaded.idf, model.idf)
    assert loaded.threshold == model.threshold
    for (w, b), (w2, b2) in zip(loaded.params, model.params):
        np.testing.assert_array_equal(w, w2)
        np.testing.assert_array_equal(b, b2)
    tokens = tfidf.with_tokens(t.store())
    before = spark_rows(score_tokens(tokens, model, keep=["doc_oid"]))
    after = spark_rows(score_tokens(tokens, loaded, keep=["doc_oid"]))
    assert_same_rows(after, before)
