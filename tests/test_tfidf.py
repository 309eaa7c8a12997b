"""Vocabulary, idf and TF-IDF vectors against a pure-Python computation over the same tokens."""

from __future__ import annotations

import math
import os
from collections import Counter

import pandas as pd
import pytest
from conftest import data_dir
from helpers import python_tokens

from prwatch.plans import text


def python_tfidf(tables_dir: str, max_features: int = 1000):
    store = pd.read_parquet(os.path.join(tables_dir, "pr_store.parquet"))
    docs = {r.doc_oid: python_tokens(r.title, r.body, r.labels, r.author_association)
            for r in store.itertuples(index=False)}
    total = Counter(t for toks in docs.values() for t in toks)
    df = Counter(t for toks in docs.values() for t in set(toks))
    kept = sorted(sorted(total, key=lambda t: (-total[t], t))[:max_features])
    index = {t: i for i, t in enumerate(kept)}
    n = len(docs)
    idf = {t: math.log((1 + n) / (1 + df[t])) + 1 for t in kept}
    vectors = {}
    for doc, toks in docs.items():
        counts = Counter(t for t in toks if t in index)
        weights = {index[t]: c * idf[t] for t, c in counts.items()}
        norm = math.sqrt(sum(w * w for w in weights.values()))
        for i, w in weights.items():
            vectors[(doc, i)] = w / norm
    return index, total, df, idf, vectors


@pytest.mark.parametrize("tables", ["sf0.001", "odd"])
def test_vocabulary_idf_and_vectors(spark, tables):
    tables_dir = data_dir(tables)
    index, total, df, idf, vectors = python_tfidf(tables_dir)
    vocab = {r["term"]: (r["term_index"], r["term_count"]) for r in text.tfidf_vocabulary(spark, tables_dir).collect()}
    assert vocab == {t: (i, total[t]) for t, i in index.items()}
    got_idf = {r["term"]: (r["doc_freq"], r["idf"]) for r in text.tfidf_idf(spark, tables_dir).collect()}
    assert set(got_idf) == set(idf)
    for t, (freq, value) in got_idf.items():
        assert freq == df[t]
        assert value == pytest.approx(idf[t], rel=1e-12)
    got = {(r["doc_oid"], r["term_index"]): r["weight"] for r in text.tfidf_vectors(spark, tables_dir).collect()}
    assert set(got) == set(vectors)
    for key, value in vectors.items():
        assert got[key] == pytest.approx(value, rel=1e-9)
