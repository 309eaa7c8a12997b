"""Ranked search against a plain search of every document."""

from __future__ import annotations

import math
import re
from collections import Counter

import pytest
from llm.conftest import made_up_text

from prwatch.llm import ranked_search

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def plain_terms(text):
    return TERM.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def plain_search(docs, queries, most=10):
    held = [(i, Counter(plain_terms(t))) for i, t in docs]
    held = [(i, tf) for i, tf in held if tf]
    n_docs, n_terms = len(held), sum(tf.total() for _, tf in held)
    df = Counter(t for _, tf in held for t in tf)
    found = []
    for item, terms in queries.items():
        scores = []
        for i, tf in held:
            m = 10 + 90 * tf.total() * n_docs // n_terms
            score = sum(math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df[t] + 1))) * (10**9 * tf[t] // (1000 * tf[t] + 8 * m))
                        for t in terms if tf[t])
            if score and i is not None:
                scores.append((-score, i))
        found += [(item, rank, i, -score) for rank, (score, i) in enumerate(sorted(scores)[:most], 1)]
    return found


@pytest.mark.parametrize("small", [False, True])
def test_finds_what_a_plain_search_finds(spark, as_docs, rng, tmp_path, monkeypatch, small):
    if small:
        monkeypatch.setattr(ranked_search, "TERMS_AT_ONCE", 20)
        monkeypatch.setattr(ranked_search, "MAX_DOCUMENTS", 3)
        monkeypatch.setattr(ranked_search, "MAX_POSTINGS", 60)
    common = [made_up_text(rng, 1) for _ in range(40)]
    line = lambda n: " ".join(rng.choices(common, k=n))
    texts = [line(rng.choice([1, 5, 5, 30, 30, 200])) + " " + made_up_text(rng, 2) for _ in range(150)]
    texts += [texts[0]] * 20 + ["", None, "?! --", "ÀB-c_D É\x7fé 42", line(4000), (3, line(9)), (None, common[0] * 2 + " " + common[0])]
    items = [(0, line(5)), (1, texts[3]), (2, "àb Àb C! É"), (3, None), (4, ""), (5, "unheardof"), (6, common[0]), (6, common[1]),
             (7, texts[0].upper()), (7, texts[0].upper()), (None, common[2])]
    queries = {}
    for item, text in items:
        if item is not None:
            queries.setdefault(item, set()).update(plain_terms(text))
    docs = [t if isinstance(t, tuple) else (i, t) for i, t in enumerate(texts)]
    asked = spark.createDataFrame([(i, t, 1) for i, t in items], "item_id long, text string, term int")
    ranked_search.build_index(as_docs(texts), str(tmp_path / "index"), asked if small else None)
    got = ranked_search.search(str(tmp_path / "index"), asked, str(tmp_path / "work")).collect()
    assert sorted(map(tuple, got)) == plain_search(docs, queries)
    assert {r["item_id"] for r in got} == {0, 1, 2, 6, 7}


def test_empty_tables(spark, as_docs, tmp_path):
    none = spark.createDataFrame([], "item_id long, text string")
    some = spark.createDataFrame([(1, "a b")], none.schema)
    for number, (texts, items) in enumerate([([], some), (["a b c"], none), (["", None], some)]):
        ranked_search.build_index(as_docs(texts), str(tmp_path / f"index{number}"), items)
        assert ranked_search.search(str(tmp_path / f"index{number}"), items, str(tmp_path / f"work{number}")).collect() == []
