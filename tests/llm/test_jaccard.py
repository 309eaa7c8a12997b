"""The similarity join against all pairs compared in plain Python."""

from __future__ import annotations

from itertools import combinations

from llm.conftest import made_up_text

from prwatch.llm import graph, jaccard


def shingles(text):
    w = (text or "").encode().lower().split()
    return {tuple(w[i:i + 5]) for i in range(max(1, len(w) - 4))} if w else set()


def expected(texts):
    sets = [shingles(t) for t in texts]
    group = list(range(len(texts)))
    for i, j in combinations(range(len(texts)), 2):
        if sets[i] and sets[j] and 100 * len(sets[i] & sets[j]) >= 80 * len(sets[i] | sets[j]) and group[i] != group[j]:
            low, high = sorted((group[i], group[j]))
            group = [low if g == high else g for g in group]
    return [(i, len(s), g) for i, (s, g) in enumerate(zip(sets, group, strict=True))]


def edited(rng, text, at):
    words = text.split()
    for i in at:
        words[i] = made_up_text(rng, 1)
    return " ".join(words)


def test_near_copies_chains_and_odd_rows(as_docs, rng, work_dir):
    base, other = made_up_text(rng, 80), made_up_text(rng, 60)
    texts = [edited(rng, base, [5 * i % 80]) for i in range(12)] + [base.upper(), other, other + " " + made_up_text(rng, 3)]
    chain = made_up_text(rng, 100)
    for i in range(8):
        texts.append(chain)
        chain = edited(rng, chain, [12 * i + 3, 12 * i + 4])
    texts += ["", None, "one two", "One TWO", "one two three", "ÄRGER is not ärger here", "\x85", made_up_text(rng, 300)]
    got = sorted(map(tuple, jaccard.link_similar(as_docs(texts), work_dir).collect()))
    assert got == expected(texts)


def test_pages_from_templates_of_unlike_spread(as_docs, rng, work_dir):
    notices = [(made_up_text(rng, 40), every) for every in (1, 3, 20)]
    texts = []
    for i in range(120):
        shared = " ".join(notice for notice, every in notices if i % every == 0)
        texts.append(f"{shared} {made_up_text(rng, 4 + i % 20)}")
    texts += [edited(rng, t, [50]) for t in texts[::10]]
    got = sorted(map(tuple, jaccard.link_similar(as_docs(texts), work_dir).collect()))
    assert got == expected(texts) and len({g[2] for g in got}) > 3


def test_threshold_is_met_exactly(as_docs, rng, work_dir):
    words = made_up_text(rng, 14).split()
    texts = [" ".join(words[:12]), " ".join(words), " ".join(words[:13]), " ".join(words[3:])]
    got = sorted(map(tuple, jaccard.link_similar(as_docs(texts), work_dir).collect()))
    assert got == expected(texts)


def test_null_and_repeated_ids(as_docs, rng, work_dir):
    text = made_up_text(rng, 30)
    got = jaccard.link_similar(as_docs([(None, text), (3, text), (3, text), (None, "alone")]), work_dir).collect()
    assert sorted(((r["doc_id"], r["component_id"]) for r in got), key=str) == [(3, 3), (3, 3), (None, 3), (None, None)]


def test_empty_table(as_docs, work_dir):
    assert jaccard.link_similar(as_docs([]), work_dir).collect() == []


def test_components_of_a_long_chain(spark, work_dir):
    links = [(i, i + 1) for i in range(60)] + [(100, 101), (101, 100), (7, 7)]
    labels = {r["node"]: r["label"] for r in graph.connected_components(spark.createDataFrame(links, "a long, b long"), work_dir).collect()}
    assert len({labels[i] for i in range(61)}) == 1
    assert labels[100] == labels[101] != labels[0]
