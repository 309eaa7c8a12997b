"""Removal of repeated word sequences against a plain-Python version."""

from __future__ import annotations

from llm.conftest import made_up_text

from prwatch.llm import substrings


def expected(rows, window):
    texts = [(i, (t or "").encode().split()) for i, t in rows]
    first = {}
    for i, w in texts:
        for j in range(len(w) - window + 1 if i is not None else 0):
            key = tuple(w[j:j + window])
            first[key] = min(first.get(key, i), i)
    out = []
    for i, w in texts:
        gone = set()
        for j in range(len(w) - window + 1 if i is not None else 0):
            if first[tuple(w[j:j + window])] < i:
                gone.update(range(j, j + window))
        kept = b" ".join(x for j, x in enumerate(w) if j not in gone).decode()
        out.append((i, len(w), len(gone), kept))
    return sorted(out, key=str)


def result(docs, work_dir, **options):
    return sorted(map(tuple, substrings.remove_repeats(docs, work_dir, **options).collect()), key=str)


def test_passages_copies_and_odd_rows(as_docs, rng, work_dir):
    passage, base = made_up_text(rng, 30), made_up_text(rng, 60)
    edited = base.split()
    edited[31] = "changed"
    texts = [f"{made_up_text(rng, 20)} {passage}", f"{passage}\n{made_up_text(rng, 9)} {passage}", base, base, " ".join(edited),
             "", None, "short text", "a " * 40, "a\t" * 50, "\x85   é " * 9, passage.replace(" ", "\r\n"), base, (None, base)]
    docs = as_docs(texts)
    rows = [(r["doc_id"], r["text"]) for r in docs.collect()]
    assert result(docs, work_dir) == expected(rows, 13)


def test_saturated_sketch_loses_nothing(as_docs, rng, work_dir, monkeypatch):
    monkeypatch.setattr(substrings.sketch, "width_for", lambda keys, most: 6)
    shared = made_up_text(rng, 15)
    texts = [made_up_text(rng, 40) + (f" {shared} " if i % 3 == 0 else " ") + made_up_text(rng, 10) for i in range(30)]
    assert result(as_docs(texts), work_dir) == expected(list(enumerate(texts)), 13)


def test_repeated_rows_do_not_precede_each_other(as_docs, rng, work_dir):
    text = made_up_text(rng, 20)
    assert [r[2] for r in result(as_docs([(4, text), (4, text), (9, text)]), work_dir)] == [0, 0, 20]


def test_empty_table(as_docs, work_dir):
    assert result(as_docs([]), work_dir) == []
