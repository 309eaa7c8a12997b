"""Benchmark passages in documents, whole, cut and with replaced words."""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pytest
from llm.conftest import made_up_text

from prwatch.llm import contamination


def test_passages_are_found_and_clean_documents_left_alone(spark, as_docs, rng, work_dir):
    items = [made_up_text(rng, n) for n in (14, 40, 59, 120, 5)] + [None, ""]
    changed = items[1].split()
    for i in range(4, 40, 7):
        changed[i] = "replaced"
    filler = lambda n=50: made_up_text(rng, n)
    texts = [f"{filler()} {items[0]} {filler()}", " ".join(changed), filler() + "\n" + items[2].upper().replace(" ", ", "),
             f"{filler()} {' '.join(items[3].split()[50:70])}", filler(500), None, "", f"{items[1]} {filler(200)} {items[2]}",
             " ".join(items[2].split()[:10]) + " " + filler()]
    bench = spark.createDataFrame(list(enumerate(items)) + [(0, items[0]), (None, items[1])], "item_id long, text string")
    got = {(r["doc_id"], r["item_id"]): (r["start"], r["n_words"], r["n_matched"])
           for r in contamination.find_overlaps(as_docs(texts), bench, work_dir).collect()}
    assert got == {(0, 0): (50, 14, 14), (1, 1): (0, 39, 34), (2, 2): (50, 59, 59), (3, 3): (50, 20, 20),
                   (7, 1): (0, 40, 40), (7, 2): (240, 59, 59)}


@pytest.mark.parametrize("n_words", [13, 14, 15, 16, 20])
def test_a_seed_survives_wherever_a_fifth_of_the_words_is_replaced(n_words):
    passage = np.arange(1, n_words + 1, dtype=np.uint64)
    seeds = contamination.seed_hashes(passage)[0]
    for places in combinations(range(1, n_words - 1), n_words // 5):
        changed = passage.copy()
        changed[list(places)] += np.uint64(1000)
        assert (contamination.seed_hashes(changed)[0] == seeds).any(), places


def test_short_items_must_appear_whole(spark, as_docs, rng, work_dir):
    items = [made_up_text(rng, n) for n in (1, 3, 6, 7, 12)]
    filler = lambda: made_up_text(rng, 30).replace(items[0], "other")
    texts = [f"{filler()} {item.upper()}? {filler()} {item}" for item in items]
    texts += [items[4].rsplit(" ", 1)[0] + " other " + filler(), " ".join(items[2].split()[1:]), items[1]]
    bench = spark.createDataFrame(list(enumerate(items)), "item_id long, text string")
    got = {(r["doc_id"], r["item_id"]): (r["start"], r["n_words"], r["n_matched"])
           for r in contamination.find_overlaps(as_docs(texts), bench, work_dir).collect()}
    assert got == {(i, i): (30, n, n) for i, n in enumerate((1, 3, 6, 7, 12))} | {(7, 1): (0, 3, 3)}


def test_empty_tables(spark, as_docs, tmp_path):
    bench = spark.createDataFrame([], "item_id long, text string")
    assert contamination.find_overlaps(as_docs(["a b c"]), bench, str(tmp_path / "a")).collect() == []
    bench = spark.createDataFrame([(1, "w " * 20)], "item_id long, text string")
    assert contamination.find_overlaps(as_docs([]), bench, str(tmp_path / "b")).collect() == []


def test_items_of_any_length(spark, as_docs, rng, work_dir):
    items = [made_up_text(rng, n) for n in (8_300, 100_000)]
    texts = [made_up_text(rng, 40) + " " + " ".join(items[0].split()[100:8_000]) + " " + made_up_text(rng, 300), items[1],
             " ".join(items[1].split()[70_000:70_030]), made_up_text(rng, 500)]
    bench = spark.createDataFrame(list(enumerate(items)), "item_id long, text string")
    got = {tuple(r) for r in contamination.find_overlaps(as_docs(texts), bench, work_dir).collect()}
    assert got == {(0, 0, 40, 7_900, 7_900), (1, 1, 0, 100_000, 100_000), (2, 1, 0, 30, 30)}


def test_longest_overlap_matches_a_plain_search(rng):
    for _ in range(300):
        tokens, item = (np.array(rng.choices(range(rng.choice([1, 2, 2, 9])), k=30), np.uint64) for _ in range(2))
        shift = rng.randint(-10, 10)
        same = {i: tokens[i] == item[i - shift] for i in range(30) if 0 <= i - shift < 30}
        found = []
        for i in (i for i, agrees in same.items() if agrees):
            ends = [j for j in range(i + 5, 31) if j - 1 in same and same[j - 1]
                    and sum(same[k] for k in range(i, j)) >= 0.8 * (j - i) - 1e-9]
            if ends:
                matched = int(sum(same[k] for k in range(i, ends[-1])))
                found.append((-matched, ends[-1] - i, i))
        want = min(found, default=None)
        assert contamination.longest_overlap(tokens, item, shift, 5, 0.8) == (want and (want[2], want[1], -want[0]))
