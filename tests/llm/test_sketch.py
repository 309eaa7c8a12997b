"""Levels of the count-min sketch against exact counts."""

from __future__ import annotations

from collections import Counter

import numpy as np
import pytest

from prwatch.llm import sketch, words


@pytest.mark.parametrize("levels", [(1,), (2,), (2, 32), (2, 4, 16, 64, 100, 150, 200)])
@pytest.mark.parametrize("width_bits, exact", [(22, True), (8, False)])
def test_levels_are_never_too_low(spark, as_docs, levels, width_bits, exact):
    held = [[f"w{k}" for k in range(200) if i <= k] for i in range(200)]
    counts = Counter(w for text in held for w in text)

    def keys(batches):
        for row in words.column_rows(batches):
            yield words.hash_words(row[0].encode().split())

    built = sketch.build(as_docs([" ".join(t) for t in held]).select("text"), keys, width_bits, levels)
    names = [*counts, *(f"new{k}" for k in range(50))]
    got = sketch.level_of(built, words.hash_words([n.encode() for n in names]))
    want = np.array([sum(counts[n] >= least for least in levels) for n in names])
    assert (got >= want).all() and got.max() <= len(levels)
    assert not exact or (got == want).all()
