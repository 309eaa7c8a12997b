"""Rows for the corpus operators: a session with plain defaults and documents made up by a seeded generator."""

from __future__ import annotations

import random

import pytest

SYLLABLES = "ka lo mi ren sat vor del gur pim tas elo bra nix".split()


def made_up_text(rng: random.Random, n_words: int) -> str:
    return " ".join("".join(rng.choices(SYLLABLES, k=3)) for _ in range(n_words))


@pytest.fixture
def rng():
    return random.Random(7)


@pytest.fixture
def work_dir(tmp_path):
    return str(tmp_path / "work")


@pytest.fixture(scope="session")
def as_docs(spark):
    """Documents with the text table's columns and one whose name the operators use themselves."""
    def build(texts, first_id=0):
        rows = [(i + first_id if not isinstance(t, tuple) else t[0], t[1] if isinstance(t, tuple) else t, "en", "site", 0, "x")
                for i, t in enumerate(texts)]
        return spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long, label string")
    return build
