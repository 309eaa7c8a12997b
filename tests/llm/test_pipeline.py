"""The whole pipeline on rows with repeated and missing ids, against the survivors expected by construction."""

from __future__ import annotations

import os
import random
from collections import Counter

import pytest
from llm.conftest import made_up_text

corpus_pipeline = pytest.importorskip("corpus_pipeline")
pytestmark = pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="TOKENIZER_DIR is not set")


def jaccard(a, b):
    sets = [{tuple(w[i:i + 5]) for i in range(len(w) - 4)} for w in (a.lower().split(), b.lower().split())]
    return len(sets[0] & sets[1]) / max(1, len(sets[0] | sets[1]))


def test_rows_are_judged_by_their_text_not_their_id(spark, tmp_path):
    rng = random.Random(3)
    item, short = made_up_text(rng, 30), made_up_text(rng, 2)
    unique = [made_up_text(rng, 60) for _ in range(8)]
    near = unique[0].rsplit(" ", 1)[0] + " other"
    assert jaccard(unique[0], near) >= 0.8
    leaked = [f"{made_up_text(rng, 40)} {item}" for _ in range(2)]
    junk = [" ".join(rng.choices(["$$", "@@@", "click"], k=60)) for _ in range(40)]
    rows = [(5, unique[0]), (5, near), (5, unique[1]), (7, unique[2]), (7, unique[2]), (None, unique[3]), (None, unique[3]), (None, unique[4]),
            (8, leaked[0]), (None, leaked[1]), (8, unique[5]), (9, f"{unique[6]} {short} end"), (10, f"{unique[7]} token=abcdefabcdefabcdef0")]
    rows += [(100 + i, t) for i, t in enumerate(junk)] + [(200 + i, made_up_text(rng, 60)) for i in range(40)]
    kept_later = [t for _, t in rows[-40:]]
    columns = "doc_id long, text string, lang string, source string, n_chars int"
    spark.createDataFrame([(i, t, "en", "s", len(t)) for i, t in rows], columns).write.parquet(str(tmp_path / "documents.parquet"))
    labels = [(100 + i, 0, 0) for i in range(40)] + [(200 + i, 1, 0) for i in range(40)]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(str(tmp_path / "labels.parquet"))
    spark.createDataFrame([(1, item), (2, short)], "item_id long, text string").write.parquet(str(tmp_path / "benchmark.parquet"))

    docs = spark.read.parquet(str(tmp_path / "documents.parquet"))
    for number, (_, stage) in enumerate(corpus_pipeline.STAGES[:-1]):
        stage(spark, docs, str(tmp_path)).write.parquet(str(tmp_path / str(number)))
        docs = spark.read.parquet(str(tmp_path / str(number)))
        assert docs.schema.names == ["doc_id", "text", "lang", "source", "n_chars"]
    got = Counter(r["text"] for r in docs.collect())
    first_of_copies = next(t for t in (unique[0], near) if t in got)
    assert got == Counter([first_of_copies, *unique[1:6], f"{unique[6]} {short} end", f"{unique[7]} [secret]", *kept_later])
    packed = corpus_pipeline.run(spark, str(tmp_path))
    assert packed.select("doc_id", "doc_tokens").distinct().count() > 40
