"""Importance resampling against a plain version, and whether the sample resembles its target."""

from __future__ import annotations

import hashlib
import math
import re
from collections import Counter
from zlib import crc32

from llm.conftest import made_up_text

from prwatch.llm import resampling

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def plain_features(text):
    found = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return len(found), [" ".join(found[i:i + n]) for n in (1, 2, 3) for i in range(len(found) - n + 1)]


def plain_draw(docs, target, percent=5, min_terms=20, buckets=10_000):
    bucket = lambda f: crc32(f.encode()) % buckets
    here = Counter(bucket(f) for _, t in docs for f in plain_features(t)[1])
    there = Counter(bucket(f) for t in target for f in plain_features(t)[1])
    gain = lambda b: math.floor(1000 * math.log((there[b] + 1) * (here.total() + buckets) / ((here[b] + 1) * (there.total() + buckets))))
    rows = []
    for i, text in docs:
        n_terms, features = plain_features(text)
        weight = sum(gain(bucket(f)) for f in features)
        h = int(hashlib.sha256(f"42:{i}".encode()).hexdigest()[:8], 16)
        score = None if i is None else weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296)))
        rows.append([i, len(features), weight, score, None, n_terms >= min_terms and i is not None])
    suitable = sorted((r for r in rows if r[5]), key=lambda r: (-r[3], r[0]))
    for rank, row in enumerate(suitable[:len(suitable) * percent // 100], 1):
        row[4] = rank
    return Counter(tuple(r[:5]) for r in rows)


def test_draws_what_the_plain_version_draws(spark, as_docs, rng, work_dir):
    texts = [made_up_text(rng, rng.choice([1, 2, 3, 19, 20, 60, 300])) for _ in range(300)]
    texts += ["", None, "  ..  ", "É-é_A b\x7fC 42\n\n" * 8, texts[5], texts[5], "w" * 50_000, (None, texts[7] * 30)]
    target = [" ".join(texts[i].split()[:30]) + " ..." for i in range(0, 40)] + [None, ""]
    docs = [t if isinstance(t, tuple) else (i, t) for i, t in enumerate(texts)]
    rows = spark.createDataFrame([(t, 1) for t in target], "text string, doc_id int")
    for percent in (5, 100):
        got = resampling.draw_like(as_docs(texts), rows, f"{work_dir}/{percent}", percent=percent).collect()
        assert Counter(map(tuple, got)) == plain_draw(docs, target, percent)


def test_the_sample_resembles_the_target(spark, as_docs, rng, work_dir):
    kinds = [[made_up_text(rng, 1) for _ in range(50)] for _ in range(2)]
    texts = [" ".join(rng.choices(kinds[i % 10 == 0], k=40)) for i in range(400)]
    target = spark.createDataFrame([(" ".join(rng.choices(kinds[True], k=40)),) for _ in range(20)], "text string")
    drawn = resampling.draw_like(as_docs(texts), target, work_dir).where("rank is not null").collect()
    assert len(drawn) == 20
    assert all(r["doc_id"] % 10 == 0 for r in drawn)


def test_empty_tables(spark, as_docs, work_dir):
    nothing = spark.createDataFrame([], "text string")
    assert resampling.draw_like(as_docs([]), nothing, f"{work_dir}/a").collect() == []
    assert [r["rank"] for r in resampling.draw_like(as_docs(["a b"]), nothing, f"{work_dir}/b").collect()] == [None]
