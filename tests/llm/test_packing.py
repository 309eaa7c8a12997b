"""Packing: every token once, no sequence too long, hardly any padding."""

from __future__ import annotations

import os
import random
from collections import defaultdict

import numpy as np
import pytest
from llm.conftest import made_up_text

from prwatch.llm import packing


def test_first_fit_decreasing_matches_a_linear_search(rng):
    lengths = [rng.randint(1, 100) for _ in range(500)]
    plain: list[int] = []
    for n in sorted(lengths, reverse=True):
        at = next((i for i, used in enumerate(plain) if used + n <= 100), len(plain))
        plain[at:at + 1] = [(plain[at] if at < len(plain) else 0) + n]
    got = packing.first_fit_decreasing(lengths, 100)
    assert [sum(n for _, _, n in b) for b in got] == plain


def test_gaps_are_filled(rng):
    lengths = [rng.randint(1, 100) for _ in range(301)]
    bins = packing.fill_gaps(packing.first_fit_decreasing(lengths, 100), 100)
    used = [sum(n for _, _, n in b) for b in bins]
    assert sorted(used)[1:] == [100] * (len(bins) - 1)
    pieces = defaultdict(list)
    for b in bins:
        for item, start, n in b:
            pieces[item].append((start, n))
    for item, found in pieces.items():
        at = 0
        for start, n in sorted(found):
            assert start == at
            at += n
        assert at == lengths[item]
    assert packing.fill_gaps(packing.first_fit_decreasing([], 100), 100) == []


@pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="TOKENIZER_DIR is not set")
def test_documents_are_whole_again(as_docs):
    from tokenizers import Tokenizer

    rng = random.Random(1)
    texts = [made_up_text(rng, rng.choice([1, 30, 200, 1500])) for _ in range(60)]
    texts += ["", None, "It's <|endoftext|>ed  é x\x85y\x1cz ΣΣ ΟΔΟΣ 12345's", " ́b \r\n\t don't", "long" * 5000, texts[0]]
    encoder = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    rows = packing.pack_documents(as_docs(texts), sequence=256, group_documents=20).collect()
    docs, sequences = defaultdict(dict), defaultdict(dict)
    for r in rows:
        docs[r["doc_id"]][r["start"]] = np.frombuffer(r["ids"], "<u4").tolist()
        sequences[r["sequence_id"]][r["offset"]] = r["length"]
        assert r["length"] == len(r["ids"]) // 4
    for i, text in enumerate(texts):
        ids = sum((docs[i][s] for s in sorted(docs[i])), [])
        assert ids == [*encoder.encode(text or "", add_special_tokens=False).ids, 1], text
    for pieces in sequences.values():
        at = 0
        for offset, n in sorted(pieces.items()):
            assert offset == at
            at += n
        assert at <= 256
    assert packing.pack_documents(as_docs([])).collect() == []


@pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="TOKENIZER_DIR is not set")
def test_long_words_are_not_kept(rng):
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as f:
        ids = packing._WordIds(f.read(), 1000)
    long = ["".join(rng.choices("abcdé,.1", k=5_000)).encode() for _ in range(100)]
    assert [ids[w] for w in long] == [packing.pack_ids(ids.encoder.encode(w.decode(), add_special_tokens=False).ids) for w in long]
    assert ids[b"short"] == ids[b"short"] and list(ids) == [b"short"]
    assert max(map(len, ids.pieces), default=0) <= packing.CACHED_LENGTH
