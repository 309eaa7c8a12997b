"""Byte-level BPE against the tiktoken library, and back to the bytes."""

from __future__ import annotations

import os
import time

import numpy as np
import pytest
import regex
from llm.conftest import made_up_text

from prwatch.llm import byte_pairs

pytestmark = pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="TOKENIZER_DIR is not set")


@pytest.fixture(scope="module")
def vocabulary(spark):
    return byte_pairs.read_vocabulary(spark)


@pytest.fixture(scope="module")
def reference(vocabulary):
    import tiktoken
    return tiktoken.Encoding("own", pat_str=byte_pairs.PATTERN, mergeable_ranks=vocabulary.value["ranks"], special_tokens={})


def test_perfect_hash_gives_each_string_its_own_place(vocabulary):
    ranks, places = vocabulary.value["ranks"], vocabulary.value["hash"]
    assert sorted(places.strings) == sorted(ranks)
    assert places.members(list(ranks)[:1000] + [b"no token of this vocabulary", b""]) == [True] * 1000 + [False] * 2
    assert byte_pairs.PerfectHash([b"a"]).members([b"a", b"b"]) == [True, False]


def test_texts_encode_as_by_the_library_and_decode_to_themselves(spark, as_docs, rng, vocabulary, reference):
    texts = [made_up_text(rng, n) for n in (1, 30, 2000)]
    texts += ["", None, " ", "  \n\n \t x  ", "don't WE'LL it's", "<|endoftext|> stays text", "naïve Ωμέγα 漢字かな 🙂👩‍👩‍👧 ١٢٣ ²",
              "  x\x1c\x1f\x85y​z﻿", "a" * 3000 + "é" * 2000, "ab" * 4000, "\n" * 3000, texts[1]]
    texts += ["".join(rng.choices(" \n\t'’.,;-_abcdefstrlmABC012éßΣ漢🙂 ́", k=200)) for _ in range(300)]
    ids = as_docs(texts).select("doc_id", byte_pairs.encoded("text", vocabulary).alias("ids"))
    rows = ids.select("doc_id", "ids", byte_pairs.decoded("ids", vocabulary).alias("back")).collect()
    assert len(rows) == len(texts)
    for r in rows:
        text = texts[r["doc_id"]] or ""
        assert list(r["ids"]) == reference.encode_ordinary(text), text[:80]
        assert bytes(r["back"]) == text.encode()
    assert as_docs([]).select(byte_pairs.decoded(byte_pairs.encoded("text", vocabulary), vocabulary)).collect() == []


def test_fast_split_gives_the_matches_of_the_pattern(rng):
    every = [chr(c) for c in (*range(0xD800), *range(0xE000, 0x10400))]
    texts = ["".join(every), " ".join(every), "a".join(every), "1".join(every), "'ll 're'd 'x'S's  \t 's\n", "a 𝒳 🙂b", ""]
    texts += ["".join(rng.choices(" \n\t\x1c\x85'dsrelvmtx1²_-éß漢́" + "".join(rng.choices(every, k=9)), k=300)) for _ in range(300)]
    split, matches = byte_pairs.splitter(byte_pairs.PATTERN), regex.compile(byte_pairs.PATTERN).findall
    assert all(split(text) == matches(text) for text in texts)


def test_long_texts_are_split_up_without_a_trace(monkeypatch, rng, vocabulary, reference):
    text = "".join(rng.choices([" ", "  ", "\n", "word", "'s", "12", "…"], k=5000))
    monkeypatch.setattr(byte_pairs, "BLOCK_CHARS", 7)
    assert len(list(byte_pairs._blocks(text))) > 100
    assert byte_pairs.encode(text, vocabulary.value).tolist() == reference.encode_ordinary(text)


def test_pieces_joined_side_by_side_split_up_as_each_for_itself(rng, vocabulary):
    ranks, pairs = vocabulary.value["ranks"], vocabulary.value["pairs"]
    pieces = ["".join(rng.choices("abcdefstr nm12é漢", k=rng.randint(1, 20))).encode() for _ in range(3000)]
    joined = dict(byte_pairs.join_side_by_side(pieces, pairs))
    assert [np.frombuffer(joined[n], "<i4").tolist() for n in range(3000)] == [byte_pairs.join_pairs(p, ranks) for p in pieces]
    assert list(byte_pairs.join_side_by_side([], pairs)) == []


def test_new_words_take_less_time_together_than_one_by_one(rng, vocabulary):
    words = list(dict.fromkeys(made_up_text(rng, 1)[:9] + "".join(rng.choices("qxzj", k=6)) for _ in range(20_000)))
    start = time.process_time()
    for word in words:
        byte_pairs.join_pairs(word.encode(), vocabulary.value["ranks"])
    one_by_one, start = time.process_time() - start, time.process_time()
    byte_pairs.encode(" ".join(words), vocabulary.value)
    assert time.process_time() - start < 0.6 * one_by_one


def test_time_grows_with_the_length_of_a_piece(vocabulary):
    def seconds(size):
        start = time.process_time()
        byte_pairs.join_pairs(b"abcdefgh" * (size // 8), vocabulary.value["ranks"])
        return time.process_time() - start

    seconds(40_000)
    assert seconds(320_000) < 24 * seconds(40_000) + 0.1


def test_null_and_unknown_ids(spark, vocabulary):
    ids = spark.createDataFrame([(None,), ([],), ([0, 1],)], "ids array<int>")
    assert [bytes(r[0]) for r in ids.select(byte_pairs.decoded("ids", vocabulary)).collect()] == [b"", b"", b'!"']
    with pytest.raises(Exception, match="does not have"):
        spark.createDataFrame([([99_999],)], "ids array<int>").select(byte_pairs.decoded("ids", vocabulary)).collect()
