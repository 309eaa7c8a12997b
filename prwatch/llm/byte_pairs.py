"""Byte-level BPE: texts to token ids and back, by a vocabulary of ranked byte strings.

A text is split by a pattern, and each piece is encoded for itself. Pieces that
are tokens as a whole are found by a minimal perfect hash, which looks up all
new pieces of many texts at once. The others start as single bytes, of which the
pair of neighbours with the lowest rank, leftmost first, is joined until none
can be. Short pieces take these steps side by side, as rows of one array; a long
piece is a linked list, and a heap yields its pairs.
"""

from __future__ import annotations

import base64
import os
import re
import struct
from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator
from heapq import heapify, heappop, heappush
from itertools import count

import numpy as np
import pyarrow as pa
import regex
from pyspark import Broadcast
from pyspark.sql import Column, SparkSession, functions as F

from prwatch.llm import words

#: The split that the vocabulary was made with.
PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
#: White space after anything else always begins a piece, so long texts are split up there.
BLOCK_CHARS = 1 << 20
BLOCK_END = regex.compile(r"\S(?=\s)")
KEYS_PER_BUCKET = 3
SHIFTS_AT_ONCE = 64
#: Up to so many bytes, pieces are joined side by side.
SIDE_BY_SIDE = 64
NO_TOKEN = np.iinfo(np.int32).max
#: Pieces up to this length are remembered, and so many of them from one block to the next; about 100 MB in a worker process.
REMEMBERED_CHARS = 64
REMEMBERED = 400_000


def read_vocabulary(spark: SparkSession, ranks_file: str | None = None, pattern: str = PATTERN) -> Broadcast:
    """The vocabulary of a file with a Base64 token and its rank on each line, ready for the executors.

    The file is read on Spark's driver and defaults to ``byte_bpe_50k.tiktoken``
    in the folder named by TOKENIZER_DIR. Its size, not the corpus, sets that of
    the broadcast. Raises ``ValueError`` if one of the 256 single bytes is missing.
    """
    path = ranks_file or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    with open(path, "rb") as f:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, f)}
    if any(bytes([b]) not in ranks for b in range(256)):
        raise ValueError(f"{path} lacks single bytes, so it cannot encode every text")
    return spark.sparkContext.broadcast({"ranks": ranks, "pattern": pattern, "hash": PerfectHash(list(ranks)),
                                         "pairs": TokenPairs(ranks)})


class PerfectHash:
    """Gives each of n byte strings a place of its own below n, and any other string a place of one of them.

    Strings fall into small buckets. A bucket, largest first, has the first
    shift that sends all its strings to free places; one with a single string
    names its place outright.
    """

    def __init__(self, strings: list[bytes]):
        keys = words.hash_words(strings)
        self.size, buckets = len(keys), len(keys) // KEYS_PER_BUCKET + 1
        bucket = (keys % np.uint64(buckets)).astype(np.int64)
        members = np.split(keys[np.argsort(bucket, kind="stable")], np.cumsum(np.bincount(bucket, minlength=buckets))[:-1])
        self.shifts = np.zeros(buckets, np.int64)
        free = np.ones(self.size, bool)
        singles = []
        for b in sorted(range(buckets), key=lambda b: -len(members[b])):
            if len(members[b]) == 1:
                singles.append(b)
            elif len(members[b]):
                self.shifts[b], places = self._fit(members[b], free)
                free[places] = False
        self.shifts[singles] = -1 - np.flatnonzero(free)
        self.strings = [b""] * self.size
        for place, string in zip(self.places(keys).tolist(), strings, strict=True):
            self.strings[place] = string

    def _fit(self, keys: np.ndarray, free: np.ndarray) -> tuple[int, np.ndarray]:
        for first in count(0, SHIFTS_AT_ONCE):
            places = self._shifted(keys[:, None], np.arange(first, first + SHIFTS_AT_ONCE))
            fits = free[places].all(axis=0) & (np.diff(np.sort(places, axis=0), axis=0) > 0).all(axis=0)
            if fits.any():
                best = int(fits.argmax())
                return first + best, places[:, best]

    def _shifted(self, keys: np.ndarray, shifts: np.ndarray) -> np.ndarray:
        mixed = (keys ^ (shifts.astype(np.uint64) * np.uint64(words.GRAM_FACTORS[0]))) * np.uint64(words.GRAM_FACTORS[1])
        return ((mixed ^ (mixed >> np.uint64(32))) % np.uint64(self.size)).astype(np.int64)

    def places(self, keys: np.ndarray) -> np.ndarray:
        shifts = self.shifts[(keys % np.uint64(len(self.shifts))).astype(np.int64)]
        return np.where(shifts < 0, -1 - shifts, self._shifted(keys, shifts))

    def members(self, strings: list[bytes]) -> list[bool]:
        """Which of the strings have a place of their own."""
        places = self.places(words.hash_words(strings)).tolist()
        return [self.strings[place] == string for place, string in zip(places, strings, strict=True)]


def join_pairs(piece: bytes, ranks: dict[bytes, int]) -> list[int]:
    """Token ids of a piece. ``ends[a]`` is where the token that starts at ``a`` ends, 0 once it is joined to the one before."""
    size = len(piece)
    ends, before = list(range(1, size + 2)), list(range(-1, size + 1))
    heap = [(rank, a, a + 2) for a in range(size - 1) if (rank := ranks.get(piece[a:a + 2])) is not None]
    heapify(heap)
    while heap:
        _, start, end = heappop(heap)
        middle = ends[start]
        if not 0 < middle < end or ends[middle] != end:
            continue
        ends[start], ends[middle], before[end] = end, 0, start
        for a, b in ((before[start], end), (start, ends[end])):
            if a >= 0 and b <= size and (rank := ranks.get(piece[a:b])) is not None:
                heappush(heap, (rank, a, b))
    ids, at = [], 0
    while at < size:
        ids.append(ranks[piece[at:ends[at]]])
        at = ends[at]
    return ids


class TokenPairs:
    """Which pairs of tokens make another token, looked up for many pairs at once."""

    def __init__(self, ranks: dict[bytes, int]):
        pairs = sorted((ranks[token[:k]] << 32 | ranks[token[k:]], rank) for token, rank in ranks.items()
                       for k in range(1, len(token)) if token[:k] in ranks and token[k:] in ranks)
        self.keys, self.made = np.array([*pairs, (np.iinfo(np.int64).max, NO_TOKEN)], np.int64).T.copy()
        self.single = np.array([ranks[bytes([b])] for b in range(256)])
        self.of_bytes = self.ranks(self.single[:, None], self.single)

    def ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The rank of the token that each pair makes, or NO_TOKEN."""
        keys = left << 32 | right
        at = np.searchsorted(self.keys, keys)
        return np.where(self.keys[at] == keys, self.made[at], NO_TOKEN)


def join_side_by_side(pieces: list[bytes], pairs: TokenPairs) -> Iterator[tuple[int, bytes]]:
    """The place of each piece in the list and its token ids as 32-bit integers, in any order.

    All pieces with the same number of tokens left are the rows of an array.
    A round joins one pair in every row, so the rows lose a column together and
    meet the pieces that are that short from the start.
    """
    by_size = defaultdict(list)
    for number, piece in enumerate(pieces):
        by_size[len(piece)].append(number)
    width = max(by_size, default=0)
    numbers, ids, ranks = np.zeros(0, np.int64), np.zeros((0, width), np.int64), np.zeros((0, max(width - 1, 0)), np.int64)
    for size in range(width, 0, -1):
        if starting := by_size[size]:
            raw = np.frombuffer(b"".join([pieces[n] for n in starting]), np.uint8).reshape(-1, size)
            numbers = np.concatenate([numbers, starting])
            ids = np.concatenate([ids, pairs.single[raw]])
            ranks = np.concatenate([ranks, pairs.of_bytes[raw[:, :-1], raw[:, 1:]]])
        if size == 1:
            lowest = np.full(len(ids), NO_TOKEN)
        else:
            at = ranks.argmin(axis=1)
            lowest = ranks[np.arange(len(ranks)), at]
        done = lowest == NO_TOKEN
        data = ids[done].astype("<i4").tobytes()
        yield from zip(numbers[done].tolist(), (data[i:i + 4 * size] for i in range(0, len(data), 4 * size)), strict=True)
        if size == 1:
            return
        left = ~done
        numbers, ids, ranks, at, lowest = numbers[left], ids[left], ranks[left], at[left], lowest[left]
        rows = np.arange(len(ids))
        ids[rows, at] = lowest
        ids, ranks = _without(ids, rows, at + 1), _without(ranks, rows, at)
        for first, some in ((at - 1, at > 0), (at, at < size - 2)):
            r, a = rows[some], first[some]
            ranks[r, a] = pairs.ranks(ids[r, a], ids[r, a + 1])


def _without(table: np.ndarray, rows: np.ndarray, columns: np.ndarray) -> np.ndarray:
    """The table with one value less in each row."""
    kept = np.ones(table.shape, bool)
    kept[rows, columns] = False
    return table[kept].reshape(len(table), table.shape[1] - 1)


def splitter(pattern: str) -> Callable[[str], list[str]]:
    """Gives the pattern's matches in a text.

    The standard library's matcher is twice as fast, but lacks ``\\p`` and has
    another white space. For PATTERN it gets the classes as plain ranges. They
    end at U+FFFF, since it would try those beyond one by one.
    """
    matches = regex.compile(pattern).findall
    if pattern != PATTERN:
        return matches
    low = "".join(map(chr, (*range(0xD800), *range(0xE000, 0x10000))))
    letters, numbers, space = ("".join(f"{run[0]}-{run[-1]}" for run in regex.findall(f"{c}+", low)) for c in (r"\p{L}", r"\p{N}", r"\s"))
    fast = re.compile(f" ?[{letters}]+|'(?:[stmd]|re|ve|ll)| ?[{numbers}]+| ?[^{space}{letters}{numbers}]+"
                      f"|[{space}]+(?![^{space}])|[{space}]+").findall
    return lambda text: (fast if len(text.encode("utf-16-le")) == 2 * len(text) else matches)(text)


def _blocks(text: str) -> Iterator[str]:
    at = 0
    while len(text) - at > BLOCK_CHARS and (end := BLOCK_END.search(text, at + BLOCK_CHARS)):
        yield text[at:end.end()]
        at = end.end()
    yield text[at:]


def _split_up(pieces: list[str], vocabulary: dict) -> Iterator[tuple[str, bytes]]:
    """Each piece with its token ids as 32-bit integers."""
    ranks, raw, short = vocabulary["ranks"], [p.encode() for p in pieces], []
    for number, is_token in enumerate(vocabulary["hash"].members(raw)):
        if is_token:
            yield pieces[number], struct.pack("<i", ranks[raw[number]])
        elif len(raw[number]) <= SIDE_BY_SIDE:
            short.append(number)
        else:
            ids = join_pairs(raw[number], ranks)
            yield pieces[number], struct.pack(f"<{len(ids)}i", *ids)
    for place, ids in join_side_by_side([raw[n] for n in short], vocabulary["pairs"]):
        yield pieces[short[place]], ids


def encode_all(texts: Iterable[str], vocabulary: dict) -> list[np.ndarray]:
    """Token ids of each text; a worker process remembers how short pieces split up."""
    if "split" not in vocabulary:
        vocabulary |= {"split": splitter(vocabulary["pattern"]), "known": {}}
    known, found, waiting, chars = vocabulary["known"], [], [], 0

    def finish() -> None:
        new = list(set().union(*(pieces for _, pieces in waiting)) - known.keys())
        known.update(_split_up(new, vocabulary))
        for ids, pieces in waiting:
            ids.append(b"".join(map(known.__getitem__, pieces)))
        for piece in new:
            if len(piece) > REMEMBERED_CHARS:
                del known[piece]
        if len(known) >= REMEMBERED:
            known.clear()
        waiting.clear()

    for text in texts:
        found.append([])
        for block in _blocks(text):
            waiting.append((found[-1], vocabulary["split"](block)))
            chars += len(block)
            if chars >= BLOCK_CHARS:
                finish()
                chars = 0
    finish()
    return [np.frombuffer(b"".join(ids), "<i4") for ids in found]


def encode(text: str, vocabulary: dict) -> np.ndarray:
    """Token ids of a text."""
    return encode_all([text], vocabulary)[0]


def encoded(text: str | Column, vocabulary: Broadcast) -> Column:
    """Column of the text's token ids, ``array<int>``; a null or empty text has none. Special tokens are ordinary text."""
    def scan(texts: pa.Array) -> pa.Array:
        ids = encode_all((t.as_py() or "" for t in texts), vocabulary.value)
        offsets = np.cumsum([0, *map(len, ids)], dtype=np.int32)
        return pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.concatenate([np.zeros(0, np.int32), *ids])))

    return F.arrow_udf(scan, "array<int>")(text)


def decoded(ids: str | Column, vocabulary: Broadcast) -> Column:
    """Column of the bytes that token ids stand for; a null array gives none. Unknown ids raise ``IndexError``."""
    def scan(lists: pa.Array) -> pa.Array:
        known = vocabulary.value
        if "tokens" not in known:
            in_order = sorted(known["ranks"].items(), key=lambda item: item[1])
            # The last place stands for ids outside the vocabulary.
            places = np.full(in_order[-1][1] + 2, -1)
            places[[r for _, r in in_order]] = np.arange(len(in_order))
            known |= {"tokens": pa.array([t for t, _ in in_order], pa.large_binary()), "places": places}
        flat = lists.flatten().to_numpy(zero_copy_only=False)
        places = known["places"][np.clip(flat, -1, len(known["places"]) - 1)]
        if (places < 0).any():
            raise IndexError("token ids that the vocabulary does not have")
        tokens = known["tokens"].take(pa.array(places))
        starts = np.frombuffer(tokens.buffers()[1], np.int64, len(flat) + 1) if len(flat) else np.zeros(1, np.int64)
        sizes = lists.value_lengths().fill_null(0).to_numpy(zero_copy_only=False)
        ends = starts[np.cumsum([0, *sizes])].astype(np.int32)
        return pa.Array.from_buffers(pa.binary(), len(lists), [None, pa.py_buffer(ends), tokens.buffers()[2]])

    return F.arrow_udf(scan, "binary")(ids)
