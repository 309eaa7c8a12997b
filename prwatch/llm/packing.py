"""Packing of tokenised documents into training sequences of one length.

Documents are dealt into groups at random by a hash. Within a group, pieces go
into sequences first-fit in order of decreasing length; a tournament tree over
the free room finds the first sequence that fits in logarithmic time. The
emptiest sequences are then cut up to fill the gaps of the others, so a group
pads one sequence at most.
"""

from __future__ import annotations

import json
import os
import struct
from collections.abc import Iterator

import pyarrow as pa
import regex
from pyspark.sql import DataFrame, functions as F

from prwatch.llm import words

SEQUENCE = 2048
GROUP_DOCUMENTS = 2048
END_ID = 1
ID_BYTES = 4
CACHE_WORDS = 1_000_000
#: Longer words are encoded each time: a "word" can be a whole paragraph without spaces.
CACHED_LENGTH = 64
#: ASCII and Latin-1 letters, which normalisation leaves alone and lower-casing maps one to one; no "<", which opens special tokens.
PLAIN_WORD = regex.compile("[!-;=-~À-ÖØ-öø-ÿ]+").fullmatch
LOWER_CASING = [{"type": "NFC"}, {"type": "Replace", "pattern": {"Regex": "\\s+"}, "content": " "}, {"type": "Lowercase"}]

PIECES = pa.schema([("doc_id", pa.int64()), ("start", pa.int64()), ("length", pa.int64()), ("ids", pa.binary()),
                    ("doc_tokens", pa.int64()), ("sequence_id", pa.int64()), ("offset", pa.int64())])
PIECES_DDL = "doc_id long, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long"


def pack_documents(docs: DataFrame, tokenizer_file: str | None = None, sequence: int = SEQUENCE,
                   group_documents: int = GROUP_DOCUMENTS, seed: int = 0, cache_words: int = CACHE_WORDS) -> DataFrame:
    """Cut and pack all rows of ``docs`` (doc_id, text); returns one row per piece.

    ``ids`` holds the piece's token ids as little-endian 32-bit integers;
    ``start`` is its place in its document, whose last id marks the end, and
    ``offset`` its place in its sequence. A null or empty text is its end id
    alone. Rows that repeat an id, or have none, are packed each for itself.
    Other columns are ignored. The tokenizer file is read on the driver and
    defaults to ``word_bpe_49k.json`` in the folder named by TOKENIZER_DIR; its
    vocabulary must not join tokens across white space. A worker process keeps
    the ids of up to ``cache_words`` short words and as many pieces of words, about
    300 MB for a million; fewer take less memory and more time, with equal results.
    """
    path = tokenizer_file or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    with open(path, encoding="utf-8") as f:
        vocabulary = docs.sparkSession.sparkContext.broadcast({"vocabulary": f.read(), "cache_words": cache_words})
    docs = docs.select(F.col("doc_id").cast("long"), "text")
    groups = docs.count() // group_documents + 1
    group = F.pmod(F.xxhash64("doc_id", F.octet_length("text"), F.lit(seed)), F.lit(groups))

    def pack(batches):
        return words.batched(_packed(_tokenised(batches, vocabulary.value), sequence), PIECES)

    return (docs.withColumn("group", group).repartition("group").sortWithinPartitions("group", "doc_id", "text")
            .select("group", "doc_id", "text").mapInArrow(pack, PIECES_DDL))


class _WordIds(dict):
    """Token ids by word, encoded when first asked for. One worker process keeps it for all its tasks."""

    def __init__(self, vocabulary: str, most: int):
        from tokenizers import Tokenizer

        self.encoder, self.most = Tokenizer.from_str(vocabulary), most
        pattern = _split_pattern(json.loads(vocabulary))
        self.pieces = _PieceIds(self.encoder.model, most) if pattern else None
        self.split = regex.compile(pattern).findall if pattern else None

    def __missing__(self, word: bytes) -> bytes:
        text = word.decode("utf-8")
        if self.pieces is not None and PLAIN_WORD(text):
            ids = b"".join(map(self.pieces.__getitem__, self.split(text.lower())))
        else:
            ids = pack_ids(self.encoder.encode(text, add_special_tokens=False).ids)
        if len(word) <= CACHED_LENGTH:
            if len(self) >= self.most:
                self.clear()
            self[word] = ids
        return ids


class _PieceIds(dict):
    """Token ids by lower-case piece of a word. Words differ more than their pieces, which lack case and punctuation."""

    def __init__(self, model, most: int):
        from tokenizers.pre_tokenizers import ByteLevel

        self.model, self.most, as_bytes = model, most, ByteLevel(add_prefix_space=False, use_regex=False)
        self.byte_marks = {c: as_bytes.pre_tokenize_str(chr(c))[0][0] for c in range(0xC0, 0x100)}

    def __missing__(self, piece: str) -> bytes:
        ids = pack_ids([t.id for t in self.model.tokenize(piece.translate(self.byte_marks))])
        if len(piece) <= CACHED_LENGTH:
            if len(self) >= self.most:
                self.clear()
            self[piece] = ids
        return ids


def _split_pattern(description: dict) -> str | None:
    """The pattern of a word's pieces if the tokenizer lower-cases, splits by a pattern and encodes bytes, else None."""
    splits = (description.get("pre_tokenizer") or {}).get("pretokenizers") or [{}]
    usual = (
        (description.get("normalizer") or {}).get("normalizers") == LOWER_CASING
        and [s.get("type") for s in splits] == ["Split", "ByteLevel"]
        and (splits[0]["behavior"], splits[0]["invert"]) == ("Removed", True)
        and not (splits[1]["add_prefix_space"] or splits[1]["use_regex"])
        and all("<" in t["content"] for t in description.get("added_tokens") or []))
    return splits[0]["pattern"].get("Regex") if usual else None


def _tokenised(batches: Iterator[pa.RecordBatch], shared: dict) -> Iterator[tuple[int, int | None, bytes]]:
    """Group, id and token ids of each document."""
    if "ids" not in shared:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        shared["ids"] = _WordIds(shared["vocabulary"], shared["cache_words"])
    of_word, end = shared["ids"].__getitem__, pack_ids([END_ID])
    for group, doc_id, text in words.column_rows(batches):
        yield group, doc_id, b"".join([*map(of_word, words.words_of(text)), end])


def pack_ids(ids: list[int]) -> bytes:
    return struct.pack(f"<{len(ids)}I", *ids)


def _packed(docs: Iterator[tuple[int, int | None, bytes]], sequence: int) -> Iterator[tuple]:
    """Full sequences leave at once; only each document's last, shorter piece waits for its group to end."""
    current, filled, rest = None, 0, []
    for group, doc_id, ids in docs:
        if group != current:
            yield from _settled(rest, current, filled, sequence)
            current, filled, rest = group, 0, []
        total = len(ids) // ID_BYTES
        cut = total - total % sequence
        for start in range(0, cut, sequence):
            part = ids[start * ID_BYTES:(start + sequence) * ID_BYTES]
            yield doc_id, start, sequence, part, total, (current << 32) + filled, 0
            filled += 1
        if cut < total:
            rest.append((doc_id, cut, ids[cut * ID_BYTES:], total))
    yield from _settled(rest, current, filled, sequence)


def _settled(rest: list[tuple], group: int | None, filled: int, sequence: int) -> Iterator[tuple]:
    lengths = [len(ids) // ID_BYTES for _, _, ids, _ in rest]
    for i, bin_ in enumerate(fill_gaps(first_fit_decreasing(lengths, sequence), sequence)):
        offset = 0
        for item, start, length in bin_:
            doc_id, at, ids, total = rest[item]
            yield (doc_id, at + start, length, ids[start * ID_BYTES:(start + length) * ID_BYTES], total,
                   (group << 32) + filled + i, offset)
            offset += length


def first_fit_decreasing(lengths: list[int], capacity: int) -> list[list[tuple[int, int, int]]]:
    """Bins of (item, 0, length). The tree's leaves are the bins' free room; an inner node has the larger child's."""
    leaves = 1
    while leaves < len(lengths):
        leaves *= 2
    room = [capacity] * (2 * leaves)
    bins: list[list[tuple[int, int, int]]] = []
    for item in sorted(range(len(lengths)), key=lambda i: (-lengths[i], i)):
        length, node = lengths[item], 1
        while node < leaves:
            node *= 2
            if room[node] < length:
                node += 1
        if node - leaves == len(bins):
            bins.append([])
        bins[node - leaves].append((item, 0, length))
        room[node] -= length
        while node > 1:
            node //= 2
            room[node] = max(room[2 * node], room[2 * node + 1])
    return bins


def fill_gaps(bins: list[list[tuple[int, int, int]]], capacity: int) -> list[list[tuple[int, int, int]]]:
    """Take the emptiest bins apart and fill the others with their pieces, cut to size."""
    bins = sorted(bins, key=lambda b: -sum(length for _, _, length in b))
    to = 0
    while to < len(bins) - 1:
        free = capacity - sum(length for _, _, length in bins[to])
        while free and to < len(bins) - 1:
            item, start, length = bins[-1].pop()
            part = min(free, length)
            bins[to].append((item, start, part))
            if part < length:
                bins[-1].append((item, start + part, length - part))
            free -= part
            if not bins[-1]:
                bins.pop()
        to += 1
    return bins
