"""Removal of word sequences that an earlier document already holds.

Every run of 13 words that also starts in a document with a smaller id is
removed. Two passes keep the shuffles small. The first builds a count-min
sketch of all windows, which says for each window whether it may occur in more
than one document and never denies one that does. The second groups only those
windows exactly. Long stretches of consecutive suspects are grouped first, so a
passage or a document copied a million times costs one row per copy; single
windows are compared for the first holder of each stretch only.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window, functions as F

from prwatch.llm import sketch, words

WINDOW = 13
MAX_WIDTH_BITS = 29

SHORT = 4

STRETCHES = pa.schema([("stretch", pa.binary()), ("doc_id", pa.int64()), ("version", pa.int32()),
                       ("starts", pa.list_(pa.int32())), ("windows", pa.int32()), ("words", pa.binary()),
                       ("keys", pa.binary())])
MARKS_DDL = "key long, check int, doc_id long, version int, start int, whole int"
KEPT = pa.schema([("doc_id", pa.int64()), ("n_words", pa.int64()), ("n_removed", pa.int64()), ("kept", pa.string())])


def remove_repeats(docs: DataFrame, work_dir: str, window: int = WINDOW,
                   max_width_bits: int = MAX_WIDTH_BITS) -> DataFrame:
    """Per row of ``docs`` (doc_id, text): its word count, how many words went, and the text that is left.

    The kept words are joined by single spaces. Windows are judged on the
    input, not on what is left. A null or empty text has no words. A row with
    a null id keeps all its words and takes none from others. Rows that repeat
    an id do not count as earlier than each other. Other columns are ignored.
    ``max_width_bits`` bounds the sketch (two rows of that many bits); past
    about a billion distinct windows it lets more unique windows through to
    the exact pass, and a wider one pays off.
    """
    spark = docs.sparkSession
    docs = docs.select(F.col("doc_id").cast("long"), "text", F.hash("text").alias("version"))
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0

    def window_keys(batches):
        for _, text, _ in words.column_rows(batches):
            yield np.unique(words.hash_grams(words.hash_words(words.words_of(text)), window))

    seen = spark.sparkContext.broadcast(
        sketch.build(docs, window_keys, sketch.width_for(size // 6, max_width_bits)))

    def find_stretches(batches):
        return words.batched(_stretches(words.column_rows(batches), seen.value, window), STRETCHES)

    def list_windows(batches):
        for batch in batches:
            yield _windows(batch, window)

    docs.where("doc_id is not null").mapInArrow(find_stretches, _ddl(STRETCHES)).write.parquet(f"{work_dir}/stretches")
    stretches = spark.read.parquet(f"{work_dir}/stretches")
    long = stretches.where("stretch is not null").drop("keys")
    first = long.groupBy("stretch").agg(F.min("doc_id").alias("first_doc"))
    marks = (long.join(first, "stretch")
             .select("doc_id", "version", "starts", "windows",
                     F.when(F.col("doc_id") == F.col("first_doc"), F.col("words")).alias("words"),
                     F.lit(None).cast("binary").alias("keys"))
             .union(stretches.where("stretch is null").select("doc_id", "version", "starts", "windows", "words", "keys"))
             .mapInArrow(list_windows, MARKS_DDL))
    so_far = Window.partitionBy("key", "check").orderBy("doc_id").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    spans = (marks.withColumn("first_doc", F.min("doc_id").over(so_far)).where("whole > 0 or doc_id > first_doc")
             .groupBy("doc_id", "version")
             .agg(F.collect_list(F.struct("start", F.greatest("whole", F.lit(1)).alias("windows"))).alias("spans")))

    def cut(batches):
        return words.batched(_cut(words.column_rows(batches), window), KEPT)

    return (docs.join(spans, ["doc_id", "version"], "left")
            .select("doc_id", "text", "spans.start", "spans.windows").mapInArrow(cut, _ddl(KEPT)))


def _ddl(schema: pa.Schema) -> str:
    names = {"int64": "long", "int32": "int", "binary": "binary", "string": "string"}
    return ", ".join(f"`{f.name}` " + (f"array<{names[str(f.type.value_type)]}>" if pa.types.is_list(f.type)
                                       else names[str(f.type)]) for f in schema)


def _stretches(rows, seen: dict, window: int):
    """Maximal stretches of windows that may repeat elsewhere, once per document with all their starts.

    A long stretch carries its words. The windows of all short ones share a row that has only their hashes.
    """
    for doc_id, text, version in rows:
        tokens = words.words_of(text)
        hashes = words.hash_words(tokens)
        keys = words.hash_grams(hashes, window)
        suspect = np.zeros(len(keys) + 2, np.int8)
        suspect[1:-1] = sketch.level_of(seen, keys) > 0
        edges = np.flatnonzero(np.diff(suspect)).tolist()
        checks = _checks(hashes, window) if edges else None
        found: dict[bytes, list[int]] = {}
        single: list[int] = []
        for start, end in zip(edges[::2], edges[1::2], strict=True):
            if end - start <= SHORT:
                single.extend(range(start, end))
            else:
                stretch = xxhash.xxh3_128_digest(hashes[start:end + window - 1].tobytes())
                found.setdefault(stretch, [end - start]).append(start)
        if single:
            yield None, doc_id, version, single, 1, None, keys[single].tobytes() + checks[single].tobytes()
        for stretch, (windows, *starts) in found.items():
            yield (stretch, doc_id, version, starts, windows,
                   b" ".join(tokens[starts[0]:starts[0] + windows + window - 1]), None)


def _checks(hashes: np.ndarray, window: int) -> np.ndarray:
    """32 more bits that tell windows apart, next to their 64-bit keys."""
    return words.hash_grams(hashes, window, words.GRAM_FACTORS[1]).astype(np.uint32)


def _windows(batch: pa.RecordBatch, window: int) -> pa.RecordBatch:
    """One row per window of the stretches that have words or hashes, and one for each other stretch as a whole.

    ``whole`` is the number of windows that an earlier document is known to
    have, and 0 where that is still to be found out. Documents of this batch
    settle it among themselves, so a window that a large part of the corpus
    shares costs one open row per batch. Settled rows get keys that spread them.
    """
    doc_id, version, starts, windows, texts, packed = (c.to_pylist() for c in batch.columns)
    spelled = [i for i, t in enumerate(texts) if t is not None]
    tokens = [texts[i].split() for i in spelled]
    hashes = words.hash_words([w for t in tokens for w in t])
    grams, more = words.hash_grams(hashes, window), _checks(hashes, window)
    place = dict(zip(spelled, np.cumsum([0] + [len(t) for t in tokens]).tolist(), strict=False))
    parts = [(np.zeros(0, np.uint64), np.zeros(0, np.uint32), np.zeros(0, np.int64), 0, 0)]
    for i, n in enumerate(windows):
        own = np.array(starts[i], np.int64)
        if packed[i] is not None:
            parts.append((np.frombuffer(packed[i], np.uint64, len(own)), np.frombuffer(packed[i], np.uint32, len(own), 8 * len(own)),
                          own, i, 0))
        elif i in place:
            at = slice(place[i], place[i] + n)
            parts += [(grams[at], more[at], np.arange(start, start + n), i, 0) for start in own.tolist()]
        else:
            parts.append((np.zeros(len(own), np.uint64), np.zeros(len(own), np.uint32), own, i, n))
    keys, checks, first = (np.concatenate([p[k] for p in parts]) for k in range(3))
    size = [len(p[0]) for p in parts]
    row, whole = np.repeat([p[3] for p in parts], size), np.repeat([p[4] for p in parts], size)
    doc = np.array(doc_id, np.int64)[row] if doc_id else np.zeros(0, np.int64)

    order = np.lexsort((doc, checks, keys))
    new = np.ones(len(order), bool)
    new[1:] = (keys[order][1:] != keys[order][:-1]) | (checks[order][1:] != checks[order][:-1])
    earliest = np.empty_like(doc)
    earliest[order] = doc[order][np.flatnonzero(new)[np.cumsum(new) - 1]]
    whole = np.where((whole == 0) & (doc > earliest), 1, whole)
    spread = (doc.astype(np.uint64) * np.uint64(words.GRAM_FACTORS[0]) + first.astype(np.uint64)) * np.uint64(words.GRAM_FACTORS[1])
    keys = np.where(whole > 0, spread, keys)
    return pa.record_batch([
        pa.array(keys.view(np.int64)), pa.array(checks.view(np.int32)), pa.array(doc),
        pa.array((np.array(version, np.int32) if version else np.zeros(0, np.int32))[row]),
        pa.array(first.astype(np.int32)), pa.array(whole.astype(np.int32))],
        names=["key", "check", "doc_id", "version", "start", "whole"])


def _cut(rows, window: int):
    for doc_id, text, starts, windows in rows:
        tokens = words.words_of(text)
        if starts:
            change = np.zeros(len(tokens) + 1, np.int64)
            first = np.asarray(starts)
            np.add.at(change, first, 1)
            np.add.at(change, first + np.asarray(windows) + window - 1, -1)
            kept = [tokens[i] for i in np.flatnonzero(np.cumsum(change[:-1]) == 0).tolist()]
        else:
            kept = tokens
        yield doc_id, len(tokens), len(tokens) - len(kept), b" ".join(kept).decode("utf-8")
