"""Documents that hold passages of a benchmark, also when single words were replaced.

Spaced seeds hash a window of words while ignoring fixed positions. The masks
are chosen so that at least one fits between the replaced words of any passage
of 13 words or more of which 80 % agree, wherever those words are. Benchmark seeds and
document seeds meet in a join, and around each hit the words are compared one
by one along the alignment that the hit suggests. Benchmark items too short for
such a passage must appear whole and unchanged.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, functions as F

from prwatch.llm import line_rules, sketch, words

#: Positions that count (1) and that are ignored (0) in each window of words.
MASKS = ("1111011", "1110100011", "11000011011", "1110111")
#: Items with fewer words than any mask are hashed whole.
SHORTEST = min(map(len, MASKS))
MIN_WORDS = 13
MIN_MATCHED = 0.8
REACH = 64
#: Cells of the sketch per seed, over those it has anyway; documents ask for far more seeds than the benchmark has.
ROOM = 64
MARKS = b".,;:!?\"'()[]{}-"


def seed_hashes(hashes: np.ndarray, masks: tuple[str, ...] = MASKS) -> tuple[np.ndarray, np.ndarray]:
    """All seeds of a word sequence and where each one starts."""
    found, places = [], []
    for mask in masks:
        size = len(hashes) - len(mask) + 1
        if size > 0:
            out = np.full(size, int(mask, 2), np.uint64)
            for j in (j for j, c in enumerate(mask) if c == "1"):
                out *= np.uint64(words.GRAM_FACTORS[0])
                out += hashes[j:j + size]
            out ^= out >> np.uint64(31)
            out *= np.uint64(0xBF58476D1CE4E5B9)
            found.append(out ^ (out >> np.uint64(32)))
            places.append(np.arange(size, dtype=np.int32))
    return (np.concatenate(found), np.concatenate(places)) if found else (np.zeros(0, np.uint64), np.zeros(0, np.int32))


def item_seed_hashes(tokens: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    return seed_hashes(tokens, MASKS if len(tokens) >= SHORTEST else ("1" * len(tokens),) if len(tokens) else ())


def plain_words(text: str | None) -> np.ndarray:
    """Hashes of the words without case (A-Z) and outer punctuation."""
    return words.hash_words([w.strip(MARKS) or w for w in words.words_of(text, fold_ascii_case=True)])


def find_overlaps(docs: DataFrame, benchmark: DataFrame, work_dir: str, min_words: int = MIN_WORDS,
                  min_matched: float = MIN_MATCHED) -> DataFrame:
    """Per document and benchmark item that share a passage: where it starts, its words and how many agree.

    ``docs`` has doc_id and text, ``benchmark`` item_id and text. A passage has
    at least ``min_words`` aligned words of which ``min_matched`` agree, and
    begins and ends with one that does. The passage with the most agreeing
    words is reported. Of an item with fewer than ``min_words`` words, all must
    agree. Null ids and null or empty texts match nothing; repeated rows count
    once. Passages are sure to be found if the two limits are at least the defaults. Other columns are ignored.
    """
    spark = docs.sparkSession
    docs = docs.where("doc_id is not null").select(F.col("doc_id").cast("long"), "text")
    items = benchmark.where("item_id is not null").select(F.col("item_id").cast("long"), "text").distinct()

    def item_keys(batches):
        for _, text in words.column_rows(batches):
            yield np.unique(item_seed_hashes(plain_words(text))[0])

    n_words = F.size(line_rules.split_words("text"))
    size, lengths = items.agg(F.sum(F.octet_length("text")), F.collect_set(F.when(n_words.between(1, SHORTEST - 1), n_words))).first()
    whole = tuple("1" * n for n in sorted(lengths))
    known = spark.sparkContext.broadcast(
        sketch.build(items, item_keys, sketch.width_for(ROOM * len(MASKS) * (size or 0) // 6, 29), levels=(1,)))

    def item_words(batches):
        tokens = ((item_id, plain_words(text).tobytes()) for item_id, text in words.column_rows(batches))
        return words.batched(((xxhash.xxh3_128_digest(t + str(i).encode()), i, t) for i, t in tokens), ITEMS)

    def item_seeds(batches):
        for item, _, tokens in words.column_rows(batches):
            seeds, at = item_seed_hashes(np.frombuffer(tokens, np.uint64))
            yield pa.record_batch([pa.array(seeds.view(np.int64)), pa.array([item] * len(seeds), pa.binary()), pa.array(at)],
                                  names=["seed", "item", "item_at"])

    def doc_hits(batches):
        return words.batched(_hits(words.column_rows(batches), known.value, whole), HITS)

    docs.mapInArrow(doc_hits, "part binary, doc_id long, first int, tokens binary, seeds array<long>, places array<int>") \
        .write.parquet(f"{work_dir}/parts")
    parts = spark.read.parquet(f"{work_dir}/parts")
    items.mapInArrow(item_words, "item binary, item_id long, item_tokens binary").distinct().write.parquet(f"{work_dir}/items")
    spelled = spark.read.parquet(f"{work_dir}/items")
    seeds = spelled.mapInArrow(item_seeds, "seed long, item binary, item_at int")
    aligned = (parts.select("part", F.explode(F.arrays_zip("seeds", "places")).alias("hit"))
               .select("part", F.col("hit.seeds").alias("seed"), F.col("hit.places").alias("place"))
               .join(seeds, "seed")
               .groupBy("part", "item").agg(F.collect_set(F.col("place") - F.col("item_at")).alias("shifts")))

    def compare(batches):
        for batch in batches:
            found = [(doc_id, item_id, first + best[0], *best[1:])
                     for doc_id, item_id, first, shifts, tokens, item in words.column_rows([batch]) for shift in shifts
                     if (best := longest_overlap(np.frombuffer(tokens, np.uint64), np.frombuffer(item, np.uint64), shift,
                                                 min_words, min_matched))]
            yield pa.record_batch([pa.array([f[i] for f in found], pa.int64()) for i in range(5)],
                                  names=["doc_id", "item_id", "start", "n_words", "n_matched"])

    passages = (aligned.join(spelled, "item").join(parts.select("part", "doc_id", "first", "tokens"), "part")
                .select("doc_id", "item_id", "first", "shifts", "tokens", "item_tokens")
                .mapInArrow(compare, "doc_id long, item_id long, start long, n_words long, n_matched long"))
    shortest_first = F.struct("n_matched", -F.col("n_words"), -F.col("start"))
    return (passages.groupBy("doc_id", "item_id")
            .agg(F.max_by(F.struct("start", "n_words", "n_matched"), shortest_first).alias("best"))
            .select("doc_id", "item_id", "best.*"))


ITEMS = pa.schema([("item", pa.binary()), ("item_id", pa.int64()), ("item_tokens", pa.binary())])
HITS = pa.schema([("part", pa.binary()), ("doc_id", pa.int64()), ("first", pa.int32()), ("tokens", pa.binary()),
                  ("seeds", pa.list_(pa.int64())), ("places", pa.list_(pa.int32()))])


def _hits(rows, known: dict, whole: tuple[str, ...]):
    """Parts of documents with seeds that the benchmark may have, and enough words around them to compare.

    Of the seeds by the masks ``whole``, which stand for complete items, the first of equal ones is enough.
    """
    for doc_id, text in rows:
        tokens = plain_words(text)
        seeds, at = seed_hashes(tokens)
        if whole:
            more, places = seed_hashes(tokens, whole)
            more, first_of = np.unique(more, return_index=True)
            seeds, at = np.concatenate([seeds, more]), np.concatenate([at, places[first_of]])
        hit = np.flatnonzero(sketch.level_of(known, seeds))
        if not len(hit):
            continue
        hit = hit[np.argsort(at[hit], kind="stable")]
        for group in np.split(hit, np.flatnonzero(np.diff(at[hit]) > REACH) + 1):
            first = max(0, int(at[group[0]]) - REACH)
            around = tokens[first:int(at[group[-1]]) + 2 * REACH].tobytes()
            yield (xxhash.xxh3_128_digest(around + f"{doc_id} {first}".encode()), doc_id, first, around,
                   seeds[group].view(np.int64), at[group] - first)


def longest_overlap(tokens: np.ndarray, item: np.ndarray, shift: int, min_words: int,
                    min_matched: float) -> tuple[int, int, int] | None:
    """Start, words and agreeing words of the best passage where ``item`` begins at ``tokens[shift]``.

    With s the agreeing words so far less the share they must have, a passage
    from i to j qualifies if s does not fall from i to j. For each i, the best j is
    the last that qualifies. An item with fewer than ``min_words`` words must agree as a whole.
    """
    if len(item) < min_words:
        agrees = shift >= 0 and np.array_equal(tokens[shift:shift + len(item)], item)
        return (shift, len(item), len(item)) if agrees else None
    a, b = max(0, shift), min(len(tokens), shift + len(item))
    if b - a < min_words:
        return None
    same = tokens[a:b] == item[a - shift:b - shift]
    agree = np.concatenate([[0], np.cumsum(same)])
    gain = agree - min_matched * np.arange(len(agree))
    starts = np.flatnonzero(same)
    if not len(starts):
        return None
    highest_from_here = np.maximum.accumulate(gain[starts + 1][::-1])
    ends = starts[len(starts) - np.searchsorted(highest_from_here, gain[starts] - 1e-9) - 1] + 1
    sizes, matched = ends - starts, agree[ends] - agree[starts]
    best = min(np.flatnonzero(sizes >= min_words), key=lambda i: (-matched[i], sizes[i], i), default=None)
    return None if best is None else (a + int(starts[best]), int(sizes[best]), int(matched[best]))
