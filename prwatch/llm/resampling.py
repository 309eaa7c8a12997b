"""A sample of documents that resembles a target text collection.

Texts are described by their runs of one to three terms, hashed into buckets. A
bucket that is more common in the target than in the corpus gains a document
weight, the others cost it. Random noise of the Gumbel distribution on top of
the weights makes the highest scores a sample without replacement, drawn in
proportion to the documents' importance.
"""

from __future__ import annotations

import math
from array import array
from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame, Window, functions as F

from prwatch.llm import words

BUCKETS = 10_000
#: A term and up to two more, begun and ended at a space or the text's edge; each addition is a group.
GRAMS = regex.compile(rb"(?<![^ ])([^ ]+)(?:( [^ ]+)( [^ ]+)?)?(?![^ ])")

FEATURES = pa.schema([("doc_id", pa.int64()), ("n_terms", pa.int64()), ("n_features", pa.int64()), ("steps", pa.binary())])
FEATURES_DDL = "doc_id long, n_terms long, n_features long, steps binary"


def feature_hashes(text: str | None) -> np.ndarray:
    """Checksums of all runs of one to three terms, repeats included. A run's checksum continues that of the shorter one."""
    spaced = b" ".join(words.terms_of(text))
    found = array("I")
    add = found.append
    for gram in GRAMS.finditer(spaced, overlapped=True):
        one, two, three = gram.groups()
        value = crc32(one)
        add(value)
        if two:
            value = crc32(two, value)
            add(value)
            if three:
                add(crc32(three, value))
    return np.array(found, np.uint32)


def _features(rows, buckets: int) -> Iterator[tuple]:
    for doc_id, text in rows:
        hashes = feature_hashes(text)
        n = len(hashes)
        steps = np.diff(np.sort(hashes % np.uint32(buckets)), prepend=np.uint32(0))
        # With w terms there are w + (w - 1) + (w - 2) runs.
        yield doc_id, n if n < 2 else n // 3 + 1, n, steps.astype("<u2").tobytes()


def _buckets_of(steps: bytes) -> np.ndarray:
    """The buckets of a document's features in rising order, which are stored as steps because these compress well."""
    return np.cumsum(np.frombuffer(steps, "<u2"), dtype=np.int64)


def _totals(features: DataFrame, buckets: int) -> np.ndarray:
    """How many features of all rows each bucket has; one row per bucket and task is shuffled."""
    def add_up(batches):
        total = np.zeros(buckets, np.int64)
        for steps, in words.column_rows(batches):
            total += np.bincount(_buckets_of(steps), minlength=buckets)
        some = np.flatnonzero(total)
        yield pa.record_batch([pa.array(some), pa.array(total[some])], names=["bucket", "n"])

    out = np.zeros(buckets, np.int64)
    for bucket, n in (features.select("steps").mapInArrow(add_up, "bucket long, n long")
                      .groupBy("bucket").agg(F.sum("n")).collect()):
        out[bucket] = n
    return out


def noise(doc_id: str | Column, seed: int) -> Column:
    """A thousand times a Gumbel-distributed number that depends on the id and the seed only, rounded down."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.col(doc_id).cast("string")), 256)
    drawn = F.conv(F.substring(digest, 1, 8), 16, 10).cast("long")
    return F.floor(-1000 * F.log(-F.log((drawn + 0.5) / 4294967296.0)))


def draw_like(docs: DataFrame, target: DataFrame, work_dir: str, percent: int = 5, min_terms: int = 20,
              buckets: int = BUCKETS, seed: int = 42) -> DataFrame:
    """Per row of ``docs`` (doc_id, text): n_features, weight, score, and its rank if it is drawn, else null.

    ``percent`` of the documents with at least ``min_terms`` terms are drawn to
    resemble the texts of ``target`` (text), highest score first, ties by smaller
    id. A null or empty text has no features and weight 0. A row without an id
    has a weight, but no score, and is never drawn. Rows that repeat an id are
    drawn each for itself. Other columns are ignored. There can be 65,536 ``buckets`` at most.
    """
    spark = docs.sparkSession

    def extract(batches):
        return words.batched(_features(words.column_rows(batches), buckets), FEATURES)

    docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(extract, FEATURES_DDL) \
        .write.parquet(f"{work_dir}/features", compression="zstd")
    features = spark.read.parquet(f"{work_dir}/features")
    here = _totals(features, buckets)
    there = _totals(target.select(F.lit(0).cast("long").alias("doc_id"), "text").mapInArrow(extract, FEATURES_DDL), buckets)
    all_here, all_there = int(here.sum()), int(there.sum())
    gains = np.array([math.floor(1000 * math.log((t + 1) * (all_here + buckets) / ((s + 1) * (all_there + buckets))))
                      for s, t in zip(here.tolist(), there.tolist(), strict=True)])

    def weigh(batches):
        for batch in batches:
            weights = [int(gains[_buckets_of(steps)].sum()) for steps, in words.column_rows([batch.select([3])])]
            yield pa.record_batch([*batch.columns[:3], pa.array(weights, pa.int64())], names=["doc_id", "n_terms", "n_features", "weight"])

    (features.mapInArrow(weigh, "doc_id long, n_terms long, n_features long, weight long")
     .withColumn("score", F.col("weight") + noise("doc_id", seed)).write.parquet(f"{work_dir}/scored"))
    scored = spark.read.parquet(f"{work_dir}/scored")
    suitable = (F.col("n_terms") >= min_terms) & F.col("doc_id").isNotNull()
    drawn = scored.where(suitable).count() * percent // 100
    ranked = _ranked(scored.where(suitable), f"{work_dir}/ordered")
    return (ranked.withColumn("rank", F.when(F.col("rank") <= drawn, F.col("rank")))
            .union(scored.where(~suitable).withColumn("rank", F.lit(None).cast("long")))
            .select("doc_id", "n_features", "weight", "score", "rank"))


def _ranked(scored: DataFrame, work_dir: str) -> DataFrame:
    """The rows with their rank by falling score, then rising id.

    They are sorted across all tasks. A row's rank is its place in its own part
    plus the sizes of the parts before, of which there are as many as tasks.
    """
    order = (F.desc("score"), F.asc("doc_id"))
    (scored.repartitionByRange(*order).sortWithinPartitions(*order).withColumn("place", F.monotonically_increasing_id())
     .withColumn("part", F.shiftright("place", 33)).write.parquet(work_dir))
    placed = scored.sparkSession.read.parquet(work_dir)
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = (placed.groupBy("part").agg(F.count("*").alias("size"), F.min("place").alias("first"))
             .select("part", "first", F.coalesce(F.sum("size").over(before), F.lit(0)).alias("before")))
    return (placed.join(F.broadcast(parts), "part")
            .select(*scored.columns, (F.col("before") + F.col("place") - F.col("first") + 1).alias("rank")))
