"""A text quality classifier: logistic regression on hashed word n-grams.

The weights are trained with follow-the-regularised-leader updates, one
document at a time, on a bounded sample of labelled documents. Scoring is a
sparse dot product per text.
"""

from __future__ import annotations

import re

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, functions as F

TOKEN = re.compile(r"\w+|[^\w\s]+")
BITS = 18
SAMPLE = 8_000


def features(text: str | None) -> tuple[np.ndarray, np.ndarray]:
    """Slots and weights of a text's words, marks and pairs of them; slot 0 is the constant.

    A token that repeats the one before it is read as a repeat mark, so
    repetition looks alike whatever is repeated.
    """
    tokens = [t.encode("utf-8", "surrogatepass") for t in TOKEN.findall((text or "").lower())]
    hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, tokens), np.uint64, len(tokens))
    if len(hashes) > 1:
        hashes[1:][hashes[1:] == hashes[:-1]] = 1
    pairs = (hashes[:-1] * np.uint64(0x9E3779B97F4A7C15) + hashes[1:]) * np.uint64(0xBF58476D1CE4E5B9)
    grams = np.concatenate([hashes, pairs]) >> np.uint64(64 - BITS)
    slots, counts = np.unique(grams.astype(np.int64), return_counts=True)
    weights = np.log1p(counts)
    norm = np.sqrt((weights ** 2).sum()) or 1.0
    return np.append(slots + 1, 0), np.append(weights / norm, 1.0)


def fit_ftrl(samples: list[tuple[int, np.ndarray, np.ndarray]], passes: int = 3, alpha: float = 0.5, beta: float = 1.0,
             l1: float = 0.02, l2: float = 0.1) -> np.ndarray:
    """Weights after one update per sample and pass; each slot has its own learning rate."""
    z, n = np.zeros((1 << BITS) + 1), np.zeros((1 << BITS) + 1)

    def weights(slots):
        zs = z[slots]
        return np.where(np.abs(zs) <= l1, 0.0, -(zs - np.sign(zs) * l1) / ((beta + np.sqrt(n[slots])) / alpha + l2))

    for _ in range(passes):
        for label, slots, values in samples:
            w = weights(slots)
            gradient = (_sigmoid(w @ values) - label) * values
            sigma = (np.sqrt(n[slots] + gradient ** 2) - np.sqrt(n[slots])) / alpha
            z[slots] += gradient - sigma * w
            n[slots] += gradient ** 2
    return weights(slice(None)).astype(np.float32)


def _sigmoid(x: float) -> float:
    return float(1 / (1 + np.exp(-np.clip(x, -35, 35))))


def train_quality(docs: DataFrame, labels: DataFrame, sample: int = SAMPLE) -> np.ndarray:
    """Fit on at most ``sample`` of the rows of ``labels`` (doc_id, label 0 or 1), picked by a hash of the id.

    Rows with a null id or label, and labels without a document in ``docs``
    (doc_id, text), teach nothing. Without any sample every text scores 0.5.
    """
    chosen = (labels.where("doc_id is not null and label is not null").select("doc_id", "label").distinct()
              .orderBy(F.xxhash64("doc_id"), "doc_id", "label").limit(sample))
    rows = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")

    def extract(batches):
        for batch in batches:
            found = [features(t) for t in batch.column(2).to_pylist()]
            yield pa.record_batch([batch.column(0), batch.column(1), pa.array([s.astype("<i4").tobytes() for s, _ in found], pa.binary()),
                                   pa.array([v.astype("<f4").tobytes() for _, v in found], pa.binary())],
                                  names=["doc_id", "label", "slots", "weights"])

    taught = (rows.select("doc_id", F.col("label").cast("int"), "text")
              .mapInArrow(extract, "doc_id long, label int, slots binary, weights binary")).collect()
    taught.sort(key=lambda r: (xxhash.xxh3_64_intdigest(str(r["doc_id"])), bytes(r["slots"])))
    return fit_ftrl([(r["label"], np.frombuffer(r["slots"], "<i4"), np.frombuffer(r["weights"], "<f4").astype(float))
                     for r in taught])


def quality_score(text: str | Column, weights: np.ndarray) -> Column:
    """Column of scores between 0 and 1; higher means that label 1 is likelier. Null and empty texts get one too."""
    def score(texts: pa.Array) -> pa.Array:
        return pa.array([_sigmoid(weights[slots] @ values) for slots, values in map(features, texts.to_pylist())], pa.float64())

    return F.arrow_udf(score, "double")(text)
