"""Language identification in two steps: the language family, then the language within it.

Both steps use linear support vector machines on hashed byte trigrams. The
family is the one whose machine is surest; within it, one machine for each pair
of languages casts a vote.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F

SLOTS = 4096
SAMPLE = 4_000
UNKNOWN = "und"

#: Family of common languages by code; a language that is not listed is a family of its own.
FAMILIES = {
    "da": "germanic", "de": "germanic", "en": "germanic", "nl": "germanic", "no": "germanic", "sv": "germanic",
    "ca": "romance", "es": "romance", "fr": "romance", "it": "romance", "pt": "romance", "ro": "romance",
    "bg": "slavic", "cs": "slavic", "pl": "slavic", "ru": "slavic", "sk": "slavic", "uk": "slavic",
}


def has_letter(text: str | None) -> bool:
    return any(map(str.isalpha, text or ""))


def features(text: str) -> np.ndarray:
    """Square roots of the shares of the lower-cased text's UTF-8 trigrams, by hashed slot."""
    raw = np.frombuffer(f"  {text.lower()} ".encode("utf-8", "surrogatepass"), np.uint8).astype(np.uint32)
    grams = (raw[:-2] * np.uint32(65_536) + raw[1:-1] * np.uint32(256) + raw[2:]) * np.uint32(2_654_435_761)
    counts = np.bincount(grams >> np.uint32(20), minlength=SLOTS)
    return np.sqrt(counts / counts.sum()).astype(np.float32)


def fit_svm(x: np.ndarray, positive: np.ndarray, penalty: float = 1e-3, steps: int = 200) -> np.ndarray:
    """Weights, constant last, that minimise the squared hinge loss; both sides count alike, however many samples."""
    x = np.hstack([x, np.ones((len(x), 1), np.float32)])
    y = np.where(positive, 1.0, -1.0).astype(np.float32)
    share = np.where(positive, 0.5 / max(positive.sum(), 1), 0.5 / max((~positive).sum(), 1)).astype(np.float32)
    w = ahead = np.zeros(x.shape[1], np.float32)
    for k in range(steps):
        slack = np.maximum(0, 1 - y * (x @ ahead))
        new = ahead - (penalty * ahead - 2 * x.T @ (share * y * slack)) / (4 + penalty)
        ahead = new + k / (k + 3) * (new - w)
        w = new
    return w


def train_language(docs: DataFrame, sample: int = SAMPLE, families: dict[str, str] = FAMILIES) -> dict:
    """Fit on about ``sample`` rows of ``docs`` (doc_id, text, lang), as many of each language, picked by a hash.

    Rows with a null language or without a letter teach nothing. A single
    language is always predicted; without any, every text is ``und``.
    """
    taught = docs.where("lang is not null and text is not null").select("doc_id", "text", "lang")
    sizes = {r["lang"]: r["count"] for r in taught.groupBy("lang").count().collect()}
    if not sizes:
        return {"languages": []}
    share = F.create_map(*(F.lit(v) for lang, n in sizes.items() for v in (lang, min(1.0, sample / len(sizes) / n))))
    draw = F.pmod(F.xxhash64("doc_id", F.octet_length("text")), F.lit(1_000_000)) / 1_000_000

    def extract(batches):
        for batch in batches:
            found = [(lang, features(t).tobytes()) for t, lang in zip(*(c.to_pylist() for c in batch.columns), strict=True)
                     if has_letter(t)]
            yield pa.record_batch([pa.array([f[i] for f in found], kind) for i, kind in enumerate((pa.string(), pa.binary()))],
                                  names=["lang", "features"])

    rows = sorted((r["lang"], bytes(r["features"])) for r in
                  taught.where(draw < F.element_at(share, F.col("lang"))).select("text", "lang")
                  .mapInArrow(extract, "lang string, features binary").collect())
    if not rows:
        return {"languages": []}
    x = np.stack([np.frombuffer(f, np.float32) for _, f in rows])
    lang = np.array([r[0] for r in rows])
    family = np.array([families.get(v, v) for v in lang])
    names = sorted(set(family))
    members = {f: sorted(set(lang[family == f])) for f in names}
    pairs = {}
    for f in names:
        for a, b in combinations(members[f], 2):
            both = (lang == a) | (lang == b)
            pairs[a, b] = fit_svm(x[both], lang[both] == a)
    return {"languages": sorted(set(lang)), "families": names, "members": members, "pairs": pairs,
            "family": np.stack([fit_svm(x, family == f) for f in names]) if len(names) > 1 else None}


def predict(text: str | None, model: dict) -> tuple[str, float]:
    """Language and a score between 0 and 1, from the narrowest margin on the way to it."""
    if not model["languages"] or not has_letter(text):
        return UNKNOWN, 0.0
    x = np.append(features(text), np.float32(1))
    narrowest = np.inf
    family = model["families"][0]
    if model["family"] is not None:
        margins = model["family"] @ x
        best = int(margins.argmax())
        family, narrowest = model["families"][best], margins[best]
    members = model["members"][family]
    votes = dict.fromkeys(members, 0.0)
    margins = {}
    for a, b in combinations(members, 2):
        margin = float(model["pairs"][a, b] @ x)
        margins[a, b], margins[b, a] = margin, -margin
        votes[a if margin > 0 else b] += 1
    chosen = max(members, key=lambda m: (votes[m], sum(margins[m, o] for o in members if o != m), m))
    narrowest = min([narrowest, *(margins[chosen, o] for o in members if o != chosen)])
    return str(chosen), float(1 / (1 + np.exp(-4 * np.clip(narrowest, -8, 8))))


def language_of(text: str | Column, model: dict) -> Column:
    """Column ``struct<lang, score>``; a text that is null or has no letter is ``und`` with score 0."""
    def classify(texts: pa.Array) -> pa.Array:
        found = [predict(t, model) for t in texts.to_pylist()]
        return pa.StructArray.from_arrays([pa.array([f[0] for f in found], pa.string()),
                                           pa.array([f[1] for f in found], pa.float64())], ["lang", "score"])

    return F.arrow_udf(classify, "lang string, score double")(text)
