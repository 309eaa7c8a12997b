"""Vocabulary fitting and TF-IDF tables over PR texts.

The vocabulary keeps the ``max_features`` terms with the highest total
occurrence count (ties by term, ascending) and numbers them in code-point
order; ``idf = ln((1 + N) / (1 + df)) + 1`` with N counting every document.
Fitting is one ``explode`` plus an aggregate per term (combined
map-side) and a top-k; only the k chosen terms reach the driver.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from prwatch.functions.records import fill_columns
from prwatch.functions.text import text_tokens
from prwatch.operators.vectors import tfidf_sparse
from prwatch.schemas import COUNT_FIELDS

MAX_FEATURES = 1000


@dataclass
class Vocabulary:
    terms: list[str]
    idf: np.ndarray
    doc_freq: list[int]
    term_count: list[int]


def with_tokens(docs: DataFrame) -> DataFrame:
    """Documents with the preprocessing fill applied and a ``tokens`` column."""
    return docs.withColumns(fill_columns()).withColumn("tokens", text_tokens())


def term_stats(tokenized: DataFrame, tokens: str = "tokens") -> DataFrame:
    """Per term: total occurrences and the number of documents containing it.

    Each document gives one entry per token, one per distinct term and one
    with a null term for itself, all exploded at once and combined map-side.
    The null term's group thus has the number of documents (``doc_freq``) and
    of all token occurrences (``term_count``), and texts are read once.
    """
    entry = lambda term, occurrences, documents: F.struct(
        term.alias("term"), occurrences.cast("long").alias("occurrences"), F.lit(documents).cast("long").alias("documents"))
    entries = F.concat(
        F.transform(tokens, lambda t: entry(t, F.lit(1), 0)),
        F.transform(F.array_distinct(tokens), lambda t: entry(t, F.lit(0), 1)),
        F.array(entry(F.lit(None).cast("string"), F.size(tokens), 1)))
    return tokenized.select(F.inline(entries)).groupBy("term").agg(
        F.sum("occurrences").alias("term_count"), F.sum("documents").alias("doc_freq"))


def merged_stats(stats: DataFrame, added: DataFrame, removed: DataFrame) -> DataFrame:
    """Statistics of a collection after documents were added and removed; all three are results of :func:`term_stats`."""
    less = removed.select("term", (-F.col("term_count")).alias("term_count"), (-F.col("doc_freq")).alias("doc_freq"))
    return (stats.union(added).union(less).groupBy("term")
            .agg(F.sum("term_count").alias("term_count"), F.sum("doc_freq").alias("doc_freq"))
            .where("term is null or doc_freq > 0"))


def _top_with_totals(stats: DataFrame, k: int) -> DataFrame:
    """The k terms with the highest count (ties by term), with the totals attached.

    The totals' row sorts first, so one pass finds all; the window runs over at most k + 1 rows.
    """
    both = stats.orderBy(F.col("term").isNotNull(), F.desc("term_count"), F.asc("term")).limit(k + 1)
    everything = Window.partitionBy()
    return (both.withColumn("_n_docs", F.max(F.when(F.col("term").isNull(), F.col("doc_freq"))).over(everything))
            .withColumn("_n_tokens", F.max(F.when(F.col("term").isNull(), F.col("term_count"))).over(everything))
            .filter(F.col("term").isNotNull()))


def vocabulary_table(tokenized: DataFrame, max_features: int = MAX_FEATURES, tokens: str = "tokens") -> DataFrame:
    """The kept terms: ``term, term_index, term_count, doc_freq, idf``."""
    return vocabulary_of(term_stats(tokenized, tokens), max_features)


def vocabulary_of(stats: DataFrame, max_features: int = MAX_FEATURES) -> DataFrame:
    """The vocabulary that term statistics give, in the columns of :func:`vocabulary_table`."""
    top = _top_with_totals(stats, max_features)
    index = F.row_number().over(Window.orderBy("term")) - 1
    idf = F.log((1 + F.col("_n_docs")) / (1 + F.col("doc_freq"))) + 1
    return top.select("term", index.cast("int").alias("term_index"), "term_count", "doc_freq", idf.alias("idf"))


def fit_vocabulary(tokenized: DataFrame, max_features: int = MAX_FEATURES, tokens: str = "tokens") -> Vocabulary:
    """Fit the vocabulary and bring its at most ``max_features`` rows to the driver."""
    rows = vocabulary_table(tokenized, max_features, tokens).orderBy("term_index").collect()
    if not rows:
        raise ValueError("the documents hold no token at all; a vocabulary cannot be fitted")
    return Vocabulary(
        terms=[r["term"] for r in rows],
        idf=np.array([r["idf"] for r in rows], dtype=np.float64),
        doc_freq=[r["doc_freq"] for r in rows],
        term_count=[r["term_count"] for r in rows],
    )


def tfidf_long(tokenized: DataFrame, terms, idf, key: str = "doc_oid") -> DataFrame:
    """Long form ``key, term_index, weight`` of the L2-normalised TF-IDF rows."""
    sparse = tfidf_sparse(tokenized, terms, idf, keep=[key])
    pairs = F.explode(F.arrays_zip("term_index", "weight")).alias("p")
    return sparse.select(key, pairs).select(key, F.col("p.term_index").alias("term_index"),
                                            F.col("p.weight").alias("weight"))


def feature_vector_long(tokenized: DataFrame, terms, idf, key: str = "doc_oid") -> DataFrame:
    """Long form ``key, position, value``: positions 0-4 always, text positions when non-zero.

    Values are rounded to single precision.
    """
    sparse = tfidf_sparse(tokenized, terms, idf, keep=[key, *COUNT_FIELDS])
    entry = lambda position, value: F.struct(position.cast("int").alias("position"), value.cast("float").alias("value"))
    entries = F.concat(
        F.array(*[entry(F.lit(i), F.col(c)) for i, c in enumerate(COUNT_FIELDS)]),
        F.transform(F.arrays_zip("term_index", "weight"), lambda p: entry(p["term_index"] + len(COUNT_FIELDS), p["weight"])))
    return sparse.select(key, F.inline(entries))


def vocabulary_coverage(tokenized: DataFrame, terms: DataFrame, by: str = "repo_name") -> DataFrame:
    """Per group: token occurrences, those known to a vocabulary, and the known share.

    Token counts are aggregated per (group, term) first, so the join with the
    (broadcast, bounded) vocabulary sees each distinct term once per group. A
    document without tokens gives a null term, which counts as none.
    """
    per_term = (tokenized.select(by, F.explode_outer("tokens").alias("term"))
                .groupBy(by, "term").agg(F.count("term").alias("_n")))
    vocab = F.broadcast(terms.select("term").distinct().withColumn("_known", F.lit(True)))
    return per_term.join(vocab, "term", "left").groupBy(by).agg(
        F.sum("_n").alias("tokens"),
        F.sum(F.when(F.col("_known"), F.col("_n")).otherwise(0)).alias("known"),
    ).withColumn("coverage", F.try_divide(F.col("known").cast("double"), F.col("tokens")))


def approx_top_terms(tokenized: DataFrame, k: int = 200, min_share: float = 0.001) -> DataFrame:
    """Heavy-hitter terms with their occurrence counts.

    Counts are exact: the per-term aggregate combines map-side, so its shuffle
    carries at most one row per distinct term per task. Of the ``k`` most
    frequent terms, those with at least ``min_share`` of all occurrences are
    kept; at most 1/``min_share`` terms can pass, so every term above
    1/``k`` of the total is always among them.
    """
    top = _top_with_totals(term_stats(tokenized), k)
    return top.filter(F.col("term_count") >= F.col("_n_tokens") * min_share).select(
        "term", F.col("term_count").alias("est_count"))


def approx_distinct_terms(tokenized: DataFrame, by: str = "repo_name", log_buckets: int = 16) -> DataFrame:
    """Estimates of the distinct tokens per group and, with a null group, of all documents.

    The overall estimate merges the groups' sketches, so texts are tokenised
    once. The standard error is about 0.4 % with 2^16 buckets; sketches of
    small groups hold only their few entries.
    """
    sketches = (tokenized.select(by, F.explode_outer("tokens").alias("term")).groupBy(by)
                .agg(F.hll_sketch_agg("term", log_buckets).alias("sketch")))
    overall = sketches.agg(F.hll_union_agg("sketch").alias("sketch")).select(F.lit(None).cast("string").alias(by), "sketch")
    return sketches.union(overall).select(by, F.hll_sketch_estimate("sketch").alias("est_distinct"))
