"""Text jobs: tokens, vocabulary, idf and TF-IDF tables of the stored PRs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from prwatch.operators import tfidf
from prwatch.plans.detector import production_model
from prwatch.sources.tables import Tables


def _tokenized(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tfidf.with_tokens(Tables(spark, tables_dir).store())


def text_feature_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _tokenized(spark, tables_dir).select("doc_oid", "pr_id", "tokens")


def tfidf_vocabulary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tfidf.vocabulary_table(_tokenized(spark, tables_dir)).select("term", "term_index", "term_count")


def tfidf_idf(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tfidf.vocabulary_table(_tokenized(spark, tables_dir)).select("term", "term_index", "doc_freq", "idf")


def tfidf_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    tokenized = _tokenized(spark, tables_dir)
    vocab = tfidf.fit_vocabulary(tokenized)
    return tfidf.tfidf_long(tokenized, vocab.terms, vocab.idf)


def feature_vector(spark: SparkSession, tables_dir: str) -> DataFrame:
    tokenized = _tokenized(spark, tables_dir)
    vocab = tfidf.fit_vocabulary(tokenized)
    return tfidf.feature_vector_long(tokenized, vocab.terms, vocab.idf)


def tfidf_vectors_saved_vocab(spark: SparkSession, tables_dir: str) -> DataFrame:
    model = production_model(Tables(spark, tables_dir))
    return tfidf.tfidf_long(_tokenized(spark, tables_dir), model.terms, model.idf)


def vocabulary_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    production = t.model_versions().filter(F.col("stage") == "production").select("model_version")
    terms = t.model_terms().join(F.broadcast(production), "model_version", "left_semi")
    return tfidf.vocabulary_coverage(_tokenized(spark, tables_dir), terms)


def approx_top_terms(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tfidf.approx_top_terms(_tokenized(spark, tables_dir))


def approx_distinct_terms(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tfidf.approx_distinct_terms(_tokenized(spark, tables_dir))
