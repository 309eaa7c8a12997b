"""Held-out accuracy of the language and quality classifiers, and their results on odd rows."""

from __future__ import annotations

import random

import numpy as np
from conftest import data_dir
from llm.conftest import made_up_text
from pyspark.sql import functions as F

from prwatch.llm import language, quality, queries


def test_language_of_unseen_documents(spark):
    docs = spark.read.parquet(f"{data_dir('sf0.01')}/documents.parquet").select("doc_id", "lang")
    got = queries.languages_identified(spark, data_dir("sf0.01")).where("held_out").join(docs, "doc_id")
    right = got.where("lang is not null and lang_pred <> 'und'").agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0]
    assert right > 0.97


def test_language_odd_rows(spark):
    rows = [(1, "the cat and the dog", "en"), (2, "der Hund und die Katze", "de"), (3, None, "en"), (4, "12 34 !", "de"), (5, "x", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    model = language.train_language(docs)
    got = {r["doc_id"]: r["x"] for r in docs.select("doc_id", language.language_of("text", model).alias("x")).collect()}
    assert [got[i]["lang"] for i in (1, 2, 3, 4)] == ["en", "de", "und", "und"]
    assert all(0 <= x["score"] <= 1 for x in got.values())
    nothing = language.train_language(docs.limit(0))
    assert language.predict("text", nothing) == ("und", 0.0)
    assert language.predict("text", language.train_language(docs.where("doc_id = 1")))[0] == "en"


def test_quality_of_unseen_documents(spark):
    tables = data_dir("sf0.1")
    labels = spark.read.parquet(f"{tables}/labels.parquet").select("doc_id", "quality")
    rows = queries.quality_scored(spark, tables).where("held_out").join(labels, "doc_id").select("score", "quality").collect()
    score, good = np.array([r["score"] for r in rows]), np.array([r["quality"] == 1 for r in rows])
    rank = np.argsort(np.argsort(score)) + 1
    auc = (rank[good].sum() - good.sum() * (good.sum() + 1) / 2) / (good.sum() * (~good).sum())
    assert auc > 0.9


def test_quality_odd_rows(spark, as_docs):
    rng = random.Random(3)
    docs = as_docs([made_up_text(rng, 40) + (" ###" * 20 if i % 2 else "") for i in range(60)] + [None, ""])
    labels = spark.createDataFrame([(i, 1 - i % 2) for i in range(60)] + [(None, 1), (3, None), (999, 0)], "doc_id long, label int")
    weights = quality.train_quality(docs, labels)
    got = {r["doc_id"]: r["s"] for r in docs.select("doc_id", quality.quality_score("text", weights).alias("s")).collect()}
    assert all((got[i] > 0.5) == (i % 2 == 0) for i in range(60))
    assert all(0 <= s <= 1 for s in got.values())
    assert set(quality.fit_ftrl([])) == {0.0}
