"""Term statistics of the collection, kept up to date from sync to sync."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from prwatch.operators import tfidf, versions
from prwatch.plans import ingest
from prwatch.session import new_work_dir
from prwatch.sources.snapshots import SnapshotTable
from prwatch.sources.tables import Tables


def replaced_documents(store: DataFrame, changes: DataFrame) -> DataFrame:
    """The stored documents whose place the updates among ``changes`` take."""
    updates = changes.filter(F.col("outcome") == versions.UPDATE).select(
        F.col("pr_id").alias("_pr_id"), F.col("stored_doc_oid").alias("_doc_oid"))
    return store.join(updates, (store["pr_id"] == updates["_pr_id"]) & store["doc_oid"].eqNullSafe(updates["_doc_oid"]), "left_semi")


def refresh(store: DataFrame, changes: DataFrame, stats: SnapshotTable) -> DataFrame:
    """Bring ``stats`` from ``store`` to the collection after ``changes`` and return the new vocabulary.

    Only inserted and replaced documents are tokenised. ``old_index`` is a
    term's index in the vocabulary before, null if it was not in it.
    """
    count = lambda docs: tfidf.term_stats(tfidf.with_tokens(docs))
    before = stats.read()
    stats.write(tfidf.merged_stats(before, count(changes), count(replaced_documents(store, changes))))
    old = tfidf.vocabulary_of(before).select("term", F.col("term_index").alias("old_index"))
    return tfidf.vocabulary_of(stats.read()).join(F.broadcast(old), "term", "left")


def vocabulary_refresh(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store the collection's term statistics, sync the feed, and update them by what the sync changed."""
    store = Tables(spark, tables_dir).store()
    work_dir = new_work_dir(spark, "vocabulary")
    stats = SnapshotTable(spark, f"{work_dir}/terms")
    stats.write(tfidf.term_stats(tfidf.with_tokens(store)))
    return refresh(store, ingest.sync(spark, tables_dir, f"{work_dir}/sync").changes, stats)
