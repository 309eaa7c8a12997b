"""Streaming jobs over the raw PR feed: micro-batch upserts and scoring of new versions.

Both jobs use ``foreachBatch`` with outputs named by the micro-batch id, so
a batch that is redone after a restart rewrites exactly what it wrote
before, and the checkpoint's commit log makes sure no batch is applied
twice or skipped.

The upsert applies each micro-batch to the collection the previous one
left and commits what it changes; a snapshot of the whole collection follows
once no more input is available. Lineage never grows, because every batch
starts from written tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from prwatch.functions.records import flatten
from prwatch.operators import repos, tfidf, versions
from prwatch.operators.metrics import flag
from prwatch.operators.model import Model
from prwatch.operators.vectors import score_tokens
from prwatch.plans.collection import BatchedCollection
from prwatch.plans.detector import production_model
from prwatch.session import new_work_dir
from prwatch.sources.snapshots import SnapshotTable, exists, list_names
from prwatch.sources.tables import Tables
from prwatch.streaming.common import raw_pr_stream, run_available


def _bounded_top(spark: SparkSession, repositories: DataFrame, k: int = repos.TOP_K) -> DataFrame:
    """The top-k listing as a small local table (at most ``k`` rows), computed once per run."""
    top = repos.top_repos(repositories, k)
    return spark.createDataFrame(top.collect(), top.schema)


def upsert_batches(collection: BatchedCollection, top: DataFrame, rejects_dir: str):
    """The ``foreachBatch`` function that applies one micro-batch of raw rows."""

    def apply(batch: DataFrame, batch_id: int) -> None:
        if batch_id + 1 in collection.changes.versions():
            return
        feed = repos.top_repo_prs(top, batch).drop("rank")
        accepted, rejects = versions.split_rejects(feed)
        rejects.write.mode("overwrite").parquet(f"{rejects_dir}/batch={batch_id:06d}")
        collection.apply(flatten(accepted), batch=batch_id + 1)

    return apply


def ingest_stream_to(spark: SparkSession, raw_path: str, store: DataFrame, repositories: DataFrame,
                     out_dir: str, max_files: int | None = None) -> SnapshotTable:
    """Upsert every available raw file into the collection, batch by batch; return its snapshots."""
    collection = BatchedCollection(spark, out_dir, store)
    top = _bounded_top(spark, repositories)
    stream = raw_pr_stream(spark, raw_path, max_files)
    writer = stream.writeStream.foreachBatch(upsert_batches(collection, top, f"{out_dir}/rejects"))
    run_available(writer, f"{out_dir}/checkpoints/ingest")
    collection.snapshot()
    return collection.snapshots


def ingest_stream(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """The collection after streaming the whole raw feed through the micro-batch upsert."""
    t = Tables(spark, tables_dir)
    out_dir = out_dir or new_work_dir(spark, "ingest-stream")
    snapshots = ingest_stream_to(spark, t.path("pr_raw"), t.store(), t.repositories(), out_dir)
    return snapshots.read()


def version_rows(raw: DataFrame) -> DataFrame:
    """One row per PR version (id, updated_at with null read as the epoch): its earliest-fetched row."""
    rows = raw.filter(F.col("id").isNotNull()).withColumn("_v", versions.version_instant())
    first = F.min_by(F.struct(*raw.columns), F.col("fetched_at")).alias("_r")
    return rows.groupBy("id", "_v").agg(first).select("_r.*", "_v")


def score_versions(rows: DataFrame, model: Model) -> DataFrame:
    """``id, updated_at, fetched_at, reconstruction_error, prediction`` of raw version rows."""
    flat = rows.select(*versions_flat_columns())
    tokenized = tfidf.with_tokens(flat)
    scored = score_tokens(tokenized, model, keep=["id", "_v", "fetched_at"])
    return scored.select("id", F.col("_v").alias("updated_at"), "fetched_at", "reconstruction_error",
                         flag(F.col("reconstruction_error"), model.threshold).alias("prediction"))


def versions_flat_columns():
    """Raw columns reduced to what the vector needs: counts, text, labels and keys."""
    names = F.transform("labels", lambda x: x["name"])
    return [
        "id", "_v", "fetched_at", "additions", "deletions", "changed_files",
        F.when(F.col("assignees").isNull(), F.lit(0)).otherwise(F.size("assignees")).cast("bigint")
        .alias("assignees_count"),
        F.col("commits").alias("commits_count"), "author_association", "title", "body",
        names.alias("labels"),
    ]


def committed_batches(spark: SparkSession, out_table: str, before: int | None = None) -> list[str]:
    """Folders of batches whose write was finished; a crash can leave others behind."""
    numbers = [int(name.removeprefix("batch=")) for name in list_names(spark, out_table) if name.startswith("batch=")]
    return [path for n in sorted(numbers) if (before is None or n < before)
            and exists(spark, f"{(path := f'{out_table}/batch={n}')}/_SUCCESS")]


def score_batches(model: Model, out_table: str):
    """The ``foreachBatch`` function that scores versions not scored by an earlier batch."""

    def apply(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        candidates = version_rows(batch)
        earlier = committed_batches(spark, out_table, before=batch_id)
        if earlier:
            done = spark.read.parquet(*earlier).select("id", F.col("updated_at").alias("_v"))
            candidates = candidates.join(done, ["id", "_v"], "left_anti")
        scored = score_versions(candidates, model)
        scored.write.mode("overwrite").parquet(f"{out_table}/batch={batch_id}")

    return apply


def score_stream_to(spark: SparkSession, raw_path: str, model: Model, out_dir: str, max_files: int | None = None) -> DataFrame:
    """Score every available version that earlier runs into ``out_dir`` have not; return all scores so far."""
    table = f"{out_dir}/scored"
    writer = raw_pr_stream(spark, raw_path, max_files).writeStream.foreachBatch(score_batches(model, table))
    run_available(writer, f"{out_dir}/checkpoints/score")
    return spark.read.parquet(*committed_batches(spark, table))


def score_prs_stream(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Score each PR version once as the raw feed streams in, with the production model."""
    t = Tables(spark, tables_dir)
    return score_stream_to(spark, t.path("pr_raw"), production_model(t), out_dir or new_work_dir(spark, "score-stream"))
