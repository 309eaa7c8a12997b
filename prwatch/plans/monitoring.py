"""Jobs that run the detector in daily use: refresh it, raise alerts, and check what its flags are worth."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from prwatch.functions.records import EPOCH_NTZ, epoch_if_null_ntz
from prwatch.operators import metrics, neighbours, tfidf, versions
from prwatch.operators.model import ModelNotLoaded, load_version
from prwatch.operators.vectors import errors_by_model, position_moments, score_sparse, score_tokens, tfidf_sparse
from prwatch.plans import detector
from prwatch.plans.ingest import sync
from prwatch.plans.preprocess import EmptyCollection, feature_rows, preprocess
from prwatch.plans.requests import served_vectors
from prwatch.schemas import COUNT_FIELDS
from prwatch.session import new_work_dir
from prwatch.sources import feature_runs, model_store
from prwatch.sources.tables import Tables

SHARES = ("additions_share", "deletions_share", "changed_files_share", "assignees_share", "commits_share", "text_share")


def refresh_detector(spark: SparkSession, tables_dir: str, run_id: str = "refresh", seed: int = detector.SEED) -> DataFrame:
    """Sync the collection, train a new detector on all of it, and flag it with the saved and reloaded model."""
    root = new_work_dir(spark, "refresh")
    collection = sync(spark, tables_dir, f"{root}/sync").collection
    preprocess(spark, collection, root, run_id, keep=("doc_oid", "pr_id"))
    trained = detector.train_job(spark, root, run_id, seed=seed)
    model = model_store.load_model(spark, trained.uri)
    rows = tfidf.with_tokens(feature_runs.read_run(spark, root, run_id))
    scores = score_tokens(rows, model, keep=["doc_oid", "pr_id", "label"], f32=True)
    return detector.with_flags(scores, model.threshold).select(
        "doc_oid", "pr_id", "reconstruction_error", "prediction", "label")


def sync_anomaly_alerts(spark: SparkSession, tables_dir: str, store: DataFrame | None = None) -> DataFrame:
    """Sync the feed and score what was inserted or changed; ``alert`` marks PRs that were not anomalous before.

    A changed PR is compared with the document it replaces. Syncing the same
    feed into the resulting collection again gives no rows.
    """
    t = Tables(spark, tables_dir)
    store = t.store() if store is None else store
    model = detector.production_model(t)
    changes = sync(spark, tables_dir, store=store).changes
    replaced = changes.filter(F.col("outcome") == versions.UPDATE).select(
        F.col("pr_id").alias("changed_id"), "stored_doc_oid")
    before = store.join(replaced, (store["pr_id"] == replaced["changed_id"])
                        & store["doc_oid"].eqNullSafe(replaced["stored_doc_oid"]))
    old = detector.score_store(before, model, keep=["pr_id"]).withColumnRenamed("reconstruction_error", "old_error")
    new = detector.score_store(changes, model, keep=["pr_id", "repo_name", "updated_at", "outcome"])
    is_new = (metrics.flag(F.col("reconstruction_error"), model.threshold) == 1) & (
        metrics.flag(F.col("old_error"), model.threshold) == 0)
    return new.join(old, "pr_id", "left").select(
        "pr_id", "repo_name", "updated_at", "outcome", "old_error", F.col("reconstruction_error").alias("new_error"),
        is_new.cast("int").alias("alert"))


def split_by_age(store: DataFrame, split: dt.datetime | None = None) -> tuple[dt.datetime, DataFrame, DataFrame]:
    """The time of the split, the PRs created before it, and all others.

    ``split`` is in UTC and defaults to the start of the newest PR's year.
    Raises EmptyCollection when no PR is older.
    """
    newest = store.agg(F.max("created_at")).first()[0]
    split = split or (newest and dt.datetime(newest.year, 1, 1))
    is_old = F.coalesce(F.col("created_at") < F.lit(split).cast("timestamp_ntz"), F.lit(False))
    if split is None or store.filter(is_old).isEmpty():
        raise EmptyCollection(f"no stored document was created before {split}; nothing to train on")
    return split, store.filter(is_old), store.filter(~is_old)


def backtest_detector(spark: SparkSession, tables_dir: str, split: dt.datetime | None = None,
                      seed: int = detector.SEED) -> DataFrame:
    """Train on PRs created before ``split`` and flag all others, which the detector has not seen.

    For ``split`` see :func:`split_by_age`. The F1 and ROC AUC of the later PRs are logged as a run.
    """
    _, older, later = split_by_age(Tables(spark, tables_dir).store(), split)
    model, _, _ = detector.fit_detector(feature_rows(older), "backtest", seed=seed)
    scores = score_tokens(detector.labelled_tokens(later), model, keep=["doc_oid", "pr_id", "label"], f32=True)
    root = new_work_dir(spark, "backtest")
    detector.with_flags(scores, model.threshold).write.parquet(f"{root}/scores")
    scores = spark.read.parquet(f"{root}/scores")
    model_store.append_run(detector.evaluate_model(scores, model, "backtest"), f"{root}/runs")
    return scores.select("doc_oid", "pr_id", "reconstruction_error", F.lit(model.threshold).alias("threshold"),
                         "prediction", "label")


def retrain_and_promote(spark: SparkSession, tables_dir: str, split: dt.datetime | None = None, seed: int = detector.SEED,
                        root: str | None = None, run_id: str | None = None) -> DataFrame:
    """Train a candidate on PRs created before ``split`` and promote it if it flags the later ones better.

    Better means a higher F1 than the production model's, each by its own
    threshold; without a production model the candidate is promoted. Both are
    saved in the model store at ``root``, the candidate under ``run_id`` (by
    default the current time), and its metrics are logged there as a run.
    """
    t = Tables(spark, tables_dir)
    split, older, later = split_by_age(t.store(), split)
    root = root or new_work_dir(spark, "promotion")
    run_id = feature_runs.run_id_or_now(spark, run_id)
    try:
        production = detector.production_model(t)
    except ModelNotLoaded:
        production = None
    if production and production.version == run_id:
        raise ValueError(f"{run_id} is the production model; the candidate needs a name of its own")
    candidate, _, _ = detector.fit_detector(feature_rows(older), run_id, seed=seed)

    def quality(model, f32):
        scores = score_tokens(detector.labelled_tokens(later), model, keep=["label"], f32=f32).checkpoint()
        return metrics.evaluation(detector.with_flags(scores, model.threshold)).select("f1", "auc").first()

    new = quality(candidate, True)
    old = quality(production, False) if production else (None, None)
    promoted = production is None or new["f1"] > old["f1"]
    for model in filter(None, (production, candidate)):
        model_store.save_model(spark, model, f"{root}/models/{model.version}", registered_at=model.meta.get("registered_at"))
    model_store.append_run(model_store.run_record(spark, run_id, None, candidate.input_dim, *new), f"{root}/runs")
    model_store.promote(spark, root, candidate.version if promoted else production.version)
    return spark.createDataFrame(
        [(split, later.count(), *old, *new, promoted)],
        "split timestamp_ntz, test_rows long, production_f1 double, production_auc double, "
        "candidate_f1 double, candidate_auc double, promoted boolean")


def similar_normal_prs(spark: SparkSession, tables_dir: str, k: int = 5) -> DataFrame:
    """For each flagged stored PR, the ``k`` unflagged ones with the most similar text, for comparison."""
    t = Tables(spark, tables_dir)
    model = detector.production_model(t)
    vectors = tfidf_sparse(tfidf.with_tokens(t.store()), model.terms, model.idf, keep=["doc_oid", "pr_id", *COUNT_FIELDS])
    scored = score_sparse(vectors, model, keep=["doc_oid", "pr_id", "term_index", "weight"], f32=False)
    path = f"{new_work_dir(spark, 'similar')}/vectors"
    detector.with_flags(scored, model.threshold).write.parquet(path)
    vectors = spark.read.parquet(path)
    return neighbours.most_similar(vectors.filter("prediction = 1"), vectors.filter("prediction = 0"), len(model.terms), k)


def pr_flag_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every known version of each PR, stored or fetched, scored under every model version.

    A stored document stands for its version before fetched rows do, and an
    earlier fetch before a later one; among rows fetched together the highest
    error counts. Rows are scored before they are grouped, so no text is shuffled.
    """
    t = Tables(spark, tables_dir)
    models = [load_version(t.model_versions(), t.model_terms(), t.model_layers(), version=row["model_version"])
              for row in t.model_versions().select("model_version").distinct().collect()]
    columns = ["pr_id", "updated_at", "doc_oid", "fetched_at", "title", "body", "labels", "author_association", *COUNT_FIELDS]
    stored = t.store().withColumns({"updated_at": epoch_if_null_ntz(F.col("updated_at")),
                                    "fetched_at": F.lit(None).cast("timestamp")})
    fetched = versions.incoming_records(t.raw_prs()).withColumn("doc_oid", F.lit(None).cast("string"))
    rows = tfidf.with_tokens(stored.select(columns).union(fetched.select(columns)))
    errors = errors_by_model(rows, models, keep=["pr_id", "updated_at", "doc_oid", "fetched_at"])
    named = F.array(*[F.struct(F.lit(m.version).alias("model_version"), F.lit(m.threshold).cast("double").alias("threshold"),
                               F.col("errors")[i].alias("error")) for i, m in enumerate(models)])
    first = F.min(F.struct(F.col("doc_oid").isNull().alias("is_fetched"), "doc_oid", "fetched_at", (-F.col("error")).alias("error")))
    known = (errors.select("pr_id", "updated_at", "doc_oid", "fetched_at", F.inline(named))
             .groupBy("pr_id", "updated_at", "model_version", "threshold").agg((-first["error"]).alias("reconstruction_error"))
             .withColumn("prediction", metrics.flag(F.col("reconstruction_error"), F.col("threshold"))))
    flagged_at = F.min(F.when(F.col("prediction") == 1, F.col("updated_at"))).over(Window.partitionBy("pr_id", "model_version"))
    return known.select("pr_id", "updated_at", "model_version", "reconstruction_error", "prediction",
                        flagged_at.alias("first_flagged_at"))


def serving_skew(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compare the vectors that clients send with those of the stored PRs, position by position.

    ``shift`` is the difference of the means in standard deviations of the stored
    vectors. A client that builds vectors differently shows up as large shifts.
    """
    t = Tables(spark, tables_dir)
    model = detector.production_model(t)
    terms = [None] * len(COUNT_FIELDS) + model.terms
    positions = spark.createDataFrame(list(enumerate(terms)), "position int, term string")
    renamed = lambda moments, name: moments.select(
        "position", F.col("mean").alias(f"{name}_mean"), F.col("std").alias(f"{name}_std"))
    stored = renamed(position_moments(tfidf.with_tokens(t.store()), model), "stored")
    served = renamed(position_moments(served_vectors(t, model), model, features="features"), "served")
    shift = F.try_divide(F.col("served_mean") - F.col("stored_mean"), F.col("stored_std"))
    return positions.join(stored, "position", "left").join(served, "position", "left").withColumn("shift", shift)


def flagged_pr_explanation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each flagged stored PR with the shares that its counts and its text have in its reconstruction error."""
    t = Tables(spark, tables_dir)
    model = detector.production_model(t)
    scores = detector.score_store(t.store(), model, keep=["doc_oid", "pr_id"], outputs=["reconstruction_error", "error_shares"])
    return detector.with_flags(scores, model.threshold).filter("prediction = 1").select(
        "doc_oid", "pr_id", "reconstruction_error", *[F.col("error_shares")[i].alias(name) for i, name in enumerate(SHARES)])


def flagged_pr_outcomes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How flagged and unflagged PRs ended: merged, rejected or still open, and the median hours to a merge."""
    t = Tables(spark, tables_dir)
    model = detector.production_model(t)
    root = new_work_dir(spark, "outcomes")
    since_epoch = lambda c: F.timestamp_diff("MICROSECOND", F.expr(EPOCH_NTZ), F.col(c))
    scores = detector.score_store(t.store(), model, keep=["state", "merged_at", "created_at"])
    detector.with_flags(scores, model.threshold).select(
        "prediction", "state", (since_epoch("merged_at") - since_epoch("created_at")).alias("merge_time")
    ).write.parquet(f"{root}/ends")
    ends = spark.read.parquet(f"{root}/ends")
    unmerged = lambda state: F.count_if(F.col("merge_time").isNull() & (F.col("state") == state))
    counts = ends.groupBy("prediction").agg(
        F.count(F.lit(1)).alias("documents"), F.count("merge_time").alias("merged"),
        unmerged("closed").alias("rejected"), unmerged("open").alias("open"))
    hours = metrics.exact_median(ends, "merge_time", by=["prediction"]).select(
        "prediction", (F.col("median") / 3.6e9).alias("median_hours_to_merge"))
    return counts.join(hours, "prediction", "left")
