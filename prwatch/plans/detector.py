"""Detector jobs: score stored PRs, evaluate, train, save and reload models.

Scoring is one map-only pass: tokens are extracted JVM-side and the
vectorisation and network run on Arrow batches with the (bounded, broadcast)
model. Scores that feed several aggregates are checkpointed to the shared
checkpoint folder once, so the network pass is neither repeated nor lost
with an executor.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from prwatch.functions.records import size_label
from prwatch.operators import intervals, isolation, metrics, shifts, tfidf, training
from prwatch.operators.model import Model, load_version
from prwatch.operators.network import HIDDEN_DIM
from prwatch.operators.vectors import score_sparse, score_tokens, tfidf_sparse
from prwatch.plans.preprocess import feature_rows, preprocess
from prwatch.schemas import COUNT_FIELDS
from prwatch.session import checkpoint_root, new_work_dir
from prwatch.sources import feature_runs, model_store
from prwatch.sources.tables import Tables

SEED = 42


def production_model(t: Tables, stage: str = "production") -> Model:
    return load_version(t.model_versions(), t.model_terms(), t.model_layers(), stage=stage)


def labelled_tokens(store: DataFrame) -> DataFrame:
    """Stored documents with the fill, the size label and their tokens."""
    return size_label(tfidf.with_tokens(store))


def score_store(store: DataFrame, model: Model, keep=("doc_oid", "pr_id", "repo_name", "created_at", "label"),
                outputs=("reconstruction_error",)) -> DataFrame:
    return score_tokens(labelled_tokens(store), model, keep=list(keep), outputs=outputs)


def _materialise(df: DataFrame) -> DataFrame:
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


def stored_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Reconstruction errors of every stored document under the production model, checkpointed."""
    t = Tables(spark, tables_dir)
    return _materialise(score_store(t.store(), production_model(t)))


def with_flags(scores: DataFrame, threshold: float | None) -> DataFrame:
    return scores.withColumn("prediction", metrics.flag(F.col("reconstruction_error"), threshold))


def flagged_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Scores with ``prediction`` against the mean-plus-two-sigma threshold of all scores."""
    scores = stored_scores(spark, tables_dir)
    return with_flags(scores, metrics.threshold_value(scores))


# Per-document outputs --------------------------------------------------------------------------

def reconstruction_error(spark: SparkSession, tables_dir: str) -> DataFrame:
    return stored_scores(spark, tables_dir).select("doc_oid", "pr_id", "reconstruction_error")


def autoencoder_reconstruct(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return score_store(t.store(), production_model(t), keep=("doc_oid",), outputs=("code", "reconstruction"))


def anomaly_flag(spark: SparkSession, tables_dir: str) -> DataFrame:
    return flagged_scores(spark, tables_dir).select("doc_oid", "pr_id", "reconstruction_error", "prediction")


def score_prs_batch(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Score every stored PR against the production model's own threshold and write the table."""
    t = Tables(spark, tables_dir)
    model = production_model(t)
    scored = score_store(t.store(), model, keep=("doc_oid", "pr_id", "repo_name"))
    scored = with_flags(scored, model.threshold)
    out = out_dir or f"{new_work_dir(spark, 'scores')}/scored"
    scored.write.mode("overwrite").parquet(out)
    return spark.read.parquet(out)


def top_anomalous_prs(spark: SparkSession, tables_dir: str, k: int = 5) -> DataFrame:
    """The ``k`` highest errors per repository.

    ``row_number() <= k`` lets Spark insert a per-task group limit before the
    shuffle, so even a repository with a third of all PRs ships only k rows
    per task.
    """
    scores = stored_scores(spark, tables_dir)
    order = Window.partitionBy("repo_name").orderBy(F.desc("reconstruction_error"), "pr_id", "doc_oid")
    ranked = scores.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k)
    return ranked.select("repo_name", F.col("rank").cast("int"), "doc_oid", "pr_id", "reconstruction_error")


# Aggregates ------------------------------------------------------------------------------------

def mse_loss(spark: SparkSession, tables_dir: str) -> DataFrame:
    scores = stored_scores(spark, tables_dir)
    return scores.agg(F.count(F.lit(1)).cast("bigint").alias("documents"),
                      F.avg("reconstruction_error").alias("loss"))


def anomaly_threshold(spark: SparkSession, tables_dir: str) -> DataFrame:
    return metrics.threshold_stats(stored_scores(spark, tables_dir))


def confusion_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    scores = stored_scores(spark, tables_dir)
    threshold = metrics.threshold_value(scores)
    return metrics.confusion(with_flags(scores, threshold)).withColumn(
        "threshold", F.lit(threshold).cast("double"))


def f1_score(spark: SparkSession, tables_dir: str) -> DataFrame:
    return metrics.confusion(flagged_scores(spark, tables_dir)).select(metrics.f1_column().alias("f1"))


def roc_auc(spark: SparkSession, tables_dir: str) -> DataFrame:
    return metrics.exact_auc(stored_scores(spark, tables_dir))


def roc_curve_points(spark: SparkSession, tables_dir: str) -> DataFrame:
    return metrics.roc_points(stored_scores(spark, tables_dir))


def roc_auc_binned(spark: SparkSession, tables_dir: str) -> DataFrame:
    return metrics.binned_auc(stored_scores(spark, tables_dir))


def approx_error_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return metrics.error_quantiles(stored_scores(spark, tables_dir))


def metrics_by_repo(spark: SparkSession, tables_dir: str) -> DataFrame:
    return metrics.evaluation(flagged_scores(spark, tables_dir), by=["repo_name"])


def repo_error_baseline(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean and spread of the errors per repository, and the error that is unusual for its own PRs."""
    stats = stored_scores(spark, tables_dir).groupBy("repo_name").agg(
        F.count(F.lit(1)).cast("bigint").alias("documents"), F.avg("reconstruction_error").alias("mean_error"),
        F.stddev_pop("reconstruction_error").alias("std_error"))
    return stats.withColumn("threshold", F.col("mean_error") + metrics.SIGMAS * F.col("std_error"))


def isolation_detector(spark: SparkSession, tables_dir: str, seed: int = SEED) -> DataFrame:
    """Flag stored PRs by an isolation forest over their size counts, next to the production model's flags."""
    t = Tables(spark, tables_dir)
    model = production_model(t)
    scores = _materialise(score_store(t.store(), model, keep=("doc_oid", "pr_id", *COUNT_FIELDS)))
    scores = _materialise(isolation.with_isolation(scores, "doc_oid", COUNT_FIELDS, seed))
    threshold = metrics.threshold_value(scores, "isolation_score")
    return scores.select("doc_oid", "pr_id", "isolation_score", metrics.flag(F.col("isolation_score"), threshold).alias("prediction"),
                         metrics.flag(F.col("reconstruction_error"), model.threshold).alias("detector_prediction"))


def repo_error_shifts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Repositories whose errors moved to another level at some time, and when; on a logarithmic scale, as errors are heavy-tailed."""
    scores = stored_scores(spark, tables_dir).withColumn("level", F.log1p("reconstruction_error"))
    return shifts.level_shifts(scores, "repo_name", ["created_at", "pr_id", "doc_oid"], "level")


def metric_intervals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """F1 and ROC AUC of the production model on the stored PRs, with 95 % confidence intervals."""
    t = Tables(spark, tables_dir)
    model = production_model(t)
    return intervals.metric_intervals(_materialise(with_flags(score_store(t.store(), model), model.threshold)))


def score_drift_by_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    model = production_model(t)
    scored = with_flags(score_store(t.store(), model), model.threshold)
    month = F.trunc(F.to_date("created_at"), "month").alias("month")
    return scored.groupBy(month).agg(
        F.count(F.lit(1)).cast("bigint").alias("documents"),
        F.avg("reconstruction_error").alias("mean_error"),
        F.count_if(F.col("prediction") == 1).cast("bigint").alias("flagged"),
    ).withColumn("flag_rate", F.col("flagged") / F.col("documents"))


def evaluate_model(scored: DataFrame, model: Model, run_id: str) -> DataFrame:
    """A run record of ``scored`` (with label) flagged against the model's threshold."""
    flagged = with_flags(scored, model.threshold)
    summary = metrics.evaluation(flagged).select("f1", "auc")
    return model_store.metrics_record(summary, run_id, model.preprocess_run_id, model.input_dim)


def evaluate_deployed_model(spark: SparkSession, tables_dir: str, run_id: str = "evaluation",
                            runs_path: str | None = None) -> DataFrame:
    """Evaluate the production model on the stored PRs and append the run record."""
    t = Tables(spark, tables_dir)
    model = production_model(t)
    record = evaluate_model(_materialise(score_store(t.store(), model)), model, run_id)
    runs_path = runs_path or f"{new_work_dir(spark, 'runs')}/runs"
    model_store.append_run(record, runs_path)
    return spark.read.parquet(runs_path).filter(F.col("run_id") == run_id)


# Training ----------------------------------------------------------------------------------------

@dataclass
class TrainedDetector:
    model: Model
    scores: DataFrame
    run: DataFrame
    losses: list[float]
    uri: str | None = None


def training_data(features: DataFrame, max_features: int = tfidf.MAX_FEATURES):
    """Vocabulary fitted on the feature rows and their sparse vectors (persisted by the trainer)."""
    tokenized = tfidf.with_tokens(features)
    vocab = tfidf.fit_vocabulary(tokenized, max_features)
    sparse = tfidf_sparse(tokenized, vocab.terms, vocab.idf, keep=["pr_id", *COUNT_FIELDS, "label"])
    return tokenized, vocab, sparse


def train_vectors(sparse: DataFrame, input_dim: int, seed: int = SEED, epochs: int = training.EPOCHS,
                  state_dir: str | None = None, stop_after: int | None = None,
                  hidden_dim: int = HIDDEN_DIM) -> training.TrainingState:
    state = None
    if state_dir:
        state = training.load_latest_state(sparse.sparkSession, state_dir)
    state = state or training.initial_state(input_dim, hidden_dim, seed)
    return training.train_epochs(training.training_vectors(sparse), state, epochs,
                                 state_dir=state_dir, stop_after=stop_after)


def fit_detector(features: DataFrame, run_id: str, preprocess_run_id: str | None = None,
                 seed: int = SEED) -> tuple[Model, DataFrame, list[float]]:
    """Fit a detector with its threshold on feature rows: the model, the rows' errors and each epoch's loss."""
    tokenized, vocab, _ = training_data(features)
    sparse = _materialise(tfidf_sparse(tokenized, vocab.terms, vocab.idf, keep=["pr_id", *COUNT_FIELDS, "label"]))
    input_dim = len(COUNT_FIELDS) + len(vocab.terms)
    state = train_vectors(sparse, input_dim, seed)
    model = Model(version=run_id, input_dim=input_dim, hidden_dim=HIDDEN_DIM, params=state.params(),
                  terms=vocab.terms, idf=vocab.idf, preprocess_run_id=preprocess_run_id, stage="candidate")
    scores = _materialise(score_sparse(sparse, model, keep=["pr_id", "label"]))
    model.threshold = metrics.threshold_value(scores)
    return model, scores, state.losses


def train_on_features(spark: SparkSession, features: DataFrame, preprocess_run_id: str | None,
                      run_id: str, work_dir: str, seed: int = SEED) -> TrainedDetector:
    """Fit, flag, evaluate, log and save a detector on feature rows."""
    model, scores, losses = fit_detector(features, run_id, preprocess_run_id, seed)
    model_store.append_run(evaluate_model(scores, model, run_id), f"{work_dir}/runs")
    uri = model_store.save_model(spark, model, f"{work_dir}/models/{run_id}")
    return TrainedDetector(model, with_flags(scores, model.threshold), spark.read.parquet(f"{work_dir}/runs"), losses, uri)


def train_job(spark: SparkSession, root: str, preprocess_run_id: str, run_id: str | None = None,
              seed: int = SEED) -> TrainedDetector:
    """Train on a written feature run; a missing run raises."""
    features = feature_runs.read_run(spark, root, preprocess_run_id)
    run_id = run_id or f"train_{preprocess_run_id}"
    return train_on_features(spark, features, preprocess_run_id, run_id, root, seed)


def autoencoder_train(spark: SparkSession, tables_dir: str, seed: int = SEED) -> DataFrame:
    """Ten full-batch Adam epochs on the stored PRs' vectors: ``epoch, loss``.

    The final weights are saved with their vocabulary, ready to load for scoring.
    """
    return _loss_frame(spark, train_and_save(spark, tables_dir, f"{new_work_dir(spark, 'trained')}/model", seed))


def train_and_save(spark: SparkSession, tables_dir: str, uri: str, seed: int = SEED) -> list[float]:
    """Train on the stored PRs, save the model under ``uri`` and return each epoch's loss."""
    _, vocab, sparse = training_data(feature_rows(Tables(spark, tables_dir).store()))
    input_dim = len(COUNT_FIELDS) + len(vocab.terms)
    state = train_vectors(sparse, input_dim, seed)
    model_store.save_model(spark, Model(version="trained", input_dim=input_dim, hidden_dim=HIDDEN_DIM, params=state.params(),
                                        terms=vocab.terms, idf=vocab.idf), uri)
    return state.losses


def autoencoder_train_resume(spark: SparkSession, tables_dir: str, stop_after: int = 4,
                             seed: int = SEED) -> DataFrame:
    """Train, stop after ``stop_after`` epochs, restart from the saved state and finish."""
    features = feature_rows(Tables(spark, tables_dir).store())
    _, vocab, sparse = training_data(features)
    input_dim = len(COUNT_FIELDS) + len(vocab.terms)
    state_dir = f"{new_work_dir(spark, 'training')}/state"
    train_vectors(sparse, input_dim, seed, state_dir=state_dir, stop_after=stop_after)
    state = train_vectors(sparse, input_dim, seed, state_dir=state_dir)
    return _loss_frame(spark, state.losses)


def _loss_frame(spark: SparkSession, losses: list[float]) -> DataFrame:
    return spark.createDataFrame([(i + 1, float(v)) for i, v in enumerate(losses)], "epoch int, loss double")


def train_detector(spark: SparkSession, tables_dir: str, seed: int = SEED) -> DataFrame:
    """Preprocess the stored PRs into a run, train on it, and return its scored rows."""
    root = new_work_dir(spark, "detector")
    run_id = preprocess(spark, Tables(spark, tables_dir).store(), root, "detector_features").run_id
    trained = train_job(spark, root, run_id, seed=seed)
    return trained.scores.select("pr_id", "reconstruction_error", "prediction", "label")


def retrain_and_score_feed(spark: SparkSession, tables_dir: str, seed: int = SEED) -> DataFrame:
    """Train a fresh detector on the stored PRs, save it, reload it, and score the newest feed versions."""
    from prwatch.operators import versions

    t = Tables(spark, tables_dir)
    root = new_work_dir(spark, "retrain")
    run_id = preprocess(spark, t.store(), root, "retrain_features").run_id
    trained = train_job(spark, root, run_id, seed=seed)
    model = model_store.load_model(spark, trained.uri)
    newest = versions.newest_versions(versions.incoming_records(t.raw_prs()))
    rows = tfidf.with_tokens(newest).withColumn(
        "updated_ts", F.timestamp_micros(F.timestamp_diff("MICROSECOND", F.expr("TIMESTAMP_NTZ'1970-01-01'"),
                                                          F.col("updated_at"))))
    scored = score_tokens(rows, model, keep=["pr_id", "updated_ts"], f32=True)
    out = with_flags(scored, model.threshold).select(
        F.col("pr_id").alias("id"), F.col("updated_ts").alias("updated_at"), "reconstruction_error", "prediction")
    path = f"{root}/scored_feed"
    out.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def model_store_roundtrip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Save the production model under a URI, load it back, and return the loaded layer rows."""
    t = Tables(spark, tables_dir)
    model = production_model(t)
    uri = model_store.save_model(spark, model, f"{new_work_dir(spark, 'models')}/{model.version}",
                                 registered_at=model.meta.get("registered_at"))
    loaded = model_store.load_model(spark, uri)
    if loaded.version != model.version:
        raise RuntimeError("reloaded model differs from the saved one")
    return model_store.model_tables(spark, uri)[2].select("model_version", "layer", "out_index", "weights", "bias")
