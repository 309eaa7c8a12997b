"""Batch jobs over the score-request log: parse, answer, count and compare models.

Each request id is answered once: rows equal in ``request_id`` are copies of
one request, so an aggregate (combined map-side) keeps one row per id
before any parsing or scoring. The model is loaded once per job on the
driver from its bounded tables and shipped to the tasks as one broadcast.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from prwatch.functions.records import instant_to_utc_ntz
from prwatch.functions.requests import parse_requests
from prwatch.operators import serving
from prwatch.operators.model import Model, ModelNotLoaded, load_version
from prwatch.operators.vectors import errors_by_model
from prwatch.session import new_work_dir
from prwatch.sources import model_store
from prwatch.sources.tables import Tables


def model_or_none(t: Tables, stage: str = "production") -> Model | None:
    """The model of ``stage``, or None when it or its tables cannot be loaded (answers then say so)."""
    try:
        return load_version(t.model_versions(), t.model_terms(), t.model_layers(), stage=stage)
    except (ModelNotLoaded, AnalysisException):
        return None


def first_requests(requests: DataFrame) -> DataFrame:
    """One row per request id: the payload and arrival time of its earliest row."""
    first = F.min_by(F.struct("received_at", "payload"), F.col("received_at")).alias("_r")
    return requests.groupBy("request_id").agg(first).select("request_id", "_r.received_at", "_r.payload")


def request_parse(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each distinct request classified as usable (``ok``) or one of the service errors."""
    parsed = parse_requests(first_requests(Tables(spark, tables_dir).score_requests()))
    return parsed.select("request_id", "parse_status", F.col("status").cast("int"), "features")


def answers(t: Tables, keep: tuple[str, ...] = ("request_id",)) -> DataFrame:
    """Service answers of every distinct request under the production model."""
    return serving.answer(first_requests(t.score_requests()), model_or_none(t), keep=keep)


def score_requests_batch(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Answer every logged request; the answers and their JSON bodies are written as one table."""
    answered = answers(Tables(spark, tables_dir)).withColumn("response", serving.response_json())
    out = out_dir or f"{new_work_dir(spark, 'answers')}/answers"
    answered.write.mode("overwrite").parquet(out)
    return spark.read.parquet(out).select("request_id", "status", "reconstruction_error", "error")


def answers_as_of(spark: SparkSession, tables_dir: str, out_dir: str) -> DataFrame:
    """Each distinct request answered by the newest model version registered when it arrived.

    The registry's times and names become a literal list, of which a request
    takes the last entry before it; ties go to the name that sorts last. The
    requests are written under ``out_dir`` by version, so each model is loaded
    once and reads its own requests only. Requests before the first version are
    answered as with no model.
    """
    t = Tables(spark, tables_dir)
    known = [F.struct(F.lit(at).alias("at"), F.lit(name).alias("name")) for at, name in
             t.model_versions().select(F.unix_micros("registered_at"), "model_version").distinct().collect()]
    newest = (F.array_max(F.filter(F.array(*known), lambda v: v["at"] <= F.unix_micros("received_at")))["name"]
              if known else F.lit(None).cast("string"))
    assigned = first_requests(t.score_requests()).withColumn("model_version", newest)
    assigned.write.partitionBy("model_version").parquet(f"{out_dir}/requests")
    assigned = spark.read.schema(assigned.schema).parquet(f"{out_dir}/requests")
    answered = serving.answer(assigned.where("model_version is null"), None, keep=("request_id", "model_version"))
    answered = answered.withColumn("prediction", F.lit(None).cast("int"))
    for name, in assigned.where("model_version is not null").select("model_version").distinct().collect():
        model = load_version(t.model_versions(), t.model_terms(), t.model_layers(), version=name)
        own = serving.answer(assigned.where(F.col("model_version") == name), model, keep=("request_id", "model_version"))
        flag = F.when(F.col("status") == serving.OK, (F.col("reconstruction_error") > model.threshold).cast("int"))
        answered = answered.union(own.withColumn("prediction", flag))
    return answered.select("request_id", "model_version", "status", "reconstruction_error", "error", "prediction")


def score_requests_as_of(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Answer the request log with the models of its time."""
    return answers_as_of(spark, tables_dir, new_work_dir(spark, "answers-as-of"))


def serve_from_model_uri(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Answer the log with a model loaded from a URI, and from a URI where none was saved.

    This is how the scoring service starts. Without a model every request gets
    status 500 and ``No model loaded``; the job itself goes on.
    """
    t = Tables(spark, tables_dir)
    root = new_work_dir(spark, "served-models")
    saved = load_version(t.model_versions(), t.model_terms(), t.model_layers())
    model_store.save_model(spark, saved, f"{root}/saved")
    requests = first_requests(t.score_requests())
    saved_answers, missing_answers = (
        serving.answer(requests, model_store.try_load_model(spark, f"{root}/{source}"))
        .select(F.lit(source).alias("source"), "request_id", "status", "reconstruction_error", "error")
        for source in ("saved", "missing"))
    return saved_answers.union(missing_answers)


def served_vectors(t: Tables, model: Model) -> DataFrame:
    """``request_id, features`` of every distinct request; the list is null where the service answers with an error."""
    checked = serving.checked_requests(first_requests(t.score_requests()), model)
    return checked.select("request_id", F.when(F.col("status").isNull(), F.col("features")).alias("features"))


def request_statuses(t: Tables) -> DataFrame:
    """``request_id, received_at, status`` of every distinct request.

    The status needs only the parse and the width check, not the network,
    so it is computed without scoring.
    """
    model = model_or_none(t)
    return serving.statuses(first_requests(t.score_requests()), model, keep=("request_id", "received_at"))


def request_status_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct requests per UTC day of arrival and response status."""
    statuses = request_statuses(Tables(spark, tables_dir))
    day = F.to_date(instant_to_utc_ntz(F.col("received_at"))).alias("day")
    return statuses.groupBy(day, "status").agg(F.count(F.lit(1)).cast("bigint").alias("requests"))


def duplicate_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Request ids the log holds more than once, with copies and payload agreement."""
    grouped = Tables(spark, tables_dir).score_requests().groupBy("request_id").agg(
        F.count(F.lit(1)).cast("bigint").alias("copies"),
        F.min("received_at").alias("first_received_at"),
        F.count_distinct(F.encode("payload", "UTF-8")).alias("_payloads"),
    )
    return grouped.filter(F.col("copies") >= 2).select(
        "request_id", "copies", "first_received_at", (F.col("_payloads") == 1).alias("same_payload"))


def model_version_compare(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Errors and flags of the production and staging models on every valid request."""
    t = Tables(spark, tables_dir)
    production, staging = model_or_none(t, "production"), model_or_none(t, "staging")
    if production is None or staging is None:
        raise ModelNotLoaded("both a production and a staging model are needed for a comparison")
    if staging.input_dim != production.input_dim:
        raise ModelNotLoaded("the production and staging models have different input widths")
    both = errors_by_model(served_vectors(t, production), [production, staging], ["request_id"], features="features")
    named = both.select("request_id", F.col("errors")[0].alias("error_production"), F.col("errors")[1].alias("error_staging"))
    return named.withColumns({
        "flag_production": (F.col("error_production") > F.lit(production.threshold)).cast("int"),
        "flag_staging": (F.col("error_staging") > F.lit(staging.threshold)).cast("int")})


# Reference SQL ------------------------------------------------------------------------------
# A DuckDB statement over views named after the input tables, stating what the
# job of the same name returns, so the two can be checked against each other.

DUPLICATE_REQUESTS_SQL = """
SELECT request_id, count(*) AS copies, min(received_at) AS first_received_at,
       count(DISTINCT payload) <= 1 AND (count(payload) = 0 OR count(payload) = count(*)) AS same_payload
FROM score_requests GROUP BY request_id HAVING count(*) >= 2
"""
