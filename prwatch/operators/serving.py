"""Answers to score requests: status, reconstruction error or error message.

The checks run in the service's order: no model loaded (500), malformed
JSON (400), not an object (500), ``features`` not a list (400), a missing
or bad feature vector (500), a width other than the model's input_dim
(500); otherwise 200 with the reconstruction error of the vector taken in
single precision. Each failure is a value in a column, so no payload can
fail the job, and the same plan serves batch and streaming inputs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from prwatch.functions.requests import INVALID_VECTOR, NO_MODEL, parse_requests
from prwatch.operators.model import Model
from prwatch.operators.vectors import score_dense_lists

OK = 200


def checked_requests(requests: DataFrame, model: Model) -> DataFrame:
    """Parsed requests with the width check: ``status`` null means the vector is usable."""
    parsed = parse_requests(requests)
    wrong_width = F.col("status").isNull() & (F.size("features") != model.input_dim)
    return parsed.withColumns({
        "status": F.when(wrong_width, F.lit(500)).otherwise(F.col("status")),
        "error": F.when(wrong_width, F.lit(INVALID_VECTOR))
                  .when(F.col("status").isNotNull(), F.col("parse_status")),
    })


def _no_model(requests: DataFrame, keep: list[str]) -> DataFrame:
    return requests.select(*keep, F.lit(500).alias("status"),
                           F.lit(None).cast("double").alias("reconstruction_error"),
                           F.lit(NO_MODEL).alias("error"))


def statuses(requests: DataFrame, model: Model | None, keep: tuple[str, ...] = ("request_id",)) -> DataFrame:
    """``keep..., status`` per request, without running the network."""
    keep = list(keep)
    if model is None:
        return _no_model(requests, keep).select(*keep, "status")
    checked = checked_requests(requests, model)
    return checked.select(*keep, F.coalesce(F.col("status"), F.lit(OK)).cast("int").alias("status"))


def answer(requests: DataFrame, model: Model | None, keep: tuple[str, ...] = ("request_id",)) -> DataFrame:
    """``keep..., status, reconstruction_error, error`` per request row."""
    keep = list(keep)
    if model is None:
        return _no_model(requests, keep)
    checked = checked_requests(requests, model)
    usable = checked.withColumn("features", F.when(F.col("status").isNull(), F.col("features")))
    scored = score_dense_lists(usable, model, keep=[*keep, "status", "error"])
    return scored.select(*keep, F.coalesce("status", F.lit(OK)).cast("int").alias("status"), "reconstruction_error", "error")


def response_json() -> F.Column:
    """The response body: ``{"reconstruction_error": x}`` or ``{"error": message}``."""
    return F.when(F.col("status") == OK, F.to_json(F.struct("reconstruction_error"))) \
        .otherwise(F.to_json(F.struct("error")))
