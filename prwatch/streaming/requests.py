"""Streaming answers to score requests and windowed request statistics.

The model is loaded once per run on the driver and reaches the tasks as one
broadcast; every micro-batch reuses it. A request id logged twice is
answered once: the stream is de-duplicated on ``request_id`` in the state
store (copies have the same body, so the first to arrive is answered).

Windowed counts put a request where its earliest copy was received. The state
holds that time for each request id; when an earlier copy arrives, the request
leaves its former window and enters the new one. Each micro-batch writes the
changes it makes to the windows, and their sums are the counts, whatever the
order of arrival.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupStateTimeout

from prwatch.operators import serving
from prwatch.operators.model import Model
from prwatch.plans.requests import model_or_none
from prwatch.session import new_work_dir
from prwatch.sources.snapshots import exists
from prwatch.sources.tables import Tables
from prwatch.streaming.common import request_stream, run_available


def distinct_request_stream(stream: DataFrame) -> DataFrame:
    """The request stream with each request id kept once (state keyed by id)."""
    return stream.dropDuplicates(["request_id"])


def answer_stream(stream: DataFrame, model: Model | None) -> DataFrame:
    """Streaming answers: ``request_id, received_at, status, reconstruction_error, error``."""
    return serving.answer(distinct_request_stream(stream), model, keep=("request_id", "received_at"))


def score_requests_to_table(spark: SparkSession, requests_path: str, model: Model | None, out_dir: str,
                            max_files: int | None = None) -> DataFrame:
    """Append the answers of all requests available now to ``out_dir/answers`` and read them back."""
    answers = answer_stream(request_stream(spark, requests_path, max_files), model)
    answers = answers.withColumn("response", serving.response_json())
    writer = answers.writeStream.format("parquet").option("path", f"{out_dir}/answers").outputMode("append")
    run_available(writer, f"{out_dir}/checkpoints/answers")
    return spark.read.parquet(f"{out_dir}/answers")


def score_requests_stream(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Answer the request log as a stream; the final table equals the batch answers."""
    t = Tables(spark, tables_dir)
    out_dir = out_dir or new_work_dir(spark, "answer-stream")
    answered = score_requests_to_table(spark, t.path("score_requests"), model_or_none(t), out_dir)
    return answered.select("request_id", "status", "reconstruction_error", "error")


def earliest_copies(stream: DataFrame) -> DataFrame:
    """Changes to the set of distinct requests: ``received_at, outcome, change``.

    ``stream`` has request_id, received_at and outcome. A request enters with
    change 1. When an earlier copy arrives, the former entry is taken back with
    change -1. Of copies received at one time, the lowest outcome counts.
    """
    def settle(key, batches, state):
        before = state.get if state.exists else None
        rows = [row for batch in batches for row in zip(batch["at"].tolist(), batch["outcome"].tolist(), strict=True)]
        first = min(rows if before is None else [tuple(before), *rows])
        if before is None or first != tuple(before):
            state.update(first)
            changes = [(*first, 1)] if before is None else [(*first, 1), (*before, -1)]
            yield pd.DataFrame(changes, columns=["at", "outcome", "change"])

    return (stream.select("request_id", F.unix_micros("received_at").alias("at"), F.col("outcome").cast("int"))
            .groupBy("request_id")
            .applyInPandasWithState(settle, "at long, outcome int, change int", "at long, outcome int", "append",
                                    GroupStateTimeout.NoTimeout)
            .select(F.timestamp_micros("at").alias("received_at"), "outcome", "change"))


def count_by_window(spark: SparkSession, outcomes: DataFrame, window: str, out_dir: str) -> DataFrame:
    """Distinct requests per window of arrival and outcome, from all rows available now: ``start, outcome, requests``.

    A micro-batch that is repeated after a crash replaces what it wrote.
    """
    def write(batch: DataFrame, batch_id: int) -> None:
        (batch.groupBy(F.window("received_at", window).start.alias("start"), "outcome").agg(F.sum("change").alias("change"))
         .write.mode("overwrite").parquet(f"{out_dir}/changes/batch={batch_id}"))

    run_available(earliest_copies(outcomes).writeStream.outputMode("append").foreachBatch(write), f"{out_dir}/checkpoints/windows")
    schema = "start timestamp, outcome int, change long"
    changes = (spark.read.schema(schema).parquet(f"{out_dir}/changes") if exists(spark, f"{out_dir}/changes")
               else spark.createDataFrame([], schema))
    return changes.groupBy("start", "outcome").agg(F.sum("change").alias("requests")).where("requests > 0")


def request_status_per_minute_stream(spark: SparkSession, tables_dir: str, out_dir: str | None = None,
                                     max_files: int | None = None) -> DataFrame:
    """Per-minute counts of the distinct requests by response status."""
    t = Tables(spark, tables_dir)
    stream = request_stream(spark, t.path("score_requests"), max_files)
    statuses = serving.statuses(stream, model_or_none(t), keep=("request_id", "received_at")).withColumnRenamed("status", "outcome")
    return (count_by_window(spark, statuses, "1 minute", out_dir or new_work_dir(spark, "status-stream"))
            .select(F.col("start").alias("window_start"), F.col("outcome").alias("status"), "requests"))


def flag_rate_hourly_stream(spark: SparkSession, tables_dir: str, out_dir: str | None = None,
                            max_files: int | None = None) -> DataFrame:
    """Hourly share of the scored requests whose error exceeds the production threshold."""
    t = Tables(spark, tables_dir)
    model = model_or_none(t)
    answers = serving.answer(request_stream(spark, t.path("score_requests"), max_files), model, keep=("request_id", "received_at"))
    threshold = F.lit(model.threshold if model is not None else None).cast("double")
    scored = answers.filter(F.col("status") == serving.OK).withColumn("outcome", F.col("reconstruction_error") > threshold)
    flagged = F.coalesce(F.sum(F.when(F.col("outcome") == 1, F.col("requests"))), F.lit(0)).alias("flagged")
    return (count_by_window(spark, scored, "1 hour", out_dir or new_work_dir(spark, "flag-rate-stream"))
            .groupBy(F.col("start").alias("hour_start")).agg(F.sum("requests").alias("scored"), flagged)
            .withColumn("rate", F.col("flagged") / F.col("scored")))
