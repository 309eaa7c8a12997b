"""Distributed full-batch training of the autoencoder.

Every epoch is exactly one Adam step over the whole data set. The weights
go to the executors as a broadcast; each task streams its Arrow batches
through the backward pass and emits one partial sum (squared error, row
count, gradient); the partials are combined with a tree reduce, and the
driver divides by N*d once and applies the Adam update. Summing partial
gradients is the same algorithm as one full-batch step, not an
approximation, so the result does not depend on the partitioning beyond
floating-point summation order. A partial is one vector of the parameter
count (about 1 MB), whatever the data size.

The state after every epoch (weights, both Adam moments, step count and
the loss history) can be saved to a folder, and a stopped run restarts
from the last saved epoch with the same result as an uninterrupted run.
"""

from __future__ import annotations

import json
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession

from prwatch.operators.network import (
    HIDDEN_DIM, AdamState, adam_step, flatten_params, gradient_sums, init_params, parameter_count,
    unflatten_params,
)
from prwatch.operators.vectors import CHUNK_ROWS, dense_batch
from prwatch.schemas import COUNT_FIELDS
from prwatch.sources.snapshots import exists, list_names, read_marker, write_marker

EPOCHS = 10
LEARNING_RATE = 1e-3


@dataclass
class TrainingState:
    input_dim: int
    hidden_dim: int
    theta: np.ndarray
    adam: AdamState
    losses: list[float] = field(default_factory=list)

    @property
    def epoch(self) -> int:
        return len(self.losses)

    def params(self):
        return unflatten_params(self.theta, self.input_dim, self.hidden_dim)


def initial_state(input_dim: int, hidden_dim: int = HIDDEN_DIM, seed: int = 0) -> TrainingState:
    theta = flatten_params(init_params(input_dim, hidden_dim, seed))
    return TrainingState(input_dim, hidden_dim, theta, AdamState.zeros(len(theta)))


def _partial_sums(vectors: DataFrame, state: TrainingState) -> tuple[float, int, np.ndarray]:
    """Squared-error sum, row count and gradient sum over all rows."""
    spark = vectors.sparkSession
    bc = spark.sparkContext.broadcast({"theta": state.theta, "d": state.input_dim, "h": state.hidden_dim})
    size = parameter_count(state.input_dim, state.hidden_dim)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        value = bc.value
        params = unflatten_params(value["theta"], value["d"], value["h"])
        sse, rows, grad = 0.0, 0, np.zeros(size)
        for big in batches:
            for start in range(0, big.num_rows, CHUNK_ROWS):
                batch = big.slice(start, CHUNK_ROWS)
                x = dense_batch(batch, value["d"], f32=True)
                s, g = gradient_sums(params, x)
                sse += s
                rows += batch.num_rows
                grad += g
        yield pa.RecordBatch.from_pydict({
            "sse": [sse], "rows": [rows], "grad": [grad.tobytes()],
        }, schema=pa.schema([("sse", pa.float64()), ("rows", pa.int64()), ("grad", pa.binary())]))

    partials = vectors.mapInArrow(run, "sse double, rows bigint, grad binary")
    combined = (partials.rdd
                .map(lambda r: (r["sse"], r["rows"], np.frombuffer(r["grad"], dtype=np.float64)))
                .treeReduce(lambda a, b: (a[0] + b[0], a[1] + b[1], a[2] + b[2]), depth=2))
    bc.unpersist()
    return combined


def train_epochs(vectors: DataFrame, state: TrainingState, epochs: int = EPOCHS, lr: float = LEARNING_RATE,
                 state_dir: str | None = None, stop_after: int | None = None) -> TrainingState:
    """Run epochs until ``epochs`` losses are recorded (or ``stop_after`` is reached).

    ``vectors`` holds the five count columns and ``term_index``/``weight``
    lists; it is persisted for the duration, since every epoch reads it.
    When ``state_dir`` is given, the state is saved after every epoch.
    """
    cached = vectors.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        while state.epoch < epochs and (stop_after is None or state.epoch < stop_after):
            sse, rows, grad = _partial_sums(cached, state)
            if rows == 0:
                raise ValueError("no training rows")
            scale = 1.0 / (rows * state.input_dim)
            state.losses.append(sse * scale)
            state.theta, state.adam = adam_step(state.theta, grad * scale, state.adam, lr=lr)
            if state_dir:
                save_state(cached.sparkSession, state, state_dir)
    finally:
        cached.unpersist()
    return state


def training_vectors(sparse: DataFrame) -> DataFrame:
    """The columns a training pass reads: counts plus the sparse text part."""
    return sparse.select(*COUNT_FIELDS, "term_index", "weight")


def save_state(spark: SparkSession, state: TrainingState, state_dir: str) -> str:
    """Save the state after its last epoch as ``<state_dir>/epoch=<k>/`` and mark it done."""
    path = f"{state_dir.rstrip('/')}/epoch={state.epoch:04d}"
    rows = [("theta", state.theta.tolist()), ("m", state.adam.m.tolist()), ("v", state.adam.v.tolist())]
    spark.createDataFrame(rows, "name string, values array<double>").coalesce(1).write.mode("overwrite").parquet(path)
    meta = {"input_dim": state.input_dim, "hidden_dim": state.hidden_dim, "step": state.adam.step,
            "losses": state.losses}
    write_marker(spark, path, "STATE.json", json.dumps(meta))
    return path


def load_latest_state(spark: SparkSession, state_dir: str) -> TrainingState | None:
    """The newest completely saved state under ``state_dir``, or None."""
    epochs = sorted(n for n in list_names(spark, state_dir) if n.startswith("epoch="))
    for name in reversed(epochs):
        path = f"{state_dir.rstrip('/')}/{name}"
        if not exists(spark, f"{path}/STATE.json"):
            continue
        meta = json.loads(read_marker(spark, f"{path}/STATE.json"))
        arrays = {r["name"]: np.array(r["values"], dtype=np.float64) for r in spark.read.option("pathGlobFilter", "*.parquet").parquet(path).collect()}
        return TrainingState(meta["input_dim"], meta["hidden_dim"], arrays["theta"],
                             AdamState(arrays["m"], arrays["v"], int(meta["step"])), list(meta["losses"]))
    return None
