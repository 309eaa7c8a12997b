"""A detector version: network weights, vocabulary with idf, threshold and metadata.

Model tables hold one row per layer output (``layer, out_index, weights,
bias``) and one row per vocabulary term (``term, term_index, idf``). A
version is at most a few megabytes whatever the data size, because its
width is fixed by the vocabulary cap; ``load_version`` checks the size
before anything reaches the driver or a broadcast.
"""

from __future__ import annotations

from dataclasses import dataclass, field

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from prwatch.operators.network import HIDDEN_DIM, layer_sizes

# Most bytes of weights that a job loads on the driver and ships to its tasks.
MAX_MODEL_BYTES = 1 << 30
COUNT_WIDTH = 5


class ModelNotLoaded(RuntimeError):
    """No usable model: scoring answers 'No model loaded'."""


class ModelTooLarge(RuntimeError):
    """A model exists but exceeds the size that a job may broadcast; the job has to end, not answer."""


@dataclass
class Model:
    version: str
    input_dim: int
    hidden_dim: int
    params: list
    terms: list[str]
    idf: np.ndarray
    threshold: float | None = None
    preprocess_run_id: str | None = None
    stage: str | None = None
    meta: dict = field(default_factory=dict)

    @property
    def vocabulary_size(self) -> int:
        return len(self.terms)


def params_from_rows(rows, input_dim: int, hidden_dim: int) -> list:
    """Rebuild ``(W, b)`` pairs from (layer, out_index, weights, bias) rows."""
    sizes = layer_sizes(input_dim, hidden_dim)
    params = [(np.zeros((fo, fi)), np.zeros(fo)) for fi, fo in sizes]
    seen = [np.zeros(fo, dtype=bool) for _, fo in sizes]
    for layer, out_index, weights, bias in rows:
        w, b = params[layer - 1]
        if len(weights) != w.shape[1]:
            raise ModelNotLoaded(f"layer {layer} row {out_index} has {len(weights)} weights, expected {w.shape[1]}")
        w[out_index, :] = weights
        b[out_index] = bias
        seen[layer - 1][out_index] = True
    if not all(s.all() for s in seen):
        raise ModelNotLoaded("model layers are incomplete")
    return params


def layer_rows(params) -> list[tuple[int, int, list[float], float]]:
    return [(li + 1, o, w[o].tolist(), float(b[o])) for li, (w, b) in enumerate(params) for o in range(w.shape[0])]


def load_version(versions: DataFrame, terms: DataFrame, layers: DataFrame,
                 version: str | None = None, stage: str | None = "production",
                 max_bytes: int = MAX_MODEL_BYTES) -> Model:
    """Load one model version from its three tables, selected by name or stage.

    Raises :class:`ModelTooLarge` when its weights take more than ``max_bytes``.
    """
    sel = versions
    if version is not None:
        sel = sel.filter(F.col("model_version") == version)
    elif stage is not None:
        sel = sel.filter(F.col("stage") == stage)
    meta_rows = sel.orderBy(F.desc("registered_at")).limit(2).collect() if "registered_at" in sel.columns \
        else sel.limit(2).collect()
    if not meta_rows:
        raise ModelNotLoaded(f"no model version for {version or stage}")
    meta = meta_rows[0].asDict()
    name = meta["model_version"]
    input_dim, hidden_dim = int(meta["input_dim"]), int(meta.get("hidden_dim") or HIDDEN_DIM)
    if input_dim <= 0:
        raise ModelNotLoaded(f"model {name} has input_dim {input_dim}")
    size = 8 * sum((fi + 1) * fo for fi, fo in layer_sizes(input_dim, hidden_dim))
    if size > max_bytes:
        raise ModelTooLarge(f"model {name} has {size} bytes of weights, more than {max_bytes}")
    expected = sum(fo for _, fo in layer_sizes(input_dim, hidden_dim))
    mine = layers.filter(F.col("model_version") == name).select("layer", "out_index", "weights", "bias").dropDuplicates(["layer", "out_index"])
    vocab = terms.filter(F.col("model_version") == name).select("term", "term_index", "idf").dropDuplicates(["term_index"])
    # Both tables are bounded by input_dim, which was checked above.
    layer_list = mine.limit(expected + 1).collect()
    if len(layer_list) != expected:
        raise ModelNotLoaded(f"model {name} has {len(layer_list)} layer rows, expected {expected}")
    params = params_from_rows([(r[0], r[1], r[2], r[3]) for r in layer_list], input_dim, hidden_dim)
    vocab_rows = vocab.limit(input_dim - COUNT_WIDTH + 1).collect()
    if len(vocab_rows) > input_dim - COUNT_WIDTH:
        raise ModelNotLoaded(f"model {name} has more terms than its width allows")
    ordered = sorted(vocab_rows, key=lambda r: r["term_index"])
    if [r["term_index"] for r in ordered] != list(range(len(ordered))):
        raise ModelNotLoaded(f"model {name} has gaps in its term indices")
    return Model(
        version=name, input_dim=input_dim, hidden_dim=hidden_dim, params=params,
        terms=[r["term"] for r in ordered],
        idf=np.array([r["idf"] for r in ordered], dtype=np.float64),
        threshold=meta.get("threshold"), preprocess_run_id=meta.get("preprocess_run_id"),
        stage=meta.get("stage"), meta=meta,
    )


def vocabulary_frame(spark: SparkSession, model: Model) -> DataFrame:
    rows = [(model.version, t, i, float(w)) for i, (t, w) in enumerate(zip(model.terms, model.idf))]
    return spark.createDataFrame(rows, "model_version string, term string, term_index int, idf double")


def layers_frame(spark: SparkSession, model: Model) -> DataFrame:
    rows = [(model.version, *r) for r in layer_rows(model.params)]
    return spark.createDataFrame(rows, "model_version string, layer int, out_index int, weights array<double>, bias double")
