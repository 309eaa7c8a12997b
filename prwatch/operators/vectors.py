"""TF-IDF vectors and network passes over Arrow batches.

A PR's model input is five unscaled size counts followed by the TF-IDF
weights of its tokens over a fixed vocabulary: weight = occurrence count x
idf, divided by the L2 norm of the row's kept-term weights; tokens outside
the vocabulary are ignored and a row without kept terms has a zero text part.

Tokens are produced JVM-side (``regexp_extract_all``); the term lookup is
Arrow's vectorised hash lookup (``pyarrow.compute.index_in``) and the counts
and norms are NumPy reductions over the whole batch, so no Python code runs
per row or per token. The vocabulary and the weights are small and bounded
(see ``prwatch.operators.model``) and travel to the tasks as one broadcast.
Rows are scored in chunks of ``CHUNK_ROWS`` so a dense chunk stays small.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from prwatch.operators.model import COUNT_WIDTH, Model
from prwatch.operators.network import reconstruct, row_errors
from prwatch.schemas import COUNT_FIELDS

CHUNK_ROWS = 2048
# Outputs with one list of numbers per row.
LIST_OUTPUTS = ("code", "reconstruction", "error_shares")


def sparse_tfidf(tokens: pa.Array, term_set: pa.Array, idf: np.ndarray):
    """COO triples (row, term_index, weight) of a batch of token lists.

    Triples come out sorted by row, then term index; weights are L2-normalised
    per row over the kept terms.
    """
    if isinstance(tokens, pa.ChunkedArray):
        tokens = tokens.combine_chunks()
    n = len(tokens)
    size = len(term_set)
    lengths = pc.fill_null(pc.list_value_length(tokens), 0).to_numpy(zero_copy_only=False).astype(np.int64)
    flat = pc.list_flatten(tokens)
    idx = pc.fill_null(pc.index_in(flat, value_set=term_set), -1).to_numpy(zero_copy_only=False).astype(np.int64)
    rows = np.repeat(np.arange(n, dtype=np.int64), lengths)
    keep = idx >= 0
    keys, counts = np.unique(rows[keep] * size + idx[keep], return_counts=True)
    r = keys // max(size, 1)
    c = keys % max(size, 1)
    w = counts.astype(np.float64) * idf[c]
    norms = np.sqrt(np.bincount(r, weights=w * w, minlength=n))
    if len(w):
        w = w / norms[r]
    return r, c, w


def _counts_matrix(batch: pa.RecordBatch, names: Sequence[str]) -> np.ndarray:
    cols = []
    for name in names:
        arr = batch.column(batch.schema.get_field_index(name))
        cols.append(pc.fill_null(arr, 0).to_numpy(zero_copy_only=False).astype(np.float64))
    return np.stack(cols, axis=1) if cols else np.zeros((batch.num_rows, 0))


def _list_offsets(arr: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    lengths = pc.fill_null(pc.list_value_length(arr), 0).to_numpy(zero_copy_only=False).astype(np.int64)
    return lengths, np.repeat(np.arange(len(arr), dtype=np.int64), lengths)


def _dense_from_sparse(counts: np.ndarray, r, c, w, width: int, f32: bool) -> np.ndarray:
    x = np.zeros((counts.shape[0], width))
    x[:, :COUNT_WIDTH] = counts
    x[r, COUNT_WIDTH + c] = w
    if f32:
        x = x.astype(np.float32).astype(np.float64)
    return x


def _model_payload(model: Model):
    return {"terms": list(model.terms), "idf": model.idf, "params": model.params, "width": model.input_dim}


def _prepare(payload):
    return {**payload, "term_set": pa.array(payload["terms"], type=pa.string())}


def _out_fields(df: DataFrame, keep: Sequence[str]) -> list[T.StructField]:
    by_name = {f.name: f for f in df.schema.fields}
    return [by_name[c] for c in keep]


def tfidf_sparse(df: DataFrame, terms: Sequence[str], idf: np.ndarray, keep: Sequence[str],
                 tokens: str = "tokens") -> DataFrame:
    """Add ``term_index array<int>`` and ``weight array<double>`` (sorted by index)."""
    spark = df.sparkSession
    bc = spark.sparkContext.broadcast({"terms": list(terms), "idf": np.asarray(idf, dtype=np.float64)})
    keep = list(keep)
    schema = T.StructType(_out_fields(df, keep) + [
        T.StructField("term_index", T.ArrayType(T.IntegerType())),
        T.StructField("weight", T.ArrayType(T.DoubleType())),
    ])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        state = _prepare(bc.value)
        for batch in batches:
            r, c, w = sparse_tfidf(batch.column(batch.schema.get_field_index(tokens)), state["term_set"], state["idf"])
            offsets = np.concatenate([[0], np.cumsum(np.bincount(r, minlength=batch.num_rows))]).astype(np.int32)
            cols = [batch.column(batch.schema.get_field_index(k)) for k in keep]
            cols.append(pa.ListArray.from_arrays(pa.array(offsets), pa.array(c.astype(np.int32))))
            cols.append(pa.ListArray.from_arrays(pa.array(offsets), pa.array(w, type=pa.float64())))
            yield pa.RecordBatch.from_arrays(cols, schema=pa.schema([
                *[batch.schema.field(k) for k in keep],
                pa.field("term_index", pa.list_(pa.int32())),
                pa.field("weight", pa.list_(pa.float64())),
            ]))

    return df.select(*keep, tokens).mapInArrow(run, schema)


def _sparse_from_columns(batch: pa.RecordBatch, index_col: str, weight_col: str):
    idx_arr = batch.column(batch.schema.get_field_index(index_col))
    w_arr = batch.column(batch.schema.get_field_index(weight_col))
    _, rows = _list_offsets(idx_arr)
    c = pc.list_flatten(idx_arr).to_numpy(zero_copy_only=False).astype(np.int64)
    w = pc.list_flatten(w_arr).to_numpy(zero_copy_only=False).astype(np.float64)
    return rows, c, w


def dense_batch(batch: pa.RecordBatch, width: int, counts: Sequence[str] = COUNT_FIELDS,
                index_col: str = "term_index", weight_col: str = "weight", f32: bool = True) -> np.ndarray:
    """Dense input rows of a batch holding count columns and a sparse text part."""
    r, c, w = _sparse_from_columns(batch, index_col, weight_col)
    return _dense_from_sparse(_counts_matrix(batch, counts), r, c, w, width, f32)


def _score_schema(df: DataFrame, keep: Sequence[str], outputs: Sequence[str]) -> T.StructType:
    fields = _out_fields(df, keep)
    if "reconstruction_error" in outputs:
        fields.append(T.StructField("reconstruction_error", T.DoubleType()))
    fields += [T.StructField(name, T.ArrayType(T.DoubleType())) for name in LIST_OUTPUTS if name in outputs]
    return T.StructType(fields)


def _emit(batch: pa.RecordBatch, keep, outputs, params, x: np.ndarray, schema: pa.Schema) -> pa.RecordBatch:
    cols = [batch.column(batch.schema.get_field_index(k)) for k in keep]
    n = x.shape[0]
    lists = {}
    if set(LIST_OUTPUTS) & set(outputs):
        lists["code"], lists["reconstruction"] = reconstruct(params, x)
        squares = (lists["reconstruction"] - x) ** 2
        lists["error_shares"] = _error_shares(squares)
        if "reconstruction_error" in outputs:
            cols.append(pa.array(squares.sum(axis=1) / x.shape[1], type=pa.float64()))
    elif "reconstruction_error" in outputs:
        cols.append(pa.array(row_errors(params, x) if n else np.zeros(0), type=pa.float64()))
    cols += [_list_column(lists[name]) for name in LIST_OUTPUTS if name in outputs]
    return pa.RecordBatch.from_arrays(cols, schema=schema)


def _error_shares(squares: np.ndarray) -> np.ndarray:
    """Each count's share of a row's squared error, then that of all terms together (all 0 without any error)."""
    parts = np.column_stack([squares[:, :COUNT_WIDTH], squares[:, COUNT_WIDTH:].sum(axis=1)])
    total = parts.sum(axis=1, keepdims=True)
    return np.divide(parts, total, out=np.zeros_like(parts), where=total > 0)


def _list_column(rows: np.ndarray) -> pa.Array:
    offsets = np.arange(len(rows) + 1, dtype=np.int32) * rows.shape[1]
    return pa.ListArray.from_arrays(pa.array(offsets, type=pa.int32()), pa.array(rows.ravel(), type=pa.float64()))


def _chunks(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    for start in range(0, batch.num_rows, CHUNK_ROWS):
        yield batch.slice(start, CHUNK_ROWS)


def score_tokens(df: DataFrame, model: Model, keep: Sequence[str], tokens: str = "tokens",
                 counts: Sequence[str] = COUNT_FIELDS, outputs: Sequence[str] = ("reconstruction_error",),
                 f32: bool = False) -> DataFrame:
    """Vectorise rows from their tokens and counts with ``model``'s vocabulary, then run the network.

    One map-only pass: no shuffle, whatever the data size. ``outputs`` picks
    any of ``reconstruction_error``, ``code``, ``reconstruction`` and
    ``error_shares`` (the counts' shares of the error, then the text's).
    """
    spark = df.sparkSession
    bc = spark.sparkContext.broadcast(_model_payload(model))
    keep, outputs = list(keep), list(outputs)
    schema = _score_schema(df, keep, outputs)
    counts = list(counts)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        state = _prepare(bc.value)
        arrow_schema = None
        for big in batches:
            for batch in _chunks(big):
                r, c, w = sparse_tfidf(batch.column(batch.schema.get_field_index(tokens)), state["term_set"], state["idf"])
                x = _dense_from_sparse(_counts_matrix(batch, counts), r, c, w, state["width"], f32)
                out = _emit(batch, keep, outputs, state["params"], x,
                            arrow_schema or _arrow_schema(batch, keep, outputs))
                arrow_schema = out.schema
                yield out

    return df.select(*dict.fromkeys(keep + [tokens] + counts)).mapInArrow(run, schema)


def _arrow_schema(batch: pa.RecordBatch, keep, outputs) -> pa.Schema:
    fields = [batch.schema.field(k) for k in keep]
    if "reconstruction_error" in outputs:
        fields.append(pa.field("reconstruction_error", pa.float64()))
    fields += [pa.field(name, pa.list_(pa.float64())) for name in LIST_OUTPUTS if name in outputs]
    return pa.schema(fields)


def score_dense_lists(df: DataFrame, model: Model, keep: Sequence[str], features: str = "features",
                      f32: bool = True, outputs: Sequence[str] = ("reconstruction_error",)) -> DataFrame:
    """Run the network on rows whose ``features`` list already has the model's width.

    A null list gives null outputs, so bad rows need no plan of their own; lists
    of another width must be nulled before. Values are rounded to single
    precision first when ``f32`` is set, arithmetic stays double.
    """
    spark = df.sparkSession
    bc = spark.sparkContext.broadcast({"params": model.params, "width": model.input_dim})
    keep, outputs = list(keep), list(outputs)
    schema = _score_schema(df, keep, outputs)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        state = bc.value
        for big in batches:
            for batch in _chunks(big):
                arr = batch.column(batch.schema.get_field_index(features))
                flat = pc.list_flatten(arr).to_numpy(zero_copy_only=False).astype(np.float64)
                usable = pc.is_valid(arr)
                x = np.zeros((batch.num_rows, state["width"]))
                x[usable.to_numpy(zero_copy_only=False)] = flat.reshape(-1, state["width"])
                if f32:
                    x = x.astype(np.float32).astype(np.float64)
                schema_out = _arrow_schema(batch, keep, outputs)
                out = _emit(batch, keep, outputs, state["params"], x, schema_out)
                cols = [c if i < len(keep) else pc.if_else(usable, c, pa.scalar(None, c.type)) for i, c in enumerate(out.columns)]
                yield pa.RecordBatch.from_arrays(cols, schema=schema_out)

    return df.select(*dict.fromkeys(keep + [features])).mapInArrow(run, schema)


def score_sparse(df: DataFrame, model: Model, keep: Sequence[str], counts: Sequence[str] = COUNT_FIELDS,
                 f32: bool = True) -> DataFrame:
    """Run the network on rows already vectorised by :func:`tfidf_sparse`, without reading their texts again."""
    bc = df.sparkSession.sparkContext.broadcast({"params": model.params, "width": model.input_dim})
    keep, outputs = list(keep), ["reconstruction_error"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        state = bc.value
        for big in batches:
            for batch in _chunks(big):
                x = dense_batch(batch, state["width"], counts, f32=f32)
                yield _emit(batch, keep, outputs, state["params"], x, _arrow_schema(batch, keep, outputs))

    columns = dict.fromkeys([*keep, *counts, "term_index", "weight"])
    return df.select(*columns).mapInArrow(run, _score_schema(df, keep, outputs))


def _inputs(batch: pa.RecordBatch, state: dict, features: str | None, counts: Sequence[str]) -> np.ndarray:
    """Dense rows of a batch: its ``features`` lists in single precision if named, else vectors of its tokens."""
    if features:
        flat = pc.list_flatten(batch.column(features)).to_numpy(zero_copy_only=False)
        return flat.astype(np.float32).astype(np.float64).reshape(-1, state["width"])
    r, c, w = sparse_tfidf(batch.column("tokens"), state["term_set"], state["idf"])
    return _dense_from_sparse(_counts_matrix(batch, counts), r, c, w, state["width"], f32=False)


def _usable(batches: Iterator[pa.RecordBatch], features: str | None) -> Iterator[pa.RecordBatch]:
    """Chunks of the batches, without rows whose ``features`` list is null."""
    for big in batches:
        for batch in _chunks(big):
            yield batch.filter(pc.is_valid(batch.column(features))) if features else batch


def errors_by_model(df: DataFrame, models: Sequence[Model], keep: Sequence[str], features: str | None = None,
                    counts: Sequence[str] = COUNT_FIELDS) -> DataFrame:
    """``keep...`` and ``errors``: each row's reconstruction error under every one of ``models``, in one pass.

    Vectors are built from ``tokens`` and ``counts`` with each model's own
    vocabulary, or taken from the lists in ``features``; those must have the
    models' width, and rows whose list is null are left out.
    """
    bc = df.sparkSession.sparkContext.broadcast([_model_payload(m) for m in models])
    keep = list(keep)
    schema = T.StructType([*_out_fields(df, keep), T.StructField("errors", T.ArrayType(T.DoubleType()))])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        states = [_prepare(payload) for payload in bc.value]
        for batch in _usable(batches, features):
            errors = np.column_stack([row_errors(s["params"], _inputs(batch, s, features, counts)) for s in states])
            yield pa.RecordBatch.from_arrays([*(batch.column(k) for k in keep), _list_column(errors)], names=[*keep, "errors"])

    columns = [features] if features else ["tokens", *counts]
    return df.select(*dict.fromkeys([*keep, *columns])).mapInArrow(run, schema)


def position_moments(df: DataFrame, model: Model, features: str | None = None,
                     counts: Sequence[str] = COUNT_FIELDS) -> DataFrame:
    """``position, mean, std`` (population) of every vector position over all rows, zeros included.

    Rows are read as in :func:`errors_by_model`. Each task sends one row per
    position; without any vector the result is empty.
    """
    bc = df.sparkSession.sparkContext.broadcast(_model_payload(model))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        state = _prepare(bc.value)
        seen, mean, squares = 0, np.zeros(state["width"]), np.zeros(state["width"])
        for batch in _usable(batches, features):
            x = _inputs(batch, state, features, counts)
            if not len(x):
                continue
            centre, total = x.mean(axis=0), seen + len(x)
            squares += ((x - centre) ** 2).sum(axis=0) + (centre - mean) ** 2 * (seen * len(x) / total)
            mean += (centre - mean) * (len(x) / total)
            seen = total
        if seen:
            yield pa.RecordBatch.from_pydict({"position": pa.array(np.arange(len(mean), dtype=np.int32)),
                                              "n": pa.array(np.full(len(mean), seen)), "mean": mean, "squares": squares})

    columns = [features] if features else ["tokens", *counts]
    parts = df.select(*columns).mapInArrow(run, "position int, n long, mean double, squares double")
    same = Window.partitionBy("position")
    parts = parts.withColumn("centre", F.sum(F.col("n") * F.col("mean")).over(same) / F.sum("n").over(same))
    spread = F.col("squares") + F.col("n") * (F.col("mean") - F.col("centre")) ** 2
    return parts.groupBy("position").agg(F.first("centre").alias("mean"), F.sqrt(F.sum(spread) / F.sum("n")).alias("std"))
