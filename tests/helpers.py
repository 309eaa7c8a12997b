"""Comparison helpers: Spark results against DuckDB statements as multisets of rows."""

from __future__ import annotations

import datetime as dt
import math
import os
from collections import Counter

import duckdb
import numpy as np
import pandas as pd
import regex

TABLES = ("repositories", "pr_raw", "pr_store", "score_requests", "model_versions", "model_terms",
          "model_layers")


def duck(tables_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        path = os.path.join(tables_dir, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def norm(value, digits: int = 9):
    if value is None:
        return None
    if isinstance(value, float):
        return None if math.isnan(value) else round(value, digits)
    if isinstance(value, dt.datetime):
        if value.tzinfo is not None:
            value = value.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return value
    if isinstance(value, dict):
        return tuple(norm(v, digits) for v in value.values())
    if isinstance(value, (list, tuple)):
        return tuple(norm(v, digits) for v in value)
    return value


def spark_rows(df, digits: int = 9) -> Counter:
    return Counter(tuple(norm(v, digits) for v in row) for row in df.collect())


def duck_rows(con, sql: str, digits: int = 9) -> Counter:
    return Counter(tuple(norm(v, digits) for v in row) for row in con.execute(sql).fetchall())


def assert_same_rows(got: Counter, want: Counter) -> None:
    missing = want - got
    extra = got - want
    assert not missing and not extra, (
        f"{sum(missing.values())} rows missing, {sum(extra.values())} unexpected; "
        f"missing e.g. {list(missing)[:3]}, unexpected e.g. {list(extra)[:3]}")


def model_arrays(tables_dir: str, stage: str = "production"):
    """Vocabulary index, idf and layer weights of the model in ``stage``, read with pandas."""
    versions = pd.read_parquet(os.path.join(tables_dir, "model_versions.parquet"))
    version = versions.loc[versions["stage"] == stage, "model_version"].iloc[0]
    terms = pd.read_parquet(os.path.join(tables_dir, "model_terms.parquet"))
    terms = terms[terms["model_version"] == version].sort_values("term_index")
    layers = pd.read_parquet(os.path.join(tables_dir, "model_layers.parquet"))
    layers = layers[layers["model_version"] == version]
    params = []
    for layer in (1, 2, 3, 4):
        rows = layers[layers["layer"] == layer].sort_values("out_index")
        params.append((np.stack([np.asarray(w, dtype=np.float64) for w in rows["weights"]]),
                       rows["bias"].to_numpy(dtype=np.float64)))
    return dict(zip(terms["term"], terms["term_index"])), terms["idf"].to_numpy(), params


def python_tokens(title, body, labels, association) -> list[str]:
    """Word tokens of a stored PR by the rule in plain Python: lower-case, runs of 2+ letters/digits/_."""
    names = " ".join(x for x in (labels if labels is not None else []) if x is not None)
    joined = " ".join([title or "", body or "", names, association or ""])
    return regex.findall(r"[\p{L}\p{N}_]{2,}", joined.lower())


COUNTS = ("additions", "deletions", "changed_files", "assignees_count", "commits_count")


def numpy_vectors(prs: pd.DataFrame, tables_dir: str, stage: str = "production") -> np.ndarray:
    """The model input of each PR, computed one PR at a time."""
    index, idf, _ = model_arrays(tables_dir, stage)
    x = np.zeros((len(prs), len(COUNTS) + len(idf)))
    for i, row in enumerate(prs.itertuples(index=False)):
        x[i, :5] = [0 if pd.isna(getattr(row, c)) else getattr(row, c) for c in COUNTS]
        tf = np.zeros(len(idf))
        for tok in python_tokens(row.title, row.body, row.labels, row.author_association):
            if tok in index:
                tf[index[tok]] += 1
        w = tf * idf
        norm = np.sqrt((w * w).sum())
        if norm > 0:
            x[i, 5:] = w / norm
    return x


def numpy_squares(prs: pd.DataFrame, tables_dir: str, stage: str = "production") -> np.ndarray:
    """Squared differences between each PR's vector and its reconstruction."""
    x = h = numpy_vectors(prs, tables_dir, stage)
    for i, (w, b) in enumerate(model_arrays(tables_dir, stage)[2]):
        h = h @ w.T + b
        if i < 3:
            h = np.maximum(h, 0.0)
    return (h - x) ** 2


def numpy_errors(prs: pd.DataFrame, tables_dir: str, stage: str = "production") -> pd.Series:
    return pd.Series(numpy_squares(prs, tables_dir, stage).mean(axis=1), index=prs.index)


def threshold_of(tables_dir: str, stage: str = "production") -> float:
    versions = pd.read_parquet(os.path.join(tables_dir, "model_versions.parquet")).set_index("stage")
    return float(versions.loc[stage, "threshold"])
