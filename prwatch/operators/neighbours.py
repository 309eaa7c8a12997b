"""Nearest neighbours of sparse unit vectors by cosine similarity.

Candidates are dealt to cells, each around one of them picked at random, and a
query is compared exactly with the candidates of the cells nearest to it. The
number of cells grows with the square root of the candidates, so a query meets
a shrinking share of them. Cells that hold more rows than a task should take
are cut into blocks on both sides, and every pair of blocks is a group of its own.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

CELLS_PER_ROOT = 2
#: With 1,000 terms, the centres of this many cells take 32 MB in every task.
MAX_CELLS = 4096
PROBES = 24
BLOCK_ROWS = 4096
ROWS_AT_ONCE = 512
DIGITS = 12

PAIRS_DDL = "doc_oid string, neighbour_oid string, neighbour_pr_id long, similarity double"


def dense(rows: pa.Table | pa.RecordBatch, width: int) -> np.ndarray:
    """The vectors in ``term_index`` and ``weight`` as a matrix."""
    x = np.zeros((rows.num_rows, width))
    for i, (at, weight) in enumerate(zip(rows["term_index"], rows["weight"], strict=True)):
        x[i, at.values.to_numpy()] = weight.values.to_numpy()
    return x


def _with_cells(vectors: DataFrame, centres, width: int, n: int) -> DataFrame:
    """One row per vector and each of the ``n`` cells whose centres are nearest to it."""
    def assign(batches):
        for big in batches:
            for start in range(0, big.num_rows, ROWS_AT_ONCE):
                batch = big.slice(start, ROWS_AT_ONCE)
                nearest = np.argsort(-(dense(batch, width) @ centres.value.T), axis=1, kind="stable")[:, :n]
                rows = batch.take(pa.array(np.repeat(np.arange(batch.num_rows), nearest.shape[1])))
                yield rows.append_column("cell", pa.array(nearest.ravel().astype(np.int32)))

    columns = vectors.select("doc_oid", "pr_id", "term_index", "weight")
    return columns.mapInArrow(assign, "doc_oid string, pr_id long, term_index array<int>, weight array<double>, cell int")


def _closest(queries: pa.Table, candidates: pa.Table, width: int, k: int) -> pa.Table:
    """The ``k`` most similar candidates of each query, with another ``pr_id``; ties by ``doc_oid``."""
    candidates = candidates.sort_by("doc_oid")
    y, y_pr = dense(candidates, width), candidates["pr_id"].to_numpy()
    found = []
    for start in range(0, queries.num_rows if len(y) else 0, ROWS_AT_ONCE):
        part = queries.slice(start, ROWS_AT_ONCE)
        similarity = np.round(dense(part, width) @ y.T, DIGITS)
        similarity[part["pr_id"].to_numpy()[:, None] == y_pr] = 0
        least = np.partition(similarity, -k, axis=1)[:, -k] if len(y) > k else np.zeros(len(similarity))
        row, column = np.nonzero((similarity > 0) & (similarity >= least[:, None]))
        order = np.lexsort((column, -similarity[row, column], row))
        row, column = row[order], column[order]
        first = np.searchsorted(row, row)
        best = np.arange(len(row)) - first < k
        found.append((row[best] + start, column[best], similarity[row[best], column[best]]))
    row, column, similarity = (np.concatenate(c) for c in zip(*found, strict=True)) if found else (np.zeros(0, int),) * 3
    return pa.table({"doc_oid": queries["doc_oid"].take(pa.array(row)), "neighbour_oid": candidates["doc_oid"].take(pa.array(column)),
                     "neighbour_pr_id": candidates["pr_id"].take(pa.array(column)), "similarity": pa.array(similarity, pa.float64())})


def most_similar(queries: DataFrame, candidates: DataFrame, width: int, k: int, probes: int = PROBES,
                 block_rows: int = BLOCK_ROWS, seed: int = 42) -> DataFrame:
    """``doc_oid, rank, neighbour_oid, neighbour_pr_id, similarity``: the ``k`` nearest candidates of each query.

    Both tables hold ``doc_oid``, ``pr_id`` and unit vectors of ``width``
    positions in ``term_index`` and ``weight``. Similarities are exact and
    above 0, but a neighbour in none of the ``probes`` nearest cells is missed;
    up to ``probes`` cells, nothing is. Vectors without any term have no neighbours.
    """
    spark = queries.sparkSession
    queries, candidates = (df.filter(F.size("term_index") > 0) for df in (queries, candidates))
    n_cells = min(MAX_CELLS, math.ceil(CELLS_PER_ROOT * math.sqrt(candidates.count())))
    picked = candidates.select("term_index", "weight").orderBy(F.xxhash64("doc_oid", F.lit(seed)), "doc_oid").limit(n_cells)
    centres = spark.sparkContext.broadcast(dense(picked.toArrow(), width))
    near = _with_cells(queries, centres, width, probes)
    held = _with_cells(candidates, centres, width, 1)

    blocks = lambda df, name: df.groupBy("cell").agg(F.ceil(F.count(F.lit(1)) / block_rows).cast("int").alias(name))
    # At most one row per cell, and cells are bounded.
    sizes = F.broadcast(blocks(near, "query_blocks").join(blocks(held, "blocks"), "cell"))
    own = lambda n: F.pmod(F.xxhash64("doc_oid"), F.col(n)).cast("int")
    every = lambda n: F.explode(F.sequence(F.lit(0), F.col(n) - 1))
    columns = ["cell", "doc_oid", "pr_id", "term_index", "weight"]
    near = near.join(sizes, "cell").select(*columns, own("query_blocks").alias("query_block"), every("blocks").alias("block"))
    held = held.join(sizes, "cell").select(*columns, own("blocks").alias("block"), every("query_blocks").alias("query_block"))

    group = ["cell", "block", "query_block"]
    pairs = near.groupBy(*group).cogroup(held.groupBy(*group)).applyInArrow(
        lambda left, right: _closest(left, right, width, k), PAIRS_DDL)
    order = Window.partitionBy("doc_oid").orderBy(F.desc("similarity"), "neighbour_oid")
    return (pairs.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k)
            .select("doc_oid", "rank", "neighbour_oid", "neighbour_pr_id", "similarity"))
