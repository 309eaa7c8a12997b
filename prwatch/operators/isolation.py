"""Isolation forest: unusual rows are soon alone when a table is split at random.

Trees are grown in parallel, each on a few hundred rows that it draws from one
bounded random pool. All rows then run through all trees, which are small enough
to be sent to every task.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

TREES = 100
DRAWN = 256
DEPTH = 8
NODES_DDL = "tree int, feature int, split double, right int, path double"


def usual_depth(rows: int) -> float:
    """Mean depth at which a search among so many rows ends without a hit."""
    return 2 * float((1 / np.arange(1, rows)).sum()) - 2 * (rows - 1) / rows if rows > 1 else 0.0


def grow(x: np.ndarray, rng: np.random.Generator, depth: int = DEPTH) -> list[tuple[int, float, int, float]]:
    """Nodes in pre-order: feature (-1 for a leaf), split, place of the right child and, for a leaf, the length of its path.

    A row goes left, to the next node, if its value is at most the split.
    """
    nodes: list[tuple[int, float, int, float]] = []

    def add(rows: np.ndarray, level: int) -> None:
        low, high = (rows.min(axis=0), rows.max(axis=0)) if len(rows) else (np.zeros(0),) * 2
        varying = np.flatnonzero(high > low)
        if level == depth or not len(varying):
            nodes.append((-1, 0.0, 0, level + usual_depth(len(rows))))
            return
        feature = int(rng.choice(varying))
        split = float(rng.uniform(low[feature], high[feature]))
        place = len(nodes)
        nodes.append((feature, split, 0, 0.0))
        add(rows[rows[:, feature] <= split], level + 1)
        nodes[place] = (feature, split, len(nodes), 0.0)
        add(rows[rows[:, feature] > split], level + 1)

    add(x, 0)
    return nodes


def grow_forest(rows: DataFrame, key: str, features: Sequence[str], trees: int = TREES, drawn: int = DRAWN,
                seed: int = 0) -> tuple[list[np.ndarray], int]:
    """The trees' nodes and how many rows each was grown on.

    The pool has the rows with the smallest hashes of their key, as many as all
    trees draw together, so it does not depend on the partitioning.
    """
    spark = rows.sparkSession
    columns = [F.col(f).cast("double") for f in features]
    pool = rows.select(*columns).orderBy(F.xxhash64(key, F.lit(seed)), key, *features).limit(trees * drawn).toArrow()
    pool = np.column_stack([c.to_numpy() for c in pool.columns])
    size = min(drawn, len(pool))
    shared = spark.sparkContext.broadcast(pool)

    def grow_some(batches):
        for batch in batches:
            for tree in batch.column(0).to_pylist():
                rng = np.random.default_rng([seed, tree])
                nodes = grow(shared.value[rng.choice(len(shared.value), size, replace=False)], rng)
                yield pa.record_batch([pa.array([tree] * len(nodes), pa.int32()), *(
                    pa.array([n[i] for n in nodes], kind) for i, kind in enumerate((pa.int32(), pa.float64(), pa.int32(), pa.float64())))],
                    names=["tree", "feature", "split", "right", "path"])

    found: dict[int, list[tuple]] = {}
    for tree, *node in spark.range(trees).mapInArrow(grow_some, NODES_DDL).collect():
        found.setdefault(tree, []).append(tuple(node))
    return [np.array(found[t], [("feature", int), ("split", float), ("right", int), ("path", float)]) for t in sorted(found)], size


def path_lengths(x: np.ndarray, forest: list[np.ndarray], depth: int = DEPTH) -> np.ndarray:
    """Mean length of each row's paths through the trees."""
    total, rows = np.zeros(len(x)), np.arange(len(x))
    for nodes in forest:
        at = np.zeros(len(x), int)
        for _ in range(depth):
            feature = nodes["feature"][at]
            left = x[rows, feature] <= nodes["split"][at]
            at = np.where(feature < 0, at, np.where(left, at + 1, nodes["right"][at]))
        total += nodes["path"][at]
    return total / max(len(forest), 1)


def with_isolation(rows: DataFrame, key: str, features: Sequence[str], seed: int = 0, trees: int = TREES, drawn: int = DRAWN) -> DataFrame:
    """``rows`` with ``isolation_score``, between 0 and 1 and higher for unusual ones; equal features give equal scores."""
    if rows.isEmpty():
        return rows.withColumn("isolation_score", F.lit(None).cast("double"))
    forest, size = grow_forest(rows, key, features, trees, drawn, seed)
    shared, usual = rows.sparkSession.sparkContext.broadcast(forest), usual_depth(size)

    def score(*columns: pa.Array) -> pa.Array:
        x = np.column_stack([c.to_numpy(zero_copy_only=False) for c in columns])
        return pa.array(2.0 ** (-path_lengths(x, shared.value) / usual) if usual else np.full(len(x), 0.5))

    return rows.withColumn("isolation_score", F.arrow_udf(score, "double")(*(F.col(f).cast("double") for f in features)))
