"""Confidence intervals of F1 and ROC AUC by redrawing the documents.

Both metrics depend on counts only: F1 on the four cells of the confusion
matrix, AUC on how many documents of each label have each score. Redrawing the
documents with replacement changes these counts by a multinomial distribution.
It is therefore enough to count once on the cluster and to redraw the counts;
no copies or weights of documents are made.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from prwatch.operators.metrics import confusion, score_counts

REDRAWS = 1_000
#: Scores are grouped by rank into so many bins of about equal size, which blurs a redrawn AUC by less than 1 / BINS.
BINS = 4_000
AT_ONCE = 50


def f1_of(cells: np.ndarray) -> np.ndarray:
    """F1 of rows of true positives, false positives, false negatives and true negatives; 0 where there are none of the first three."""
    tp, fp, fn = (cells[..., i].astype(float) for i in range(3))
    return np.where(tp > 0, 2 * tp / np.maximum(2 * tp + fp + fn, 1), 0.0)


def auc_of(cells: np.ndarray) -> np.ndarray:
    """AUC of rows of positives and negatives by rising score, positives first; without a class it is not a number."""
    pos, neg = np.split(cells.astype(float), 2, axis=-1)
    area = (pos * (np.cumsum(neg, axis=-1) - neg / 2)).sum(axis=-1)
    pairs = pos.sum(axis=-1) * neg.sum(axis=-1)
    return np.divide(area, pairs, out=np.full_like(area, np.nan), where=pairs > 0)


def _interval(metric, cells: list[int], redraws: int, seed: int, level: float) -> tuple[float | None, float | None]:
    total = sum(cells)
    if not total:
        return None, None
    rng, shares = np.random.default_rng(seed), np.array(cells) / total
    found = np.concatenate([metric(rng.multinomial(total, shares, min(AT_ONCE, redraws - i))) for i in range(0, redraws, AT_ONCE)])
    found = found[~np.isnan(found)]
    return tuple(map(float, np.quantile(found, [(1 - level) / 2, (1 + level) / 2]))) if len(found) else (None, None)


def metric_intervals(flagged: DataFrame, redraws: int = REDRAWS, seed: int = 0, bins: int = BINS, level: float = 0.95) -> DataFrame:
    """``metric, value, low, high`` for F1 and ROC AUC of ``flagged`` (reconstruction_error, label, prediction).

    The values are exact. The same seed gives the same limits, whatever the
    partitioning. AUC is null throughout when a class is absent, and redraws
    that lack one are left out.
    """
    cells = [int(n or 0) for n in confusion(flagged).select("tp", "fp", "fn", "tn").first()]
    place = F.expr(f"(pos_below + neg_below) * {bins} div (positives + negatives)")
    groups = (score_counts(flagged).groupBy(place.alias("bin"))
              .agg(F.sum("pos").alias("pos"), F.sum("neg").alias("neg"), F.sum(F.col("pos") * (F.col("neg_below") + F.col("neg") / 2)).alias("area"))
              .orderBy("bin").collect())
    pos, neg = [int(g["pos"]) for g in groups], [int(g["neg"]) for g in groups]
    rows = [("f1_score", float(f1_of(np.array(cells))), *_interval(f1_of, cells, redraws, seed, level))]
    if sum(pos) and sum(neg):
        value = float(sum(g["area"] for g in groups)) / (sum(pos) * sum(neg))
        rows.append(("roc_auc_score", value, *_interval(auc_of, pos + neg, redraws, seed, level)))
    else:
        rows.append(("roc_auc_score", None, None, None))
    return flagged.sparkSession.createDataFrame(rows, "metric string, value double, low double, high double")
