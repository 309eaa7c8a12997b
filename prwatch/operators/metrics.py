"""Threshold, flags and evaluation metrics of reconstruction errors.

All metrics are aggregates; none sorts the whole score set in one task.
Exact ROC AUC and curve points need, for each distinct score, the number of
negatives (and positives) below it. Scores are cut into ``buckets`` ranges at
approximate quantiles; the running sum inside a bucket is a window over that
bucket only, and the totals of the lower buckets come from a small table of
per-bucket sums. Ties never straddle a bucket, so the result stays exact
while the work spreads over as many tasks as there are buckets.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from prwatch.session import checkpoint_root

SIGMAS = 2.0
QUANTILE_ACCURACY = 10_000


def threshold_stats(scores: DataFrame, score: str = "reconstruction_error", k: float = SIGMAS) -> DataFrame:
    """One row: documents, mean, population std and ``mean + k * std``."""
    return scores.agg(
        F.count(F.lit(1)).cast("bigint").alias("documents"),
        F.avg(score).alias("mean"),
        F.stddev_pop(score).alias("std"),
    ).withColumn("threshold", F.col("mean") + F.lit(k) * F.col("std"))


def threshold_value(scores: DataFrame, score: str = "reconstruction_error", k: float = SIGMAS) -> float | None:
    """The mean-plus-k-sigma threshold as a number (one aggregate row to the driver)."""
    return threshold_stats(scores, score, k).first()["threshold"]


def flag(score: Column, threshold) -> Column:
    """``1`` when the score is strictly above the threshold, else ``0`` (a null threshold flags nothing)."""
    thr = threshold if isinstance(threshold, Column) else F.lit(threshold).cast("double")
    return F.coalesce((score > thr).cast("int"), F.lit(0))


def confusion_columns(label: str = "label", prediction: str = "prediction") -> list[Column]:
    lab, pred = F.col(label), F.col(prediction)
    return [
        F.count_if((pred == 1) & (lab == 1)).cast("bigint").alias("tp"),
        F.count_if((pred == 1) & (lab == 0)).cast("bigint").alias("fp"),
        F.count_if((pred == 0) & (lab == 1)).cast("bigint").alias("fn"),
        F.count_if((pred == 0) & (lab == 0)).cast("bigint").alias("tn"),
    ]


def f1_column(tp: str = "tp", fp: str = "fp", fn: str = "fn") -> Column:
    """Binary F1 = 2TP / (2TP + FP + FN), 0 when the denominator is 0."""
    denom = 2 * F.col(tp) + F.col(fp) + F.col(fn)
    return F.coalesce(F.try_divide((2 * F.col(tp)).cast("double"), denom), F.lit(0.0))


def confusion(scored: DataFrame, label: str = "label", prediction: str = "prediction",
              by: Sequence[str] = ()) -> DataFrame:
    grouped = scored.groupBy(*by) if by else scored
    return grouped.agg(*confusion_columns(label, prediction))


def score_boundaries(scores: DataFrame, score: str, buckets: int) -> list[float]:
    """Strictly increasing cut points at approximate quantiles, for at most ``buckets`` bins."""
    probs = [i / buckets for i in range(1, buckets)]
    row = scores.agg(F.percentile_approx(score, probs, max(QUANTILE_ACCURACY, 10 * buckets)).alias("q")).first()
    cuts = sorted({float(v) for v in (row["q"] or []) if v is not None and abs(v) != float("inf")})
    return [float("-inf"), *(cuts or [0.0]), float("inf")]


def bucketize(df: DataFrame, score: str, splits: list[float], out: str = "_bucket") -> DataFrame:
    return Bucketizer(splits=splits, inputCol=score, outputCol=out, handleInvalid="keep").transform(df)


def score_counts(scored: DataFrame, score: str = "reconstruction_error", label: str = "label",
                 by: Sequence[str] = ()) -> DataFrame:
    """Per group and distinct score: ``pos``, ``neg`` and the counts strictly below the score.

    The distinct scores are range-partitioned once and checkpointed. The counts
    below a score are then those of the partitions before its own plus the
    running counts inside it, whatever the number of scores.

    Adds ``pos_below`` and ``neg_below`` (within the group) and the group
    totals ``positives`` and ``negatives``.
    """
    by = list(by)
    distinct = scored.groupBy(*by, score).agg(
        F.count_if(F.col(label) == 1).alias("pos"), F.count_if(F.col(label) != 1).alias("neg"))
    checkpoint_root(scored.sparkSession)
    bucketed = (distinct.repartitionByRange(*by, score).withColumn("_bucket", F.spark_partition_id())
                .checkpoint(eager=True))
    per_bucket = bucketed.groupBy(*by, "_bucket").agg(F.sum("pos").alias("_bpos"), F.sum("neg").alias("_bneg"))
    lower = Window.partitionBy(*by).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    whole = Window.partitionBy(*by)
    offsets = per_bucket.select(
        *by, "_bucket",
        F.coalesce(F.sum("_bpos").over(lower), F.lit(0)).alias("_pos_before"),
        F.coalesce(F.sum("_bneg").over(lower), F.lit(0)).alias("_neg_before"),
        F.sum("_bpos").over(whole).alias("positives"),
        F.sum("_bneg").over(whole).alias("negatives"),
    )
    inside = Window.partitionBy(*by, "_bucket").orderBy(score).rowsBetween(Window.unboundedPreceding, -1)
    running = bucketed.select(
        *by, "_bucket", score, "pos", "neg",
        F.coalesce(F.sum("pos").over(inside), F.lit(0)).alias("_pos_in"),
        F.coalesce(F.sum("neg").over(inside), F.lit(0)).alias("_neg_in"),
    )
    joined = running.join(offsets, [*by, "_bucket"], "inner")
    return joined.select(
        *by, score, "pos", "neg",
        (F.col("_pos_before") + F.col("_pos_in")).alias("pos_below"),
        (F.col("_neg_before") + F.col("_neg_in")).alias("neg_below"),
        "positives", "negatives",
    )


def exact_auc(scored: DataFrame, score: str = "reconstruction_error", label: str = "label",
              by: Sequence[str] = ()) -> DataFrame:
    """Exact ROC AUC with ties counted half: ``[by...], positives, negatives, auc``.

    Null when one class is absent.
    """
    counts = score_counts(scored, score, label, by)
    grouped = counts.groupBy(*by) if by else counts
    part = F.col("pos") * (F.col("neg_below") + F.col("neg") / 2.0)
    agg = grouped.agg(F.max("positives").cast("bigint").alias("positives"),
                      F.max("negatives").cast("bigint").alias("negatives"),
                      F.sum(part).alias("_area"))
    auc = F.when((F.col("positives") > 0) & (F.col("negatives") > 0),
                 F.col("_area") / (F.col("positives").cast("double") * F.col("negatives")))
    return agg.select(*by, "positives", "negatives", auc.alias("auc"))


def exact_median(df: DataFrame, value: str, by: Sequence[str] = ()) -> DataFrame:
    """``[by...], median`` of the non-null values; the mean of the two middle ones for an even number."""
    counts = score_counts(df.filter(F.col(value).isNotNull()).withColumn("_each", F.lit(1)), value, "_each", by)
    at = lambda rank: F.max(F.when((F.col("pos_below") <= rank) & (rank < F.col("pos_below") + F.col("pos")), F.col(value)))
    middle = at(F.floor((F.col("positives") - 1) / 2)) + at(F.floor(F.col("positives") / 2))
    return (counts.groupBy(*by) if by else counts).agg((middle / 2).alias("median"))


def roc_points(scored: DataFrame, score: str = "reconstruction_error", label: str = "label") -> DataFrame:
    """One row per distinct score s: ``threshold = s``, ``tpr`` and ``fpr`` at score >= s."""
    counts = score_counts(scored, score, label)
    tpr = F.try_divide((F.col("positives") - F.col("pos_below")).cast("double"), F.col("positives"))
    fpr = F.try_divide((F.col("negatives") - F.col("neg_below")).cast("double"), F.col("negatives"))
    return counts.select(F.col(score).alias("threshold"), tpr.alias("tpr"), fpr.alias("fpr"))


def binned_auc(scored: DataFrame, score: str = "reconstruction_error", label: str = "label",
               bins: int = 1000) -> DataFrame:
    """ROC AUC from at most ``bins`` equal-mass score bins (ties inside a bin count half).

    The bins come from approximate quantiles, and the curve is summed over at
    most ``bins`` rows, so the cost is one pass whatever the number of scores.
    """
    splits = score_boundaries(scored, score, bins)
    per_bin = bucketize(scored.select(score, label), score, splits).groupBy("_bucket").agg(
        F.count_if(F.col(label) == 1).alias("pos"), F.count_if(F.col(label) != 1).alias("neg"))
    lower = Window.orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.partitionBy()
    curve = per_bin.select(
        "pos", "neg", F.coalesce(F.sum("neg").over(lower), F.lit(0)).alias("neg_below"),
        F.sum("pos").over(everything).alias("positives"), F.sum("neg").over(everything).alias("negatives"))
    agg = curve.agg(F.sum(F.col("pos") * (F.col("neg_below") + F.col("neg") / 2.0)).alias("_area"),
                    F.max("positives").alias("positives"), F.max("negatives").alias("negatives"))
    auc = F.when((F.col("positives") > 0) & (F.col("negatives") > 0),
                 F.col("_area") / (F.col("positives").cast("double") * F.col("negatives")))
    return agg.select(auc.alias("auc_approx"))


def error_quantiles(scored: DataFrame, probs: Sequence[float] = (0.5, 0.9, 0.99, 0.999),
                    score: str = "reconstruction_error") -> DataFrame:
    """Approximate quantiles (Greenwald-Khanna sketch merged across tasks): ``p, value``."""
    probs = [float(p) for p in probs]
    row = scored.agg(F.percentile_approx(score, probs, QUANTILE_ACCURACY).alias("q"))
    pairs = F.arrays_zip(F.array(*[F.lit(p) for p in probs]).alias("p"), F.col("q").alias("value"))
    return row.select(F.explode(pairs).alias("x")).select(F.col("x.p").alias("p"), F.col("x.value").alias("value"))


def evaluation(scored: DataFrame, score: str = "reconstruction_error", label: str = "label",
               prediction: str = "prediction", by: Sequence[str] = ()) -> DataFrame:
    """Per group: documents, flagged, oversized, F1 and exact AUC."""
    by = list(by)
    grouped = scored.groupBy(*by) if by else scored
    counts = grouped.agg(F.count(F.lit(1)).cast("bigint").alias("documents"),
                         F.count_if(F.col(prediction) == 1).cast("bigint").alias("flagged"),
                         F.count_if(F.col(label) == 1).cast("bigint").alias("oversized"),
                         *confusion_columns(label, prediction))
    counts = counts.withColumn("f1", f1_column())
    auc = exact_auc(scored, score, label, by).select(*by, "auc")
    if by:
        out = counts.join(auc, by, "left")
    else:
        out = counts.withColumn("_k", F.lit(1)).join(auc.withColumn("_k", F.lit(1)), "_k").drop("_k")
    return out.select(*by, "documents", "flagged", "oversized", "f1", "auc")
