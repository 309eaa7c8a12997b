"""Lasting changes of level in series of values, by cumulative sums."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from prwatch.session import checkpoint_root

#: About one steady series in a hundred exceeds it.
LIMIT = 1.63


def level_shifts(rows: DataFrame, by: str, order: Sequence[str], value: str, limit: float = LIMIT) -> DataFrame:
    """Per series: ``by, documents, statistic, shifted``, and when it shifted and the means before and after.

    A series is in the order of the columns ``order``, of which the first is its
    time. The sum of its first k values strays from k times the mean by most
    where the level changes. That distance, over the spread and the root of the
    length, is the statistic. Sums are taken within the parts of a sorted table
    and then across them, so that no task needs a whole series.
    """
    checkpoint_root(rows.sparkSession)
    keys = [by, *order]
    parts = (rows.select(*keys, F.col(value).alias("v")).repartitionByRange(*keys)
             .withColumn("part", F.spark_partition_id()).checkpoint())
    before = lambda *columns: Window.partitionBy(*columns).rowsBetween(Window.unboundedPreceding, -1)
    sums = parts.groupBy(by, "part").agg(F.count("*").alias("n"), F.sum("v").alias("s"))
    earlier = sums.select(by, "part", *(F.coalesce(F.sum(c).over(before(by).orderBy("part")), F.lit(0)).alias(f"{c}_before") for c in "ns"))
    own = before(by, "part").orderBy(*order)
    totals = parts.groupBy(by).agg(F.count("*").alias("documents"), F.sum("v").alias("total"), F.avg("v").alias("mean"),
                                   F.stddev_pop("v").alias("spread"))
    # Each row stands for the values before it, so the row of the largest distance is the first after the shift.
    stray = (parts.withColumns({"k": F.count("v").over(own), "s": F.coalesce(F.sum("v").over(own), F.lit(0.0))})
             .join(earlier, [by, "part"])
             .select(by, F.col(order[0]).alias("at"), (F.col("k") + F.col("n_before")).alias("k"), (F.col("s") + F.col("s_before")).alias("s"))
             .join(totals.select(by, "mean"), by)
             .withColumn("distance", F.when(F.col("k") > 0, F.abs(F.col("s") - F.col("k") * F.col("mean"))).otherwise(0.0)))
    most = stray.groupBy(by).agg(F.max_by(F.struct("at", "k", "s", "distance"), F.struct("distance", -F.col("k"))).alias("most"))
    steady = (F.col("documents") == 1) | (F.col("spread") < 1e-9 * F.col("mean"))
    out = totals.join(most, by).withColumn("statistic", F.when(steady, 0.0).otherwise(
        F.try_divide("most.distance", F.col("spread") * F.sqrt("documents"))))
    out = out.withColumn("statistic", F.coalesce("statistic", F.lit(0.0))).withColumn("shifted", F.col("statistic") > limit)
    only = lambda c: F.when(F.col("shifted"), c)
    k, s = F.col("most.k"), F.col("most.s")
    return out.select(by, "documents", "statistic", "shifted", only(F.col("most.at")).alias("shifted_at"),
                      only(F.try_divide(s, k)).alias("mean_before"),
                      only(F.try_divide(F.col("total") - s, F.col("documents") - k)).alias("mean_after"))
