"""Ranges of PR numbers that a feed never delivered."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

BLOCK = 100_000


def number_gaps(raw: DataFrame, store: DataFrame, block: int = BLOCK) -> DataFrame:
    """Per repository and unbroken range of undelivered numbers: its ends, its length and how many are stored.

    A repository's numbers run from 1 to the highest one known. Each number
    belongs to the last delivered one below it, and a range lies between that
    and the next. The last delivered number is first sought in the same
    ``block`` of numbers, then in the blocks before, so that no task sorts a
    whole repository.
    """
    known = (raw.select("repo_name", "number", F.lit(True).alias("delivered"))
             .union(store.select("repo_name", "number", F.lit(False))).where("number >= 1"))
    ends = known.groupBy("repo_name").agg(F.max("number").alias("highest")).select(
        "repo_name", F.explode(F.array(F.lit(0).cast("long"), F.col("highest") + 1)).alias("number"), F.lit(True))
    numbers = (known.union(ends).groupBy("repo_name", "number").agg(F.max("delivered").alias("delivered"))
               .withColumns({"block": F.expr(f"number div {block}"), "mark": F.when(F.col("delivered"), F.col("number"))}))
    earlier = lambda *keys: Window.partitionBy(*keys).rowsBetween(Window.unboundedPreceding, -1)
    blocks = (numbers.groupBy("repo_name", "block").agg(F.max("mark").alias("last"))
              .select("repo_name", "block", F.max("last").over(earlier("repo_name").orderBy("block")).alias("before_block")))
    placed = (numbers.withColumn("in_block", F.max("mark").over(earlier("repo_name", "block").orderBy("number")))
              .join(blocks, ["repo_name", "block"])
              .withColumn("previous", F.coalesce("in_block", "before_block")))
    return (placed.groupBy("repo_name", "previous").agg(F.max("mark").alias("next"), F.count_if(~F.col("delivered")).alias("stored"))
            .where("next > previous + 1")
            .select("repo_name", (F.col("previous") + 1).alias("first_number"), (F.col("next") - 1).alias("last_number"),
                    (F.col("next") - F.col("previous") - 1).alias("numbers"), "stored"))
