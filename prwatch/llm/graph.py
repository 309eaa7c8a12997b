"""Connected components of a link table, by repeated contraction on the cluster."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F


def connected_components(links: DataFrame, work_dir: str) -> DataFrame:
    """Per node that has a link to another: the node and a label shared by exactly its component.

    ``links`` has two columns ``a`` and ``b`` of one type; direction, repeats,
    self-links and null ends do not matter. In each round every label joins the
    neighbour with the smallest pseudo-random rank, which shrinks the graph by a
    constant factor on average, long chains included. A label with very many
    links costs one partial minimum per task. Each round is written under
    ``work_dir``, so a lost executor repeats one round only.
    """
    spark = links.sparkSession
    links = links.where("a <> b")
    edges = links.select("a", "b").union(links.select("b", "a")).distinct()
    edges.write.parquet(f"{work_dir}/edges-0")
    edges = spark.read.parquet(f"{work_dir}/edges-0")
    labels = edges.select(F.col("a").alias("node"), F.col("a").alias("label")).distinct()
    step = 0
    while not edges.isEmpty():
        step += 1
        best = edges.groupBy("a").agg(F.min(_rank("b", step)).alias("best"))
        joined = best.select("a", F.when(F.col("best") < _rank("a", step), F.col("best.node"))
                             .otherwise(F.col("a")).alias("parent"))
        joined.write.parquet(f"{work_dir}/parents-{step}")
        parents = spark.read.parquet(f"{work_dir}/parents-{step}")
        of_label = parents.withColumnRenamed("a", "label")
        (labels.join(of_label, "label", "left").select("node", F.coalesce("parent", "label").alias("label"))
         .write.parquet(f"{work_dir}/labels-{step}"))
        labels = spark.read.parquet(f"{work_dir}/labels-{step}")
        (edges.join(parents, "a").select(F.col("parent").alias("left"), "b")
         .join(parents.select(F.col("a").alias("b"), F.col("parent").alias("right")), "b")
         .where(F.col("left") != F.col("right")).select(F.col("left").alias("a"), F.col("right").alias("b")).distinct()
         .write.parquet(f"{work_dir}/edges-{step}"))
        edges = spark.read.parquet(f"{work_dir}/edges-{step}")
    return labels


def _rank(column: str, step: int) -> Column:
    return F.struct(F.xxhash64(F.col(column), F.lit(step)).alias("rank"), F.col(column).alias("node"))
