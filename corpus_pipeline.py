"""From raw documents to packed training sequences, in stages that each write their result.

A stage takes ``(spark, docs, tables_dir)`` and returns a DataFrame. All but
the last return documents with the columns they came with. Rows are judged each
for itself, also when their ids repeat or are null.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from prwatch.llm import contamination, jaccard, packing, quality, secrets
from prwatch.session import new_work_dir, table_path

ROW = "_row"
PASSAGE_WORDS = 8


def keep_good_quality(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that the quality classifier scores below one half."""
    labels = spark.read.parquet(table_path(tables_dir, "labels")).select("doc_id", F.col("quality").alias("label"))
    weights = quality.train_quality(docs, labels)
    return docs.where(quality.quality_score("text", weights) >= 0.5)


def with_row_ids(docs: DataFrame, work_dir: str) -> DataFrame:
    """The documents with a number of their own in ``ROW``, since their ids can repeat or be missing.

    They are written first: numbers given while reading could differ from one reading to the next.
    """
    docs.withColumn(ROW, F.monotonically_increasing_id()).write.parquet(f"{work_dir}/rows")
    return docs.sparkSession.read.parquet(f"{work_dir}/rows")


def keep_one_of_similar(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep the first row of each group of near copies, exact copies included, whatever their ids."""
    work_dir = new_work_dir(spark, "similar")
    rows = with_row_ids(docs, work_dir)
    groups = jaccard.link_similar(rows.select(F.col(ROW).alias("doc_id"), "text"), work_dir)
    return rows.join(groups.where("doc_id <> component_id").select(F.col("doc_id").alias(ROW)), ROW, "left_anti").select(docs.columns)


def drop_benchmark_passages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that hold a passage of the benchmark of at least ``PASSAGE_WORDS`` words; shorter ones turn up by chance."""
    benchmark = spark.read.parquet(table_path(tables_dir, "benchmark"))
    work_dir = new_work_dir(spark, "overlaps")
    rows = with_row_ids(docs, work_dir)
    found = contamination.find_overlaps(rows.select(F.col(ROW).alias("doc_id"), "text"), benchmark, work_dir)
    return rows.join(found.where(F.col("n_words") >= PASSAGE_WORDS).select(F.col("doc_id").alias(ROW)), ROW, "left_anti").select(docs.columns)


def redact_secrets(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Replace secrets in the texts by a mark and bring the character counts up to date."""
    return (docs.withColumn("text", secrets.redacted("text"))
            .withColumn("n_chars", F.char_length("text").cast(docs.schema["n_chars"].dataType)))


def pack(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Tokenise the documents and pack them into training sequences.

    The stages before leave executors with less free memory, so fewer words are cached.
    """
    return packing.pack_documents(docs, cache_words=200_000)


STAGES = [
    ("quality classifier", keep_good_quality),
    ("near duplicates", keep_one_of_similar),
    ("benchmark decontamination", drop_benchmark_passages),
    ("secret scan", redact_secrets),
    ("packing", pack),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the documents table; each reads what its predecessor wrote."""
    work_dir = new_work_dir(spark, "corpus")
    docs = spark.read.parquet(table_path(tables_dir, "documents"))
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, tables_dir).write.parquet(f"{work_dir}/{number}")
        docs = spark.read.parquet(f"{work_dir}/{number}")
    return docs
