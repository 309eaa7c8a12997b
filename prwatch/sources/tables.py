"""Typed scans of the input tables.

Each reader declares its schema instead of inferring it, and checks the
file's own schema (read from the footers only) against the declaration, so a
column whose type contradicts the schema fails the scan rather than turning
into nulls.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from prwatch import schemas
from prwatch.session import table_path


class SchemaMismatch(ValueError):
    """A stored column has a type that contradicts the declared schema."""


def _same_type(declared: T.DataType, found: T.DataType) -> bool:
    if isinstance(declared, T.StructType) and isinstance(found, T.StructType):
        found_by_name = {f.name: f.dataType for f in found.fields}
        return all(f.name in found_by_name and _same_type(f.dataType, found_by_name[f.name]) for f in declared.fields)
    if isinstance(declared, T.ArrayType) and isinstance(found, T.ArrayType):
        return _same_type(declared.elementType, found.elementType)
    return declared == found


def check_schema(found: T.StructType, declared: T.StructType) -> None:
    """Raise SchemaMismatch when a declared column is missing or typed differently."""
    found_by_name = {f.name: f.dataType for f in found.fields}
    bad = []
    for field in declared.fields:
        if field.name not in found_by_name:
            bad.append(f"{field.name}: missing")
        elif not _same_type(field.dataType, found_by_name[field.name]):
            bad.append(f"{field.name}: declared {field.dataType.simpleString()}, "
                       f"found {found_by_name[field.name].simpleString()}")
    if bad:
        raise SchemaMismatch("; ".join(bad))


def read_typed(spark: SparkSession, path: str, schema: T.StructType, fmt: str = "parquet") -> DataFrame:
    """Scan ``path`` with a declared schema.

    Parquet footers are checked against the declaration first. JSON sources
    are read with the schema in FAILFAST mode, so a malformed record raises.
    """
    if fmt == "parquet":
        check_schema(spark.read.parquet(path).schema, schema)
        return spark.read.schema(schema).parquet(path)
    return spark.read.schema(schema).option("mode", "FAILFAST").format(fmt).load(path)


def read_raw_prs(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """The raw PR feed, every row as delivered, with its nested schema."""
    return read_typed(spark, path, schemas.RAW_PR_SCHEMA, fmt)


def read_collection(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """The stored PR collection: document id plus the 17 record fields."""
    return read_typed(spark, path, schemas.STORE_SCHEMA, fmt)


def read_repositories(spark: SparkSession, path: str) -> DataFrame:
    return read_typed(spark, path, schemas.REPOSITORY_SCHEMA)


def read_score_requests(spark: SparkSession, path: str) -> DataFrame:
    return read_typed(spark, path, schemas.SCORE_REQUEST_SCHEMA)


class Tables:
    """Typed access to the tables of one folder (``<dir>/<name>.parquet``)."""

    def __init__(self, spark: SparkSession, tables_dir: str):
        self.spark = spark
        self.dir = tables_dir

    def path(self, name: str) -> str:
        return table_path(self.dir, name)

    def raw_prs(self) -> DataFrame:
        return read_raw_prs(self.spark, self.path("pr_raw"))

    def store(self) -> DataFrame:
        return read_collection(self.spark, self.path("pr_store"))

    def repositories(self) -> DataFrame:
        return read_repositories(self.spark, self.path("repositories"))

    def score_requests(self) -> DataFrame:
        return read_score_requests(self.spark, self.path("score_requests"))

    def model_versions(self) -> DataFrame:
        return read_typed(self.spark, self.path("model_versions"), schemas.MODEL_VERSION_SCHEMA)

    def model_terms(self) -> DataFrame:
        return read_typed(self.spark, self.path("model_terms"), schemas.MODEL_TERM_SCHEMA)

    def model_layers(self) -> DataFrame:
        return read_typed(self.spark, self.path("model_layers"), schemas.MODEL_LAYER_SCHEMA)
