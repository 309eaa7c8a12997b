"""PR records from JSON lines, of which some may be broken."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from prwatch.functions.requests import with_json
from prwatch.operators.versions import NULL_KEY
from prwatch.schemas import RAW_PR_SCHEMA

UNPARSABLE = "unparsable record"
BROKEN = "_broken"


def read_prs(spark: SparkSession, path: str) -> tuple[DataFrame, DataFrame]:
    """The records of the files under ``path``, and the rejected lines, unchanged, with a reason (``line, reason``).

    A line is rejected as a whole if it is not one JSON object, if a field has
    another type than the feed declares, or if the record has no id. Together
    the two results have every line once. Fields that the feed does not declare
    are ignored, and missing ones are null.
    """
    lines = with_json(spark.read.text(path, lineSep="\n"), "value", "document")
    parsed = F.from_json("value", T.StructType([*RAW_PR_SCHEMA.fields, T.StructField(BROKEN, T.StringType())]),
                         {"mode": "PERMISSIVE", "columnNameOfCorruptRecord": BROKEN})
    reason = (F.when(F.col("document").isNull() | ~F.schema_of_variant("document").startswith("OBJECT<")
                     | F.col("record").isNull() | F.col(f"record.{BROKEN}").isNotNull(), UNPARSABLE)
              .when(F.col("record.id").isNull(), NULL_KEY))
    read = lines.withColumn("record", parsed).withColumn("reason", reason)
    return (read.where("reason is null").select(*(f"record.{name}" for name in RAW_PR_SCHEMA.names)),
            read.where("reason is not null").select(F.col("value").alias("line"), "reason"))
