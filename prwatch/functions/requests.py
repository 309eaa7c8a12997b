"""Parsing of score-request bodies into feature lists or service errors.

A body must be a JSON object whose ``features`` key holds a list of numbers
(booleans count as 0 and 1). The checks run in the service's order and each
failure becomes a status and a message in columns, so a bad body never fails
the job. All of it uses Spark's variant functions, which tell a missing key
from a JSON null and a JSON list from a string that looks like one.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MALFORMED = "malformed JSON"
NOT_OBJECT = "request must be an object"
NOT_LIST = "features must be a list"
INVALID_VECTOR = "invalid feature vector"
NO_MODEL = "No model loaded"

# Smallest magnitude that rounds to infinity in single precision: halfway
# between the largest float32 (2**128 - 2**104) and 2**128.
FLOAT32_OVERFLOW = 3.4028235677973366e38

_NUMERIC_TYPE = r"^(TINYINT|SMALLINT|INT|BIGINT|FLOAT|DOUBLE|DECIMAL\(\d+,\d+\))$"


def _element_value(e: Column) -> Column:
    kind = F.schema_of_variant(e)
    return (F.when(kind == "BOOLEAN", F.when(F.try_variant_get(e, "$", "boolean"), 1.0).otherwise(0.0))
            .when(kind.rlike(_NUMERIC_TYPE), F.try_variant_get(e, "$", "double")))


def _outcome(status: int, message: str) -> Column:
    return F.struct(F.lit(status).alias("status"), F.lit(message).alias("message"))


def with_json(rows: DataFrame, text: str, name: str) -> DataFrame:
    """Add ``name``: the text as a variant if it is one JSON value and nothing else, otherwise null.

    Spark's parser ignores what follows a value. The text is therefore parsed,
    once, as the first element of a list that ends with a random string: more
    text breaks the list or moves the string. Of a key given twice, the last
    value counts, as in common JSON readers.
    """
    rows.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    last = uuid.uuid4().hex
    parsed = rows.withColumn("_list", F.try_parse_json(F.concat(F.lit("["), F.col(text), F.lit(f',"{last}"]'))))
    whole = F.try_variant_get("_list", "$[1]", "string") == last
    return parsed.withColumn(name, F.when(whole, F.try_variant_get("_list", "$[0]", "variant"))).drop("_list")


def parse_requests(requests: DataFrame, payload: str = "payload") -> DataFrame:
    """Add ``parse_status``, ``status`` and ``features`` to each request row.

    ``parse_status`` is ``'ok'`` or the error message, ``status`` is null when
    the body is usable, else 400 or 500, and ``features`` holds the numbers as
    doubles when the body is usable.
    """
    staged = with_json(requests, payload, "_doc")
    staged = staged.withColumn("_feats", F.try_variant_get("_doc", "$.features", "variant"))
    staged = staged.withColumn("_items", F.try_variant_get("_feats", "$", "array<variant>"))
    staged = staged.withColumn("_values", F.transform("_items", _element_value))
    all_valid = F.forall("_values", lambda v: v.isNotNull() & (F.abs(v) < F.lit(FLOAT32_OVERFLOW)))
    outcome = (
        F.when(F.col("_doc").isNull(), _outcome(400, MALFORMED))
        .when(~F.schema_of_variant("_doc").startswith("OBJECT<"), _outcome(500, NOT_OBJECT))
        .when(F.col("_feats").isNull(), _outcome(500, INVALID_VECTOR))
        .when(F.col("_items").isNull(), _outcome(400, NOT_LIST))
        .when(~all_valid, _outcome(500, INVALID_VECTOR))
    )
    staged = staged.withColumn("_outcome", outcome)
    return staged.withColumns({
        "parse_status": F.coalesce(F.col("_outcome.message"), F.lit("ok")),
        "status": F.col("_outcome.status").cast("int"),
        "features": F.when(F.col("_outcome").isNull(), F.col("_values")),
    }).drop("_doc", "_feats", "_items", "_values", "_outcome")
