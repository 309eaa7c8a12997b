"""Record-level expressions: flattening, defaults, the size label and time zones."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from prwatch.schemas import COUNT_FIELDS, RECORD_FIELDS

EPOCH_NTZ = "TIMESTAMP_NTZ'1970-01-01 00:00:00'"
OVERSIZED_LINES = 5000


def instant_to_utc_ntz(c: Column) -> Column:
    """A zone-aware instant as zone-less UTC, whatever the session time zone."""
    return F.timestamp_add("MICROSECOND", F.unix_micros(c), F.expr(EPOCH_NTZ))


def utc_ntz_to_instant(c: Column) -> Column:
    """A zone-less UTC time as an instant, whatever the session time zone."""
    return F.timestamp_micros(F.timestamp_diff("MICROSECOND", F.expr(EPOCH_NTZ), c))


def epoch_if_null_ntz(c: Column) -> Column:
    return F.coalesce(c, F.expr(EPOCH_NTZ))


def flatten_columns(raw: DataFrame) -> list[Column]:
    """The 17 stored fields of a raw PR record, with the fetch-time defaults.

    Missing ``updated_at`` becomes the epoch; missing association, title and
    body become ``""``; a missing assignee or label list counts as empty.
    Label names are kept exactly as delivered.
    """
    return [
        F.col("repo_name"),
        F.col("id").alias("pr_id"),
        F.col("number"),
        F.col("additions"),
        F.col("deletions"),
        F.col("changed_files"),
        F.when(F.col("assignees").isNull(), F.lit(0)).otherwise(F.size("assignees")).cast("bigint").alias("assignees_count"),
        F.col("commits").alias("commits_count"),
        F.coalesce(F.col("author_association"), F.lit("")).alias("author_association"),
        F.coalesce(F.transform("labels", lambda x: x["name"]), F.array().cast("array<string>")).alias("labels"),
        F.coalesce(F.col("title"), F.lit("")).alias("title"),
        F.coalesce(F.col("body"), F.lit("")).alias("body"),
        instant_to_utc_ntz(F.col("created_at")).alias("created_at"),
        instant_to_utc_ntz(F.col("merged_at")).alias("merged_at"),
        epoch_if_null_ntz(instant_to_utc_ntz(F.col("updated_at"))).alias("updated_at"),
        instant_to_utc_ntz(F.col("closed_at")).alias("closed_at"),
        F.col("state"),
    ]


def flatten(raw: DataFrame, keep_fetched_at: bool = True) -> DataFrame:
    """Project raw nested PR rows to flat stored records (one row per input row)."""
    cols = flatten_columns(raw)
    if keep_fetched_at:
        cols.append(F.col("fetched_at"))
    return raw.select(*cols)


def fill_columns() -> dict[str, Column]:
    """Preprocessing defaults: counts to 0, text to ``""``, labels to ``[]``."""
    filled = {c: F.coalesce(F.col(c), F.lit(0).cast("bigint")) for c in COUNT_FIELDS}
    filled.update({c: F.coalesce(F.col(c), F.lit("")) for c in ("author_association", "title", "body")})
    filled["labels"] = F.coalesce(F.col("labels"), F.array().cast("array<string>"))
    return filled


def fill_defaults(prs: DataFrame) -> DataFrame:
    """Replace missing feature values by the preprocessing defaults."""
    return prs.withColumns(fill_columns())


def size_label(prs: DataFrame, threshold: int = OVERSIZED_LINES) -> DataFrame:
    """``label = 1`` when filled additions + deletions exceed ``threshold``."""
    total = F.coalesce(F.col("additions"), F.lit(0)) + F.coalesce(F.col("deletions"), F.lit(0))
    return prs.withColumn("label", F.when(total > threshold, 1).otherwise(0).cast("int"))


def record_select(df: DataFrame, with_doc_oid: bool = True) -> DataFrame:
    cols = (["doc_oid"] if with_doc_oid else []) + list(RECORD_FIELDS)
    return df.select(*cols)
