"""Declared schemas of the raw feed, the stored collection and the model tables."""

from pyspark.sql import types as T

# The 17 fields of a stored PR record, in stored order.
RECORD_FIELDS = (
    "repo_name", "pr_id", "number", "additions", "deletions", "changed_files",
    "assignees_count", "commits_count", "author_association", "labels", "title",
    "body", "created_at", "merged_at", "updated_at", "closed_at", "state",
)

# The five size counts that open every model input vector, in vector order.
COUNT_FIELDS = ("additions", "deletions", "changed_files", "assignees_count", "commits_count")

# Raw PR records as delivered by the weekly fetch.
RAW_PR_SCHEMA = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("repo_name", T.StringType()),
    T.StructField("number", T.LongType()),
    T.StructField("additions", T.LongType()),
    T.StructField("deletions", T.LongType()),
    T.StructField("changed_files", T.LongType()),
    T.StructField("assignees", T.ArrayType(T.StructType([T.StructField("login", T.StringType())]))),
    T.StructField("commits", T.LongType()),
    T.StructField("author_association", T.StringType()),
    T.StructField("labels", T.ArrayType(T.StructType([T.StructField("name", T.StringType())]))),
    T.StructField("title", T.StringType()),
    T.StructField("body", T.StringType()),
    T.StructField("created_at", T.TimestampType()),
    T.StructField("merged_at", T.TimestampType()),
    T.StructField("updated_at", T.TimestampType()),
    T.StructField("closed_at", T.TimestampType()),
    T.StructField("state", T.StringType()),
    T.StructField("fetched_at", T.TimestampType()),
])

# Stored PR documents: a document id plus the 17 record fields.
STORE_SCHEMA = T.StructType([
    T.StructField("doc_oid", T.StringType()),
    T.StructField("repo_name", T.StringType()),
    T.StructField("pr_id", T.LongType()),
    T.StructField("number", T.LongType()),
    T.StructField("additions", T.LongType()),
    T.StructField("deletions", T.LongType()),
    T.StructField("changed_files", T.LongType()),
    T.StructField("assignees_count", T.LongType()),
    T.StructField("commits_count", T.LongType()),
    T.StructField("author_association", T.StringType()),
    T.StructField("labels", T.ArrayType(T.StringType())),
    T.StructField("title", T.StringType()),
    T.StructField("body", T.StringType()),
    T.StructField("created_at", T.TimestampNTZType()),
    T.StructField("merged_at", T.TimestampNTZType()),
    T.StructField("updated_at", T.TimestampNTZType()),
    T.StructField("closed_at", T.TimestampNTZType()),
    T.StructField("state", T.StringType()),
])

RECORD_SCHEMA = T.StructType([f for f in STORE_SCHEMA.fields if f.name != "doc_oid"])

REPOSITORY_SCHEMA = T.StructType([
    T.StructField("repo_id", T.LongType()),
    T.StructField("full_name", T.StringType()),
    T.StructField("stars", T.LongType()),
    T.StructField("listed_at", T.TimestampType()),
])

SCORE_REQUEST_SCHEMA = T.StructType([
    T.StructField("request_id", T.LongType()),
    T.StructField("received_at", T.TimestampType()),
    T.StructField("payload", T.StringType()),
])

MODEL_VERSION_SCHEMA = T.StructType([
    T.StructField("model_version", T.StringType()),
    T.StructField("stage", T.StringType()),
    T.StructField("input_dim", T.IntegerType()),
    T.StructField("hidden_dim", T.IntegerType()),
    T.StructField("threshold", T.DoubleType()),
    T.StructField("preprocess_run_id", T.StringType()),
    T.StructField("registered_at", T.TimestampType()),
])

MODEL_TERM_SCHEMA = T.StructType([
    T.StructField("model_version", T.StringType()),
    T.StructField("term", T.StringType()),
    T.StructField("term_index", T.IntegerType()),
    T.StructField("idf", T.DoubleType()),
])

MODEL_LAYER_SCHEMA = T.StructType([
    T.StructField("model_version", T.StringType()),
    T.StructField("layer", T.IntegerType()),
    T.StructField("out_index", T.IntegerType()),
    T.StructField("weights", T.ArrayType(T.DoubleType())),
    T.StructField("bias", T.DoubleType()),
])

# Feature-run rows: key, nine filled feature columns, then the size label.
FEATURE_RUN_SCHEMA = T.StructType([
    T.StructField("pr_id", T.LongType()),
    T.StructField("additions", T.LongType()),
    T.StructField("deletions", T.LongType()),
    T.StructField("changed_files", T.LongType()),
    T.StructField("assignees_count", T.LongType()),
    T.StructField("commits_count", T.LongType()),
    T.StructField("author_association", T.StringType()),
    T.StructField("labels", T.ArrayType(T.StringType())),
    T.StructField("title", T.StringType()),
    T.StructField("body", T.StringType()),
    T.StructField("label", T.IntegerType()),
])
