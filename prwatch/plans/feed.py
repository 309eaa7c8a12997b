"""Table jobs over the listing, the raw feed and the stored collection.

Each function takes the folder of input tables and returns the lazy result;
they are thin bindings of the operators to the typed readers.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from prwatch.functions.records import fill_defaults, flatten, size_label
from prwatch.operators import gaps, repos, versions
from prwatch.plans.preprocess import FEATURE_COLUMNS
from prwatch.sources.tables import Tables


def pr_source_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    return Tables(spark, tables_dir).raw_prs()


def pr_collection_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    return Tables(spark, tables_dir).store().drop("doc_oid")


def pr_flatten(spark: SparkSession, tables_dir: str) -> DataFrame:
    return flatten(Tables(spark, tables_dir).raw_prs())


def pr_changed(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    changed = versions.changed_rows(versions.incoming_records(t.raw_prs()), t.store())
    return changed.select("pr_id", "updated_at", "fetched_at")


def repo_star_filter(spark: SparkSession, tables_dir: str) -> DataFrame:
    return repos.star_filter(Tables(spark, tables_dir).repositories())


def top_repos(spark: SparkSession, tables_dir: str) -> DataFrame:
    return repos.top_repos(Tables(spark, tables_dir).repositories())


def top_repo_prs(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    rows = repos.top_repo_prs(repos.top_repos(t.repositories()), t.raw_prs())
    return rows.select("id", "repo_name", "fetched_at", "updated_at", "rank")


def orphan_repo_prs(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return repos.orphan_repo_prs(t.raw_prs(), t.repositories())


def oversized_prs_top_repos(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored and oversized documents of each top repository (zero where it has none)."""
    t = Tables(spark, tables_dir)
    top = repos.top_repos(t.repositories())
    labelled = size_label(fill_defaults(t.store()))
    counts = labelled.groupBy("repo_name").agg(
        F.count(F.lit(1)).alias("documents"), F.count_if(F.col("label") == 1).alias("oversized"))
    names = F.broadcast(top.select(F.col("full_name").alias("repo_name"), "rank"))
    return names.join(counts, "repo_name", "left").select(
        "repo_name", "rank", F.coalesce("documents", F.lit(0)).cast("bigint").alias("documents"),
        F.coalesce("oversized", F.lit(0)).cast("bigint").alias("oversized"))


def fill_defaults_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    return fill_defaults(Tables(spark, tables_dir).store()).select("doc_oid", "pr_id", *FEATURE_COLUMNS)


def size_label_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    labelled = size_label(fill_defaults(Tables(spark, tables_dir).store()))
    return labelled.select("doc_oid", "pr_id", "additions", "deletions", "label")


def label_rate_by_repo(spark: SparkSession, tables_dir: str) -> DataFrame:
    labelled = size_label(fill_defaults(Tables(spark, tables_dir).store()))
    return labelled.groupBy("repo_name").agg(
        F.count(F.lit(1)).cast("bigint").alias("documents"),
        F.count_if(F.col("label") == 1).cast("bigint").alias("oversized"),
    ).withColumn("rate", F.col("oversized") / F.col("documents"))


def raw_latest_versions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return versions.newest_versions(versions.incoming_records(Tables(spark, tables_dir).raw_prs()))


def raw_exact_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    return versions.exact_duplicates(Tables(spark, tables_dir).raw_prs())


def stale_version_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return versions.stale_version_rows(Tables(spark, tables_dir).raw_prs())


def store_duplicate_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    return versions.duplicate_keys(Tables(spark, tables_dir).store())


def upsert_outcome_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return versions.outcome_counts(t.raw_prs(), t.store())


def reopened_prs(spark: SparkSession, tables_dir: str) -> DataFrame:
    return versions.reopened_prs(Tables(spark, tables_dir).raw_prs())


def skipped_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return versions.skipped_conflicts(t.raw_prs(), t.store())


def fetch_batch_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return versions.fetch_batch_summary(Tables(spark, tables_dir).raw_prs())


def pr_version_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    return versions.version_history(Tables(spark, tables_dir).raw_prs())


def store_staleness_by_repo(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return versions.staleness_by_repo(t.raw_prs(), t.store())


def approx_distinct_prs_per_repo(spark: SparkSession, tables_dir: str, log_buckets: int = 16) -> DataFrame:
    """Exact rows and an estimate of distinct PR ids per repository; small repositories have small sketches."""
    grouped = Tables(spark, tables_dir).raw_prs().groupBy("repo_name").agg(
        F.count(F.lit(1)).cast("bigint").alias("rows"),
        F.hll_sketch_estimate(F.hll_sketch_agg("id", log_buckets)).alias("_est"))
    return grouped.select("repo_name", "rows", F.least(F.col("_est"), F.col("rows")).cast("bigint").alias("est_prs"))


def feed_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ranges of PR numbers that no fetch delivered, per repository."""
    t = Tables(spark, tables_dir)
    return gaps.number_gaps(t.raw_prs(), t.store())


# Reference SQL ------------------------------------------------------------------------------
# DuckDB statements over views named after the input tables. Each one states
# what the job of the same name returns, independently of the DataFrame code,
# so the two can be checked against each other on small tables.

EPOCH_INSTANT = "TIMESTAMPTZ '1970-01-01 00:00:00+00'"

TOP_REPOS_CTE = """
best AS (SELECT full_name, max(stars) AS stars FROM repositories GROUP BY full_name),
top AS (
  SELECT full_name, stars, CAST(row_number() OVER (ORDER BY stars DESC, full_name) AS INTEGER) AS rank
  FROM best WHERE stars > 100
  QUALIFY rank <= 10
)"""

TOP_REPOS_SQL = f"""
WITH {TOP_REPOS_CTE}
SELECT full_name, stars, rank FROM top
"""

REPO_STAR_FILTER_SQL = """
SELECT repo_id, full_name, stars FROM repositories WHERE stars > 100
"""

TOP_REPO_PRS_SQL = f"""
WITH {TOP_REPOS_CTE}
SELECT r.id, r.repo_name, r.fetched_at, r.updated_at, t.rank
FROM pr_raw r JOIN top t ON r.repo_name = t.full_name
"""

ORPHAN_REPO_PRS_SQL = """
SELECT repo_name, count(*) AS rows, count(DISTINCT id) AS prs
FROM pr_raw r
WHERE NOT EXISTS (SELECT 1 FROM repositories p WHERE p.full_name = r.repo_name)
GROUP BY repo_name
"""

OVERSIZED_PRS_TOP_REPOS_SQL = f"""
WITH {TOP_REPOS_CTE},
docs AS (
  SELECT repo_name, count(*) AS documents,
         count(*) FILTER (WHERE coalesce(additions, 0) + coalesce(deletions, 0) > 5000) AS oversized
  FROM pr_store GROUP BY repo_name
)
SELECT t.full_name AS repo_name, t.rank, coalesce(d.documents, 0) AS documents,
       coalesce(d.oversized, 0) AS oversized
FROM top t LEFT JOIN docs d ON d.repo_name = t.full_name
"""

FLATTENED_RAW = f"""
SELECT repo_name, id AS pr_id, number, additions, deletions, changed_files,
       CAST(coalesce(len(assignees), 0) AS BIGINT) AS assignees_count,
       commits AS commits_count,
       coalesce(author_association, '') AS author_association,
       coalesce(list_transform(labels, lambda x: x.name), CAST([] AS VARCHAR[])) AS labels,
       coalesce(title, '') AS title, coalesce(body, '') AS body,
       timezone('UTC', created_at) AS created_at, timezone('UTC', merged_at) AS merged_at,
       coalesce(timezone('UTC', updated_at), TIMESTAMP '1970-01-01 00:00:00') AS updated_at,
       timezone('UTC', closed_at) AS closed_at, state, fetched_at
FROM pr_raw"""

PR_FLATTEN_SQL = FLATTENED_RAW

FILL_DEFAULTS_SQL = """
SELECT doc_oid, pr_id, coalesce(additions, 0) AS additions, coalesce(deletions, 0) AS deletions,
       coalesce(changed_files, 0) AS changed_files, coalesce(assignees_count, 0) AS assignees_count,
       coalesce(commits_count, 0) AS commits_count, coalesce(author_association, '') AS author_association,
       coalesce(labels, CAST([] AS VARCHAR[])) AS labels, coalesce(title, '') AS title,
       coalesce(body, '') AS body
FROM pr_store
"""

SIZE_LABEL_SQL = """
SELECT doc_oid, pr_id, coalesce(additions, 0) AS additions, coalesce(deletions, 0) AS deletions,
       CAST(CASE WHEN coalesce(additions, 0) + coalesce(deletions, 0) > 5000 THEN 1 ELSE 0 END AS INTEGER) AS label
FROM pr_store
"""

LABEL_RATE_BY_REPO_SQL = """
SELECT repo_name, count(*) AS documents,
       count(*) FILTER (WHERE coalesce(additions, 0) + coalesce(deletions, 0) > 5000) AS oversized,
       CAST(count(*) FILTER (WHERE coalesce(additions, 0) + coalesce(deletions, 0) > 5000) AS DOUBLE)
         / count(*) AS rate
FROM pr_store GROUP BY repo_name
"""

RAW_EXACT_DUPLICATES_SQL = """
SELECT id, repo_name, fetched_at, updated_at, count(*) AS copies
FROM pr_raw
GROUP BY id, repo_name, number, additions, deletions, changed_files, assignees, commits,
         author_association, labels, title, body, created_at, merged_at, updated_at, closed_at,
         state, fetched_at
HAVING count(*) >= 2
"""

STALE_VERSION_ROWS_SQL = f"""
WITH r AS (
  SELECT id, repo_name, fetched_at, updated_at, coalesce(updated_at, {EPOCH_INSTANT}) AS u
  FROM pr_raw WHERE id IS NOT NULL
),
b AS (
  SELECT a.*, (SELECT max(x.u) FROM r x WHERE x.id = a.id AND x.fetched_at < a.fetched_at) AS newest_before
  FROM r a
)
SELECT id, repo_name, fetched_at, u AS updated_at, newest_before FROM b WHERE newest_before > u
"""

STORE_DUPLICATE_KEYS_SQL = """
SELECT pr_id, count(*) AS documents, list_sort(list(doc_oid)) AS doc_oids,
       max(updated_at) AS newest_updated_at,
       coalesce(count(updated_at) = count(*) AND min(updated_at) = max(updated_at), false) AS same_version
FROM pr_store GROUP BY pr_id HAVING count(*) >= 2
"""

REOPENED_PRS_SQL = f"""
WITH r AS (SELECT *, coalesce(updated_at, {EPOCH_INSTANT}) AS u FROM pr_raw WHERE id IS NOT NULL),
newest AS (
  SELECT * FROM r QUALIFY row_number() OVER (PARTITION BY id ORDER BY u DESC, fetched_at) = 1
)
SELECT n.id, n.repo_name,
       (SELECT max(c.closed_at) FROM r c WHERE c.id = n.id AND c.state = 'closed') AS last_closed_at,
       n.u AS reopened_updated_at
FROM newest n
WHERE n.state = 'open'
  AND EXISTS (SELECT 1 FROM r c WHERE c.id = n.id AND c.u < n.u AND c.state = 'closed')
"""

FETCH_BATCH_SUMMARY_SQL = """
WITH base AS (
  SELECT fetched_at, count(*) AS rows, count(*) FILTER (WHERE id IS NULL) AS null_ids,
         count(DISTINCT id) AS prs
  FROM pr_raw GROUP BY fetched_at
),
uniq AS (SELECT fetched_at, count(*) AS n FROM (SELECT DISTINCT * FROM pr_raw) GROUP BY fetched_at),
firsts AS (SELECT id, min(fetched_at) AS fetched_at FROM pr_raw WHERE id IS NOT NULL GROUP BY id),
news AS (SELECT fetched_at, count(*) AS new_prs FROM firsts GROUP BY fetched_at)
SELECT b.fetched_at, b.rows, b.null_ids, b.prs, coalesce(n.new_prs, 0) AS new_prs, b.rows - q.n AS repeats
FROM base b JOIN uniq q USING (fetched_at) LEFT JOIN news n USING (fetched_at)
"""

PR_VERSION_HISTORY_SQL = f"""
WITH r AS (SELECT *, coalesce(updated_at, {EPOCH_INSTANT}) AS u FROM pr_raw WHERE id IS NOT NULL),
flagged AS (
  SELECT a.*, EXISTS (SELECT 1 FROM r x WHERE x.id = a.id AND x.fetched_at < a.fetched_at AND x.u > a.u) AS late
  FROM r a
),
newest AS (
  SELECT id, state AS newest_state, u AS newest_u FROM r
  QUALIFY row_number() OVER (PARTITION BY id ORDER BY u DESC, fetched_at) = 1
)
SELECT f.id, count(*) AS rows, count(DISTINCT f.u) AS versions,
       min(f.fetched_at) AS first_fetched_at, max(f.fetched_at) AS last_fetched_at,
       min(f.u) AS first_updated_at, max(f.u) AS last_updated_at,
       count(*) FILTER (WHERE f.late) AS late_rows,
       coalesce(any_value(n.newest_state) = 'open'
                AND bool_or(f.state = 'closed' AND f.u < n.newest_u), false) AS closed_then_open
FROM flagged f JOIN newest n ON n.id = f.id
GROUP BY f.id
"""

STORE_STALENESS_BY_REPO_SQL = f"""
WITH feed AS (
  SELECT id, max(coalesce(updated_at, {EPOCH_INSTANT})) AS v FROM pr_raw WHERE id IS NOT NULL GROUP BY id
),
docs AS (
  SELECT s.repo_name,
         f.id IS NOT NULL AND (s.updated_at IS NULL OR timezone('UTC', s.updated_at) < f.v) AS behind
  FROM pr_store s LEFT JOIN feed f ON s.pr_id = f.id
),
doc_counts AS (
  SELECT repo_name, count(*) AS documents, count(*) FILTER (WHERE behind) AS behind
  FROM docs GROUP BY repo_name
),
unseen AS (
  SELECT repo_name, count(DISTINCT id) AS unseen FROM pr_raw r
  WHERE id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM pr_store s WHERE s.pr_id = r.id)
  GROUP BY repo_name
),
names AS (SELECT repo_name FROM pr_store UNION SELECT repo_name FROM pr_raw WHERE id IS NOT NULL)
SELECT n.repo_name, coalesce(d.documents, 0) AS documents, coalesce(d.behind, 0) AS behind,
       coalesce(u.unseen, 0) AS unseen
FROM names n
LEFT JOIN doc_counts d ON d.repo_name IS NOT DISTINCT FROM n.repo_name
LEFT JOIN unseen u ON u.repo_name IS NOT DISTINCT FROM n.repo_name
"""

STORED_VERSION = """
stored AS (
  SELECT pr_id, doc_oid, updated_at FROM pr_store
  QUALIFY row_number() OVER (PARTITION BY pr_id ORDER BY doc_oid) = 1
)"""

PR_CHANGED_SQL = f"""
WITH incoming AS ({FLATTENED_RAW} WHERE id IS NOT NULL), {STORED_VERSION}
SELECT i.pr_id, i.updated_at, i.fetched_at
FROM incoming i LEFT JOIN stored s ON s.pr_id = i.pr_id
WHERE s.pr_id IS NULL OR s.updated_at IS NULL OR s.updated_at < i.updated_at
"""

UPSERT_OUTCOME_COUNTS_SQL = f"""
WITH win AS (
  SELECT id, max(coalesce(updated_at, {EPOCH_INSTANT})) AS u FROM pr_raw WHERE id IS NOT NULL GROUP BY id
), {STORED_VERSION},
outcomes AS (
  SELECT CASE WHEN s.pr_id IS NULL THEN 'inserted'
              WHEN s.updated_at IS NULL OR timezone('UTC', s.updated_at) < w.u THEN 'updated'
              ELSE 'skipped' END AS outcome
  FROM win w LEFT JOIN stored s ON s.pr_id = w.id
)
SELECT count(*) FILTER (WHERE outcome = 'inserted') AS inserted,
       count(*) FILTER (WHERE outcome = 'updated') AS updated,
       count(*) FILTER (WHERE outcome = 'skipped') AS skipped,
       (SELECT count(DISTINCT pr_id) FROM pr_store p
         WHERE NOT EXISTS (SELECT 1 FROM win w WHERE w.id = p.pr_id)) AS kept,
       (SELECT count(*) FROM pr_raw WHERE id IS NULL) AS rejected
FROM outcomes
"""

PR_SOURCE_SCAN_SQL = "SELECT * FROM pr_raw"

PR_COLLECTION_SCAN_SQL = "SELECT * EXCLUDE (doc_oid) FROM pr_store"

FEED_GAPS_SQL = """
WITH known AS (
  SELECT repo_name, number, true AS delivered FROM pr_raw WHERE number >= 1
  UNION ALL SELECT repo_name, number, false FROM pr_store WHERE number >= 1
),
highest AS (SELECT repo_name, max(number) AS n FROM known GROUP BY repo_name),
missing AS (
  SELECT repo_name, unnest(range(1, n + 1)) AS number FROM highest
  EXCEPT SELECT repo_name, number FROM known WHERE delivered
),
islands AS (
  SELECT m.repo_name, m.number, s.number IS NOT NULL AS stored,
         m.number - row_number() OVER (PARTITION BY m.repo_name ORDER BY m.number) AS island
  FROM missing m LEFT JOIN (SELECT DISTINCT repo_name, number FROM pr_store) s USING (repo_name, number)
)
SELECT repo_name, min(number), max(number), count(*), count_if(stored) FROM islands GROUP BY repo_name, island
"""
