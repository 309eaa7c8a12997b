"""Each table job against an independent DuckDB statement of what it returns."""

from __future__ import annotations

import pytest
from conftest import data_dir
from helpers import assert_same_rows, duck, duck_rows, spark_rows

from prwatch.plans import feed, ingest, requests

CASES = {
    "top_repos": (feed.top_repos, feed.TOP_REPOS_SQL),
    "repo_star_filter": (feed.repo_star_filter, feed.REPO_STAR_FILTER_SQL),
    "top_repo_prs": (feed.top_repo_prs, feed.TOP_REPO_PRS_SQL),
    "orphan_repo_prs": (feed.orphan_repo_prs, feed.ORPHAN_REPO_PRS_SQL),
    "oversized_prs_top_repos": (feed.oversized_prs_top_repos, feed.OVERSIZED_PRS_TOP_REPOS_SQL),
    "pr_source_scan": (feed.pr_source_scan, feed.PR_SOURCE_SCAN_SQL),
    "pr_collection_scan": (feed.pr_collection_scan, feed.PR_COLLECTION_SCAN_SQL),
    "pr_flatten": (feed.pr_flatten, feed.PR_FLATTEN_SQL),
    "pr_changed": (feed.pr_changed, feed.PR_CHANGED_SQL),
    "fill_defaults": (feed.fill_defaults_query, feed.FILL_DEFAULTS_SQL),
    "size_label": (feed.size_label_query, feed.SIZE_LABEL_SQL),
    "label_rate_by_repo": (feed.label_rate_by_repo, feed.LABEL_RATE_BY_REPO_SQL),
    "raw_exact_duplicates": (feed.raw_exact_duplicates, feed.RAW_EXACT_DUPLICATES_SQL),
    "stale_version_rows": (feed.stale_version_rows, feed.STALE_VERSION_ROWS_SQL),
    "store_duplicate_keys": (feed.store_duplicate_keys, feed.STORE_DUPLICATE_KEYS_SQL),
    "reopened_prs": (feed.reopened_prs, feed.REOPENED_PRS_SQL),
    "fetch_batch_summary": (feed.fetch_batch_summary, feed.FETCH_BATCH_SUMMARY_SQL),
    "pr_version_history": (feed.pr_version_history, feed.PR_VERSION_HISTORY_SQL),
    "store_staleness_by_repo": (feed.store_staleness_by_repo, feed.STORE_STALENESS_BY_REPO_SQL),
    "upsert_outcome_counts": (feed.upsert_outcome_counts, feed.UPSERT_OUTCOME_COUNTS_SQL),
    "feed_gaps": (feed.feed_gaps, feed.FEED_GAPS_SQL),
    "pr_upsert_rejects": (ingest.pr_upsert_rejects, ingest.PR_UPSERT_REJECTS_SQL),
    "store_dedup": (ingest.store_dedup, ingest.STORE_DEDUP_SQL),
    "repo_pr_counts": (ingest.repo_pr_counts, ingest.REPO_PR_COUNTS_SQL),
    "duplicate_requests": (requests.duplicate_requests, requests.DUPLICATE_REQUESTS_SQL),
}


@pytest.mark.parametrize("tables", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_reference_sql(spark, name, tables):
    tables_dir = data_dir(tables)
    job, sql = CASES[name]
    assert_same_rows(spark_rows(job(spark, tables_dir)), duck_rows(duck(tables_dir), sql))
