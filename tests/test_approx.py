"""Approximate counts stay inside their stated error against exact counts."""

from __future__ import annotations

import os

import pandas as pd
import pytest
from conftest import data_dir

from prwatch.plans import feed


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
def test_distinct_prs_per_repo_within_two_percent(spark, tables):
    tables_dir = data_dir(tables)
    raw = pd.read_parquet(os.path.join(tables_dir, "pr_raw.parquet"), columns=["repo_name", "id"])
    rows = raw.groupby("repo_name", dropna=False).size()
    prs = raw.groupby("repo_name", dropna=False)["id"].nunique()
    got = {r["repo_name"]: (r["rows"], r["est_prs"]) for r in feed.approx_distinct_prs_per_repo(spark, tables_dir).collect()}
    assert len(got) == len(rows)
    for repo, n in rows.items():
        key = None if pd.isna(repo) else repo
        exact = int(prs[repo])
        est_rows, est = got[key]
        assert est_rows == n
        assert est <= n
        if exact == 0:
            assert est == 0, repo
        else:
            assert abs(est - exact) <= 0.02 * exact + 1, (repo, est, exact)
