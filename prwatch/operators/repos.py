"""Repository selection: the star filter, the top-k listing and the PR rows it selects."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

MIN_STARS = 100
TOP_K = 10


def star_filter(repos: DataFrame, min_stars: int = MIN_STARS) -> DataFrame:
    """Listings with strictly more than ``min_stars`` stars, repeats kept."""
    return repos.filter(F.col("stars") > min_stars).select("repo_id", "full_name", "stars")


def top_repos(repos: DataFrame, k: int = TOP_K, min_stars: int = MIN_STARS) -> DataFrame:
    """The ``k`` most-starred repositories with more than ``min_stars`` stars.

    A name listed more than once counts once, with its highest star count.
    Ties go by ``full_name`` ascending in code-point order. The result has at
    most ``k`` rows, so the sort runs as a per-partition top-k followed by one
    small merge (``TakeOrderedAndProject``), never as a global sort.
    """
    best = (star_filter(repos, min_stars)
            .groupBy("full_name").agg(F.max("stars").alias("stars")))
    top = best.orderBy(F.desc("stars"), F.asc("full_name")).limit(k)
    rank = F.row_number().over(Window.orderBy(F.desc("stars"), F.asc("full_name")))
    return top.select("full_name", "stars", rank.cast("int").alias("rank"))


def top_repo_prs(top: DataFrame, raw: DataFrame) -> DataFrame:
    """Raw PR rows of the top repositories, tagged with the repository's rank.

    ``top`` has at most ``k`` rows by construction, so it is broadcast and the
    feed is never shuffled for this join.
    """
    names = F.broadcast(top.select(F.col("full_name").alias("_name"), "rank"))
    return raw.join(names, raw["repo_name"] == names["_name"], "inner").drop("_name")


def orphan_repo_prs(raw: DataFrame, repos: DataFrame) -> DataFrame:
    """Raw rows whose repository is missing from the listing, counted per name.

    The listing is reduced to its distinct names before the anti-join, and the
    feed is pre-aggregated per (repo_name, id) so only one row per PR crosses
    the join even for a repository that holds a third of the feed.
    """
    names = repos.select(F.col("full_name").alias("repo_name")).distinct()
    per_pr = raw.groupBy("repo_name", "id").agg(F.count(F.lit(1)).alias("_rows"))
    orphans = per_pr.join(names, "repo_name", "left_anti")
    return orphans.groupBy("repo_name").agg(
        F.sum("_rows").cast("bigint").alias("rows"),
        F.count("id").cast("bigint").alias("prs"),
    )
