"""Version logic of the PR collection: newest versions, change detection and the upsert.

A PR is keyed by ``pr_id`` and versioned by ``updated_at``. The incoming feed
is reduced to one winner per key (newest ``updated_at``, then earliest
``fetched_at``), and the winner is compared with the stored document of the
smallest ``doc_oid`` for that key:

* no stored document: insert (a new row with a null ``doc_oid``);
* stored ``updated_at`` null or older: update, replacing all 17 record
  fields of that document, nulls included;
* stored version equal or newer: skip, even when other fields differ.

Nothing is ever deleted, and merging the result with the same feed again
changes nothing. Every step is an aggregate or a join on ``pr_id``, so
the work spreads over the key space; no PR has enough versions to skew it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from prwatch.functions.records import EPOCH_NTZ, flatten, instant_to_utc_ntz
from prwatch.schemas import RECORD_FIELDS

INSERT, UPDATE, SKIP, KEEP = "inserted", "updated", "skipped", "kept"
NULL_KEY = "null key"
EPOCH_INSTANT = "TIMESTAMP'1970-01-01 00:00:00+00:00'"


def version_instant(c: str = "updated_at") -> Column:
    """A raw ``updated_at`` with the null rule applied, still as an instant."""
    return F.coalesce(F.col(c), F.expr(EPOCH_INSTANT))


def split_rejects(raw: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Accepted raw rows and a reject table of rows that cannot be upserted.

    A row is rejected only for a null ``id``; together the two outputs are
    exactly the input rows.
    """
    accepted = raw.filter(F.col("id").isNotNull())
    rejects = raw.filter(F.col("id").isNull()).withColumn("reason", F.lit(NULL_KEY))
    return accepted, rejects


def incoming_records(raw: DataFrame) -> DataFrame:
    """Flattened records of the accepted raw rows, with ``fetched_at`` kept."""
    return flatten(raw.filter(F.col("id").isNotNull()))


def _newest_order() -> Column:
    # Highest updated_at first, then earliest fetched_at; the row hash only
    # makes the choice among otherwise equal rows repeatable.
    return F.struct(
        F.col("updated_at"),
        (-F.unix_micros("fetched_at")).alias("_early"),
        F.xxhash64(*RECORD_FIELDS).alias("_h"),
    )


def newest_versions(records: DataFrame) -> DataFrame:
    """One flattened record per ``pr_id``: the winner of its versions.

    An aggregate with ``max_by``, which combines map-side,
    so repeated deliveries of a version cost no shuffle volume.
    """
    cols = list(RECORD_FIELDS) + ["fetched_at"]
    win = F.max_by(F.struct(*cols), _newest_order()).alias("_w")
    return records.groupBy("pr_id").agg(win).select("_w.*")


def version_periods(records: DataFrame) -> DataFrame:
    """The versions of each PR that were its newest at some time, as flattened records.

    ``known_from`` is the fetch that delivered a version first and
    ``known_until`` the one that replaced it, null while nothing has. The feed
    as it stood at any time is then a filter on these two. Deliveries are
    reduced to one per PR and fetch first, so the window runs over fetches.
    """
    fetched = records.filter(F.col("fetched_at").isNotNull()).groupBy("pr_id", "fetched_at").agg(
        F.max_by(F.struct(*RECORD_FIELDS), _newest_order()).alias("_w"))
    in_order = Window.partitionBy("pr_id").orderBy("fetched_at")
    newest_before = F.max("_w.updated_at").over(in_order.rowsBetween(Window.unboundedPreceding, -1))
    risen = fetched.withColumn("_before", newest_before).filter(
        F.col("_before").isNull() | (F.col("_w.updated_at") > F.col("_before")))
    return risen.withColumn("known_until", F.lead("fetched_at").over(in_order)).select(
        "_w.*", F.col("fetched_at").alias("known_from"), "known_until")


def stored_versions(store: DataFrame, changes: DataFrame | None = None) -> DataFrame:
    """Per ``pr_id``: the smallest ``doc_oid`` and that document's ``updated_at``.

    ``stored`` is always true; after a left join it tells a stored PR from a
    new one, also when the stored document is one the sync appended itself
    and so has no ``doc_oid`` yet. ``changes`` are inserts and updates since
    ``store`` was written; the newest of a PR gives its document's version.
    """
    keys = store.select("pr_id", F.struct("doc_oid", "updated_at").alias("_first"))
    first, version = F.min("_first").alias("_s"), F.col("_s.updated_at")
    if changes is None:
        found = keys.groupBy("pr_id").agg(first)
    else:
        changed = changes.select("pr_id", F.col("updated_at").alias("_changed"))
        found = keys.unionByName(changed, allowMissingColumns=True).groupBy("pr_id").agg(first, F.max("_changed").alias("_changed"))
        version = F.coalesce("_changed", version)
    return found.select(
        "pr_id",
        F.lit(True).alias("stored"),
        F.col("_s.doc_oid").alias("stored_doc_oid"),
        version.alias("stored_updated_at"),
    )


def outcome(stored: Column, stored_version: Column, incoming_version: Column) -> Column:
    """Insert, update or skip for one incoming winner against its stored document."""
    return (F.when(stored.isNull(), F.lit(INSERT))
            .when(stored_version.isNull() | (stored_version < incoming_version), F.lit(UPDATE))
            .otherwise(F.lit(SKIP)))


def classify(winners: DataFrame, store: DataFrame, changes: DataFrame | None = None) -> DataFrame:
    """Winners with ``stored_doc_oid``, ``stored_updated_at`` and ``outcome``, against ``store`` after ``changes``."""
    stored = stored_versions(store, changes)
    joined = winners.join(stored, "pr_id", "left")
    return joined.withColumn("outcome", outcome(
        F.col("stored"), F.col("stored_updated_at"), F.col("updated_at")))


def changed_rows(records: DataFrame, store: DataFrame) -> DataFrame:
    """Incoming rows that are new or newer than the stored version, repeats kept.

    A left-anti join on ``pr_id`` with the version inequality as an extra
    condition: Spark keeps the equality as the hash key, so this is a
    shuffled (or broadcast) hash join, never a nested loop.
    """
    stored = stored_versions(store)
    keep_cond = ((records["pr_id"] == stored["pr_id"])
                 & stored["stored_updated_at"].isNotNull()
                 & (stored["stored_updated_at"] >= records["updated_at"]))
    return records.join(stored, keep_cond, "left_anti")


def last_changes(changes: DataFrame) -> DataFrame:
    """The last of each PR's successive changes. Every update has a higher ``updated_at`` than the change before it."""
    last = F.max_by(F.struct(*changes.columns), "updated_at").alias("_c")
    return changes.groupBy("pr_id").agg(last).select("_c.*")


def apply_changes(store: DataFrame, classified: DataFrame) -> DataFrame:
    """The new collection after inserting and updating the classified winners.

    Updates replace the 17 fields of the targeted document only (the smallest
    ``doc_oid`` of the key); every other stored document is kept unchanged,
    and inserts are appended with a null ``doc_oid``. The target is found by
    ``pr_id`` and a null-safe ``doc_oid`` match, so a document appended by an
    earlier sync (null ``doc_oid``) is updated in place, not duplicated.

    One full outer join does both: an update meets its stored document, an
    insert has no stored document of its ``pr_id`` and comes out alone. The
    classified winners are therefore computed once, whatever follows.
    """
    changes = classified.filter(F.col("outcome") != SKIP).select(
        F.col("pr_id").alias("_pr_id"),
        F.col("stored_doc_oid").alias("_doc_oid"),
        F.struct(*RECORD_FIELDS).alias("_new"),
    )
    target = (store["pr_id"] == changes["_pr_id"]) & store["doc_oid"].eqNullSafe(changes["_doc_oid"])
    merged = store.join(changes, target, "full")
    replaced = F.col("_new").isNotNull()
    return merged.select(
        "doc_oid",
        *[F.when(replaced, F.col(f"_new.{c}")).otherwise(F.col(c)).alias(c) for c in RECORD_FIELDS],
    )


def upsert(store: DataFrame, records: DataFrame) -> DataFrame:
    """Merge flattened incoming records into the stored collection by ``pr_id``."""
    return apply_changes(store, classify(newest_versions(records), store))


def outcome_counts(raw: DataFrame, store: DataFrame) -> DataFrame:
    """One row: how a merge of the whole feed treats each PR.

    One full outer join of the winners with the stored versions yields the
    four outcomes; the null-key rows are added as a fifth tag so everything
    is counted in a single aggregate.
    """
    winners = newest_versions(incoming_records(raw)).select("pr_id", "updated_at")
    stored = stored_versions(store)
    both = winners.join(stored, "pr_id", "full")
    tag = (F.when(F.col("updated_at").isNull(), F.lit(KEEP))
           .otherwise(outcome(F.col("stored"), F.col("stored_updated_at"), F.col("updated_at"))))
    tags = both.select(tag.alias("t")).unionByName(
        raw.filter(F.col("id").isNull()).select(F.lit("rejected").alias("t")))
    return tags.agg(*[F.count_if(F.col("t") == name).cast("bigint").alias(name)
                      for name in (INSERT, UPDATE, SKIP, KEEP, "rejected")])


def skipped_conflicts(raw: DataFrame, store: DataFrame) -> DataFrame:
    """Winners whose version equals the stored one while other fields differ.

    The sync skips these, so their differences never reach the collection.
    ``fields`` lists the differing record fields in ascending order.
    """
    winners = newest_versions(incoming_records(raw))
    first_doc = (store.groupBy("pr_id")
                 .agg(F.min_by(F.struct("doc_oid", *RECORD_FIELDS), F.col("doc_oid")).alias("_s")))
    joined = winners.join(first_doc, "pr_id", "inner").filter(
        F.col("_s.updated_at").isNotNull() & (F.col("_s.updated_at") == F.col("updated_at")))
    diffs = [F.when(~F.col(c).eqNullSafe(F.col(f"_s.{c}")), F.lit(c)) for c in sorted(RECORD_FIELDS)]
    fields = F.filter(F.array(*diffs), lambda x: x.isNotNull())
    return (joined.select("pr_id", F.col("_s.doc_oid").alias("doc_oid"), "updated_at", fields.alias("fields"))
            .filter(F.size("fields") > 0))


def dedup_store(store: DataFrame) -> DataFrame:
    """One document per ``pr_id``: highest ``updated_at`` (null lowest), then smallest ``doc_oid``."""
    order = Window.partitionBy("pr_id").orderBy(F.desc_nulls_last("updated_at"), F.asc("doc_oid"))
    return (store.withColumn("_rn", F.row_number().over(order))
            .filter(F.col("_rn") == 1).drop("_rn"))


def duplicate_keys(store: DataFrame) -> DataFrame:
    """PR ids held by two or more stored documents."""
    grouped = store.groupBy("pr_id").agg(
        F.count(F.lit(1)).alias("documents"),
        F.sort_array(F.collect_list("doc_oid")).alias("doc_oids"),
        F.max("updated_at").alias("newest_updated_at"),
        F.min("updated_at").alias("_oldest"),
        F.count("updated_at").alias("_versioned"),
    )
    same = (F.col("_versioned") == F.col("documents")) & (F.col("_oldest") == F.col("newest_updated_at"))
    return (grouped.filter(F.col("documents") >= 2)
            .select("pr_id", F.col("documents").cast("bigint"), "doc_oids", "newest_updated_at",
                    F.coalesce(same, F.lit(False)).alias("same_version")))


def late_rows(raw: DataFrame) -> DataFrame:
    """Accepted raw rows with ``newest_before`` and a ``late`` flag.

    ``newest_before`` is the highest version among rows of the same id fetched
    strictly earlier. The versions are first reduced to one maximum per
    (id, fetch batch), so the window runs over batches, not rows.
    """
    rows = raw.filter(F.col("id").isNotNull()).withColumn("_v", version_instant())
    per_batch = rows.groupBy("id", "fetched_at").agg(F.max("_v").alias("_batch_max"))
    earlier = Window.partitionBy("id").orderBy("fetched_at").rowsBetween(Window.unboundedPreceding, -1)
    before = per_batch.select("id", "fetched_at", F.max("_batch_max").over(earlier).alias("newest_before"))
    out = rows.join(before, ["id", "fetched_at"], "inner")
    late = F.coalesce(F.col("newest_before") > F.col("_v"), F.lit(False))
    return out.withColumn("late", late)


def stale_version_rows(raw: DataFrame) -> DataFrame:
    """Late raw rows: versions delivered after a newer version was already fetched."""
    return (late_rows(raw).filter("late")
            .select("id", "repo_name", "fetched_at", F.col("_v").alias("updated_at"), "newest_before"))


def _reopen_columns() -> list[Column]:
    newest = F.max_by(F.struct("state", "repo_name", F.col("_v").alias("v")),
                      F.struct(F.col("_v"), -F.unix_micros("fetched_at")))
    return [
        newest.alias("_newest"),
        F.min(F.when(F.col("state") == "closed", F.col("_v"))).alias("_first_closed_v"),
        F.max(F.when(F.col("state") == "closed", F.col("closed_at"))).alias("last_closed_at"),
    ]


def _reopened(c_newest: str = "_newest") -> Column:
    return ((F.col(f"{c_newest}.state") == "open")
            & F.coalesce(F.col("_first_closed_v") < F.col(f"{c_newest}.v"), F.lit(False)))


def reopened_prs(raw: DataFrame) -> DataFrame:
    """PRs whose newest version is open although an older version was closed.

    An update with such a version clears ``closed_at`` in the collection.
    """
    rows = raw.filter(F.col("id").isNotNull()).withColumn("_v", version_instant())
    agg = rows.groupBy("id").agg(*_reopen_columns())
    return agg.filter(_reopened()).select(
        "id", F.col("_newest.repo_name").alias("repo_name"), "last_closed_at",
        F.col("_newest.v").alias("reopened_updated_at"))


def version_history(raw: DataFrame) -> DataFrame:
    """Per PR id: rows, versions, fetch and version ranges, late rows, reopen flag."""
    rows = late_rows(raw)
    return rows.groupBy("id").agg(
        F.count(F.lit(1)).cast("bigint").alias("rows"),
        F.count_distinct("_v").cast("bigint").alias("versions"),
        F.min("fetched_at").alias("first_fetched_at"),
        F.max("fetched_at").alias("last_fetched_at"),
        F.min("_v").alias("first_updated_at"),
        F.max("_v").alias("last_updated_at"),
        F.count_if("late").cast("bigint").alias("late_rows"),
        *_reopen_columns(),
    ).select("id", "rows", "versions", "first_fetched_at", "last_fetched_at", "first_updated_at",
             "last_updated_at", "late_rows", _reopened().alias("closed_then_open"))


def exact_duplicates(raw: DataFrame) -> DataFrame:
    """Groups of raw rows that are equal in every column (null equal to null)."""
    grouped = raw.groupBy(*raw.columns).agg(F.count(F.lit(1)).alias("copies"))
    return grouped.filter(F.col("copies") >= 2).select(
        "id", "repo_name", "fetched_at", "updated_at", F.col("copies").cast("bigint"))


def fetch_batch_summary(raw: DataFrame) -> DataFrame:
    """Per fetch batch: rows, null keys, distinct PRs, first-seen PRs and exact repeats.

    Each count is a two-level aggregate (first by a fine key, then by batch),
    so a batch holding most of the feed still spreads over many tasks.
    """
    per_pr = raw.groupBy("fetched_at", "id").agg(F.count(F.lit(1)).alias("_n"))
    batch = per_pr.groupBy("fetched_at").agg(
        F.sum("_n").cast("bigint").alias("rows"),
        F.sum(F.when(F.col("id").isNull(), F.col("_n")).otherwise(0)).cast("bigint").alias("null_ids"),
        F.count("id").cast("bigint").alias("prs"),
    )
    first_seen = (raw.filter(F.col("id").isNotNull()).groupBy("id")
                  .agg(F.min("fetched_at").alias("fetched_at"))
                  .groupBy("fetched_at").agg(F.count(F.lit(1)).cast("bigint").alias("new_prs")))
    repeats = (raw.groupBy(*raw.columns).agg(F.count(F.lit(1)).alias("_c"))
               .groupBy("fetched_at").agg(F.sum(F.col("_c") - 1).cast("bigint").alias("repeats")))
    out = batch.join(first_seen, "fetched_at", "left").join(repeats, "fetched_at", "left")
    return out.select("fetched_at", "rows", "null_ids", "prs",
                      F.coalesce("new_prs", F.lit(0)).cast("bigint").alias("new_prs"),
                      F.coalesce("repeats", F.lit(0)).cast("bigint").alias("repeats"))


def staleness_by_repo(raw: DataFrame, store: DataFrame) -> DataFrame:
    """Per repository: stored documents, those behind the feed, and unseen feed PRs."""
    feed = (raw.filter(F.col("id").isNotNull())
            .select("repo_name", F.col("id").alias("pr_id"),
                    F.coalesce(instant_to_utc_ntz(F.col("updated_at")), F.expr(EPOCH_NTZ)).alias("_v")))
    feed_version = feed.groupBy("pr_id").agg(F.max("_v").alias("_feed_v"))
    docs = store.select("repo_name", "pr_id", "updated_at").join(feed_version, "pr_id", "left")
    behind = F.col("_feed_v").isNotNull() & (F.col("updated_at").isNull() | (F.col("updated_at") < F.col("_feed_v")))
    doc_counts = docs.groupBy("repo_name").agg(
        F.count(F.lit(1)).alias("documents"), F.count_if(behind).alias("behind"))
    stored_ids = store.select("pr_id").distinct()
    unseen = (feed.select("repo_name", "pr_id").distinct().join(stored_ids, "pr_id", "left_anti")
              .groupBy("repo_name").agg(F.count(F.lit(1)).alias("unseen")))
    names = store.select("repo_name").union(feed.select("repo_name")).distinct()
    out = names.join(doc_counts, "repo_name", "left").join(unseen, "repo_name", "left")
    return out.select("repo_name", *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c)
                                     for c in ("documents", "behind", "unseen")])


def repo_pr_counts(top: DataFrame, raw: DataFrame, classified: DataFrame) -> DataFrame:
    """Per top repository: raw rows fetched and distinct PRs inserted or updated."""
    fetched = raw.groupBy("repo_name").agg(F.count(F.lit(1)).alias("fetched"))
    changed = classified.filter(F.col("outcome") != SKIP).select(F.col("pr_id").alias("id"))
    pairs = raw.filter(F.col("id").isNotNull()).select("repo_name", "id").distinct()
    upserted = pairs.join(changed, "id", "inner").groupBy("repo_name").agg(F.count(F.lit(1)).alias("upserted"))
    names = F.broadcast(top.select(F.col("full_name").alias("repo_name")))
    out = names.join(fetched, "repo_name", "left").join(upserted, "repo_name", "left")
    return out.select("repo_name", F.coalesce("fetched", F.lit(0)).cast("bigint").alias("fetched"),
                      F.coalesce("upserted", F.lit(0)).cast("bigint").alias("upserted"))
