"""Ranked search of documents by the terms of many queries, on an index in strata of equal length.

What a term adds to a score depends on how often a document has it (tf)
and on the document's length against the average (its normaliser m):

    w * ((1000000000 * tf) div (1000 * tf + 8 * m)), with w = floor(1000 * ln((2N + 2) / (2 df + 1)))

Documents of equal m form a stratum, in which this is one number for each tf.
Postings are therefore grouped by tf, and the highest tf of a term bounds what
it can add. Strata are visited by falling bounds, and those that cannot reach a
query's best documents so far are left out for that query.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window, functions as F

from prwatch.llm import sketch, words

#: Postings and documents in one row of the index; a larger stratum has several rows.
MAX_POSTINGS = 1 << 18
MAX_DOCUMENTS = 1 << 16
#: Terms of the queries that are answered in one pass over the index, give or take one query.
TERMS_AT_ONCE = 200_000
STRATA_AT_ONCE = 32
#: Cells for each term in the filter of an index's terms, of which few are then kept by mistake, and the most cells as bits.
ROOM = 64
MAX_WIDTH_BITS = 29

COUNTED = pa.schema([("doc_id", pa.int64()), ("n", pa.int64()), ("terms", pa.binary()), ("tfs", pa.binary())])
STRATA = pa.schema([("m", pa.int64()), ("docs", pa.binary()), ("terms", pa.binary()), ("groups", pa.binary()),
                    ("tfs", pa.binary()), ("sizes", pa.binary()), ("members", pa.binary())])
STRATA_DDL = "m long, docs binary, terms binary, groups binary, tfs binary, sizes binary, members binary"
FOUND = pa.schema([("item_id", pa.int64()), ("doc_id", pa.int64()), ("score", pa.int64())])


def build_index(docs: DataFrame, index_dir: str, queries: DataFrame | None = None) -> None:
    """Index all rows of ``docs`` (doc_id, text) under the new folder ``index_dir``.

    With ``queries`` (text), the index is for them alone: it has all documents,
    but hardly any terms that no query has, and takes a fraction of the space.

    Texts that are null or have no term are not indexed. Rows that repeat an id
    are indexed each for itself. Rows without an id count in the statistics, but
    are never found. Other columns are ignored.
    """
    spark = docs.sparkSession
    wanted = None if queries is None else spark.sparkContext.broadcast(_term_filter(queries.select("text")))

    def count(batches):
        return words.batched(_counted(words.column_rows(batches), wanted and wanted.value), COUNTED)

    def holders(batches):
        for batch in batches:
            terms, n = np.unique(np.frombuffer(b"".join(batch.column(0).to_pylist()), "<i8"), return_counts=True)
            yield pa.record_batch([pa.array(terms), pa.array(n)], names=["term", "n"])

    def invert(batches):
        return words.batched(_strata(words.column_rows(batches)), STRATA)

    (docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(count, "doc_id long, n long, terms binary, tfs binary")
     .write.parquet(f"{index_dir}/counted"))
    counted = spark.read.parquet(f"{index_dir}/counted")
    counted.agg(F.count("n").alias("documents"), F.coalesce(F.sum("n"), F.lit(0)).alias("terms")).write.parquet(f"{index_dir}/size")
    documents, terms = spark.read.parquet(f"{index_dir}/size").first()
    (counted.select("terms").mapInArrow(holders, "term long, n long").groupBy("term").agg(F.sum("n").alias("df"))
     .write.parquet(f"{index_dir}/terms"))
    (counted.where("doc_id is not null and octet_length(terms) > 0")
     .select(F.expr(f"10 + (90 * n * {documents}L) div {max(terms, 1)}L").alias("m"), "doc_id", "terms", "tfs")
     .repartitionByRange("m", F.xxhash64("doc_id")).sortWithinPartitions("m", "doc_id")
     .mapInArrow(invert, STRATA_DDL).write.parquet(f"{index_dir}/strata"))


def search(index_dir: str, queries: DataFrame, work_dir: str, most: int = 10) -> DataFrame:
    """The ``most`` best documents for each query: item_id, rank from 1, doc_id and score, ties by smaller doc_id.

    ``queries`` has item_id and text. Each term counts once. Rows that repeat an
    id are one query with the terms of all. Null ids, and queries of which no
    document has a term, get no rows; nor do documents with a score of 0.
    """
    spark = queries.sparkSession
    documents = spark.read.parquet(f"{index_dir}/size").first()["documents"]

    def list_terms(batches):
        for item_id, text in words.column_rows(batches):
            terms = np.unique(words.hash_words(words.terms_of(text))).view(np.int64)
            yield pa.record_batch([pa.array(np.full(len(terms), item_id)), pa.array(terms)], names=["item_id", "term"])

    weight = F.floor(1000 * F.log(F.lit(2.0 * documents + 2) / (2.0 * F.col("df") + 1)))
    (queries.where("item_id is not null").select(F.col("item_id").cast("long"), "text")
     .mapInArrow(list_terms, "item_id long, term long").distinct()
     .join(spark.read.parquet(f"{index_dir}/terms"), "term").select("item_id", "term", weight.alias("w")).where("w > 0")
     .write.parquet(f"{work_dir}/queries"))
    weighted = spark.read.parquet(f"{work_dir}/queries")
    passes = weighted.count() // TERMS_AT_ONCE + 1
    for number in range(passes):
        rows = weighted.where(F.pmod(F.xxhash64("item_id"), F.lit(passes)) == number).orderBy("item_id", "term").toArrow()
        asked = spark.sparkContext.broadcast(_asked(*(rows.column(c).to_numpy() for c in ("item_id", "term", "w"))))

        def visit(batches, asked=asked):
            return words.batched(_best(batches, asked.value, most), FOUND)

        (spark.read.parquet(f"{index_dir}/strata").mapInArrow(visit, "item_id long, doc_id long, score long")
         .write.parquet(f"{work_dir}/found/pass={number}"))
    best_first = Window.partitionBy("item_id").orderBy(F.desc("score"), "doc_id")
    return (spark.read.parquet(f"{work_dir}/found").withColumn("rank", F.row_number().over(best_first))
            .where(F.col("rank") <= most).select("item_id", "rank", "doc_id", "score"))


def _term_filter(queries: DataFrame) -> dict:
    def keys(batches):
        for text, in words.column_rows(batches):
            yield np.unique(words.hash_words(words.terms_of(text)))

    size = queries.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    return sketch.build(queries, keys, sketch.width_for(ROOM * size // 6, MAX_WIDTH_BITS), levels=(1,))


def _counted(rows, wanted: dict | None) -> Iterator[tuple]:
    for doc_id, text in rows:
        terms = words.hash_words(words.terms_of(text))
        if len(terms):
            n = len(terms)
            if wanted:
                terms = terms[sketch.level_of(wanted, terms) > 0]
            distinct, tfs = np.unique(terms, return_counts=True)
            yield doc_id, n, distinct.astype("<u8").tobytes(), tfs.astype("<u4").tobytes()


def _strata(rows) -> Iterator[tuple]:
    """Rows of the index from documents in order of m."""
    held, current, postings = [], None, 0
    for m, doc_id, terms, tfs in rows:
        if held and (m != current or len(held) == MAX_DOCUMENTS or postings + len(tfs) // 4 > MAX_POSTINGS):
            yield _inverted(current, held)
            held, postings = [], 0
        held.append((doc_id, terms, tfs))
        current, postings = m, postings + len(tfs) // 4
    if held:
        yield _inverted(current, held)


def _inverted(m: int, held: list[tuple[int, bytes, bytes]]) -> tuple:
    """Distinct terms, how many tfs each has, these from high to low, how many documents have each, and which."""
    docs, terms, tfs = zip(*held, strict=True)
    member = np.repeat(np.arange(len(docs)), [len(t) // 4 for t in tfs])
    terms, tfs = np.frombuffer(b"".join(terms), "<u8"), np.frombuffer(b"".join(tfs), "<u4")
    order = np.lexsort((member, -tfs.astype(np.int64), terms))
    terms, tfs = terms[order], tfs[order]
    new_term = np.concatenate([[True], terms[1:] != terms[:-1]])
    group = np.flatnonzero(new_term | np.concatenate([[True], tfs[1:] != tfs[:-1]]))
    first = np.flatnonzero(new_term[group])
    return (m, np.array(docs, "<i8").tobytes(), terms[group][first].tobytes(), np.diff(first, append=len(group)).astype("<u4").tobytes(),
            tfs[group].tobytes(), np.diff(group, append=len(terms)).astype("<u4").tobytes(), member[order].astype("<u2").tobytes())


def _asked(item_ids: np.ndarray, terms: np.ndarray, weights: np.ndarray) -> dict:
    """The queries' terms by query: ``starts`` says where each begins, ``term`` which of the ``distinct`` ones it is."""
    distinct, term = np.unique(terms.view(np.uint64), return_inverse=True)
    items, starts = np.unique(item_ids, return_index=True)
    return {"items": items, "starts": starts, "term": term, "weight": weights, "distinct": distinct}


class _Stratum:
    """One row of the index, with its terms matched to those of the queries."""

    def __init__(self, row: tuple, asked: dict):
        m, *data = row
        self.docs, self.terms, groups, tfs, self.sizes, self.members = (
            np.frombuffer(d, kind) for d, kind in zip(data, ("<i8", "<u8", "<u4", "<u4", "<u4", "<u2"), strict=True))
        levels, level = np.unique(tfs.astype(np.int64), return_inverse=True)
        self.impacts = (1_000_000_000 * levels // (1000 * levels + 8 * m))[level]
        self.first = np.concatenate([[0], np.cumsum(groups, dtype=np.int64)])
        self.place = np.minimum(np.searchsorted(self.terms, asked["distinct"]), len(self.terms) - 1)
        self.has = self.terms[self.place] == asked["distinct"]
        highest = np.where(self.has, self.impacts[self.first[self.place]], 0)
        self.bounds = np.add.reduceat(asked["weight"] * highest[asked["term"]], asked["starts"])

    def scores(self, asked: dict, wanted: list[int]) -> Iterator[tuple[int, np.ndarray]]:
        """The scores of all documents for each of the wanted queries."""
        impacts = np.repeat(self.impacts, self.sizes)
        first = np.concatenate([[0], np.cumsum(self.sizes, dtype=np.int64)])[self.first]
        ends = [*asked["starts"][1:], len(asked["term"])]
        for query in wanted:
            own = slice(asked["starts"][query], ends[query])
            here = self.has[asked["term"][own]]
            places, weights = self.place[asked["term"][own][here]], asked["weight"][own][here]
            total = np.zeros(len(self.docs), np.int64)
            for a, b, weight in zip(first[places].tolist(), first[places + 1].tolist(), weights.tolist(), strict=True):
                total[self.members[a:b]] += weight * impacts[a:b]
            yield query, total


def _best(batches: Iterator[pa.RecordBatch], asked: dict, most: int) -> Iterator[tuple[int, int, int]]:
    """The best documents of one task's strata for each query."""
    queries = len(asked["items"])
    if not queries:
        return
    least = np.ones(queries, np.int64)
    docs, scores = ([np.zeros(0, np.int64)] * queries for _ in range(2))
    for batch in batches:
        for start in range(0, batch.num_rows, STRATA_AT_ONCE):
            rows = words.column_rows([batch.slice(start, STRATA_AT_ONCE)])
            for stratum in sorted((_Stratum(row, asked) for row in rows), key=lambda s: -s.bounds.max()):
                wanted = np.flatnonzero(stratum.bounds >= least).tolist()
                alone = len(stratum.docs) == 1
                for query, total in (((q, stratum.bounds[q:q + 1]) for q in wanted) if alone else stratum.scores(asked, wanted)):
                    good = np.flatnonzero(total >= least[query])
                    if len(good):
                        found = np.concatenate([docs[query], stratum.docs[good]])
                        reached = np.concatenate([scores[query], total[good]])
                        order = np.lexsort((found, -reached))[:most]
                        docs[query], scores[query] = found[order], reached[order]
                        if len(order) == most:
                            least[query] = reached[order[-1]]
    for item, found, reached in zip(asked["items"].tolist(), docs, scores, strict=True):
        for doc, score in zip(found.tolist(), reached.tolist(), strict=True):
            yield item, doc, score
