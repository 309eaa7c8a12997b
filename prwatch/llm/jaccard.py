"""Similarity join of documents on their sets of word n-grams.

Documents link when the Jaccard similarity of their sets of distinct 5-word
shingles is at least 80 %. Documents with equal sets form one class and are
compared once. Each set is put in one global order, rarest shingle first, so
that similar sets must share a shingle in a short prefix; a shingle that only
one document has cannot be shared and needs no row. Length, position and a
histogram of the rest rule out most of the pairs that meet on a shingle, and
the others are verified once on the full sets.

Groups of near copies do not produce all their pairs. On each shingle all
documents are first compared with the one that has the fewest shingles of its
own; only documents that this leaves in different components are compared
with each other afterwards, so no link between components is missed.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, functions as F

from prwatch.llm import graph, sketch, words

SHINGLE = 5
PERCENT = 80
MAX_WIDTH_BITS = 28
#: Shingles are ordered by how many of these numbers of documents they reach. Seven levels take three bits a cell.
LEVELS = (2, 4, 16, 64, 512, 8192, 262144)
BINS = 64

SETS = pa.schema([("doc_id", pa.int64()), ("n", pa.int64()), ("set_id", pa.binary()), ("n_shared", pa.int64()),
                  ("shared", pa.binary()), ("bins", pa.binary())])
SETS_DDL = "doc_id long, n long, set_id binary, n_shared long, shared binary, bins binary"
POSTINGS = pa.schema([("gram", pa.int64()), ("set_id", pa.binary()), ("n", pa.int64()), ("n_shared", pa.int64()),
                      ("position", pa.int64())])
POSTINGS_DDL = "gram long, set_id binary, n long, n_shared long, position long"


def shingle_set(text: str | None, size: int = SHINGLE) -> np.ndarray:
    """Sorted hashes of the distinct shingles; a text with fewer words is one shingle, one without words none."""
    hashes = words.hash_words(words.words_of(text, fold_ascii_case=True))
    return np.unique(words.hash_grams(hashes, min(size, len(hashes)))) if len(hashes) else hashes


def link_similar(docs: DataFrame, work_dir: str, percent: int = PERCENT, size: int = SHINGLE,
                 max_width_bits: int = MAX_WIDTH_BITS) -> DataFrame:
    """Per row of ``docs`` (doc_id, text): doc_id, n_shingles and component_id, the smallest id reachable by links.

    Texts without words are linked with nothing. Rows with a null id take part
    like any other, but never name a component; a component of such rows only
    has a null id. Rows that repeat an id keep their own sets. Other columns
    are ignored. ``max_width_bits`` bounds the sketch of shingle counts that
    orders the sets; a narrow one costs more comparisons, never a link.
    """
    spark = docs.sparkSession
    docs = docs.select(F.col("doc_id").cast("long"), "text")
    n_bytes = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0

    def set_keys(batches):
        for _, text in words.column_rows(batches):
            yield shingle_set(text, size)

    counts = spark.sparkContext.broadcast(
        sketch.build(docs, set_keys, sketch.width_for(n_bytes // 6, max_width_bits), LEVELS))

    def order_sets(batches):
        return words.batched(_ordered(words.column_rows(batches), counts.value, size, percent), SETS)

    docs.mapInArrow(order_sets, SETS_DDL).write.parquet(f"{work_dir}/sets")
    sets = spark.read.parquet(f"{work_dir}/sets")
    sets.where("shared is not null").drop("doc_id").dropDuplicates(["set_id"]).write.parquet(f"{work_dir}/classes")
    classes = spark.read.parquet(f"{work_dir}/classes")

    def post(batches):
        for batch in batches:
            yield from _postings(words.column_rows([batch]), percent)

    (classes.select("set_id", "n", "n_shared", "shared").mapInArrow(post, POSTINGS_DDL)
     .write.parquet(f"{work_dir}/postings"))
    postings = spark.read.parquet(f"{work_dir}/postings")

    fields = [f.name for f in POSTINGS if f.name != "gram"]
    hub = postings.groupBy("gram").agg(
        F.min_by(F.struct(*fields), F.struct((F.col("n") - F.col("n_shared")) / F.col("n"), F.col("set_id"))).alias("x"))
    near_hub = postings.select("gram", F.struct(*fields).alias("y")).join(hub, "gram")
    _verify(_candidates(near_hub, percent), classes, percent).write.parquet(f"{work_dir}/tested")
    tested = spark.read.parquet(f"{work_dir}/tested")
    links = tested.where("linked").select("a", "b")
    labels = graph.connected_components(links, f"{work_dir}/first")

    component = labels.select(F.col("node").alias("set_id"), "label")
    labelled = (postings.join(component, "set_id", "left")
                .withColumn("label", F.coalesce("label", "set_id")))
    hubs = (hub.select("gram", F.col("x.set_id").alias("set_id")).join(component, "set_id", "left")
            .select("gram", F.coalesce("label", "set_id").alias("hub_label")))
    apart = (labelled.join(hubs, "gram").where("label <> hub_label")
             .select("gram", F.struct(*fields).alias("x"), F.col("label").alias("x_label")))
    across = (labelled.select("gram", F.struct(*fields).alias("y"), F.col("label").alias("y_label"))
              .join(apart, "gram").where("x_label <> y_label"))
    _verify(_candidates(across, percent).join(tested, ["a", "b"], "left_anti"), classes, percent).where("linked") \
        .write.parquet(f"{work_dir}/late")
    late = spark.read.parquet(f"{work_dir}/late")
    if not late.isEmpty():
        labels = graph.connected_components(links.union(late.select("a", "b")), f"{work_dir}/second")

    named = (sets.where("n > 0").groupBy("set_id").agg(F.min("doc_id").alias("least"))
             .join(labels.withColumnRenamed("node", "set_id"), "set_id", "left")
             .withColumn("label", F.coalesce("label", "set_id")))
    smallest = named.groupBy("label").agg(F.min("least").alias("component_id"))
    by_set = named.join(smallest, "label").select("set_id", "component_id")
    return (sets.where("n > 0").join(by_set, "set_id").select("doc_id", F.col("n").alias("n_shingles"), "component_id")
            .union(sets.where("n = 0").select("doc_id", "n", "doc_id")))


def _ordered(rows, counts: dict, size: int, percent: int):
    """Each set's size and identity, and its shared shingles, rarest first, unless its prefix holds none."""
    for doc_id, text in rows:
        grams = shingle_set(text, size)
        n = len(grams)
        if not n:
            yield doc_id, 0, None, None, None, None
            continue
        set_id = xxhash.xxh3_128_digest(grams.tobytes())
        level = sketch.level_of(counts, grams)
        shared = grams[level > 0]
        if n - len(shared) >= _prefix(n, percent):
            yield doc_id, n, set_id, None, None, None
            continue
        order = np.argsort(level[level > 0], kind="stable")
        bins = np.bincount((shared % np.uint64(BINS)).astype(np.int64), minlength=BINS).astype("<u4")
        yield doc_id, n, set_id, len(shared), shared[order].astype("<u8").tobytes(), bins.tobytes()


def _prefix(n: int, percent: int) -> int:
    """How many of a set's first shingles must hold one that a similar set has too."""
    return n - -(-n * percent // 100) + 1


def _postings(rows, percent: int):
    for set_id, n, n_shared, shared in rows:
        grams = np.frombuffer(shared, "<i8")[:_prefix(n, percent) - (n - n_shared)]
        k = len(grams)
        yield pa.record_batch([pa.array(grams), pa.array([set_id] * k, pa.binary()), pa.array(np.full(k, n)),
                               pa.array(np.full(k, n_shared)), pa.array(np.arange(k))], schema=POSTINGS)


def _enough(overlap: Column | np.ndarray, total: Column | np.ndarray, percent: int):
    """Whether an intersection reaches ``percent`` of the union of two sets with ``total`` members in all."""
    return overlap * (100 + percent) >= total * percent


def _candidates(met: DataFrame, percent: int) -> DataFrame:
    """Distinct pairs (a, b) of sets that met on a shingle and pass the length and positional filters.

    Sets that are similar pass on the first shingle they share, before which
    they have none in common; other meetings need not be let through.
    """
    x, y = F.col("x"), F.col("y")
    most = F.least(x["n_shared"] - x["position"], y["n_shared"] - y["position"])
    return (met.where((x["set_id"] != y["set_id"])
                      & (F.least(x["n"], y["n"]) * 100 >= F.greatest(x["n"], y["n"]) * percent)
                      & _enough(most, x["n"] + y["n"], percent))
            .select(F.least(x["set_id"], y["set_id"]).alias("a"), F.greatest(x["set_id"], y["set_id"]).alias("b")).distinct())


def _verify(pairs: DataFrame, classes: DataFrame, percent: int) -> DataFrame:
    """Compare each pair's histograms, and the full sets of those that may still be similar.

    Shingles that only one document has cannot be in both sets.
    """
    side = lambda name, column: classes.select(F.col("set_id").alias(name), F.col("n").alias(f"n_{name}"),
                                               F.col(column).alias(f"{column}_{name}"))

    def by_bins(batches):
        for batch in batches:
            xs, ys = (np.frombuffer(b"".join(batch.column(i).to_pylist()), "<u4").reshape(-1, BINS) for i in (3, 4))
            most = np.minimum(xs, ys).sum(axis=1, dtype=np.int64)
            yield batch.filter(pa.array(_enough(most, batch.column(2).to_numpy(), percent))).select([0, 1, 2])

    def compare(batches):
        for batch in batches:
            linked = [bool(_enough(len(np.intersect1d(np.frombuffer(u, "<u8"), np.frombuffer(v, "<u8"), assume_unique=True)),
                                   total, percent))
                      for _, _, total, u, v in words.column_rows([batch])]
            yield pa.record_batch([batch.column(0), batch.column(1), pa.array(linked, pa.bool_())], names=["a", "b", "linked"])

    near = (pairs.join(side("a", "bins"), "a").join(side("b", "bins"), "b")
            .select("a", "b", (F.col("n_a") + F.col("n_b")).alias("total"), "bins_a", "bins_b")
            .mapInArrow(by_bins, "a binary, b binary, total long"))
    return (near.join(side("a", "shared").drop("n_a"), "a").join(side("b", "shared").drop("n_b"), "b")
            .select("a", "b", "total", "shared_a", "shared_b").mapInArrow(compare, "a binary, b binary, linked boolean"))
