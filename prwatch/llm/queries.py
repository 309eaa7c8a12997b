"""The corpus operators applied to whole tables, each with its result reduced to one comparable row per input."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from prwatch.llm import (byte_pairs, chat, contamination, jaccard, language, packing, quality, ranked_search,
                         resampling, secrets, substrings, warc)
from prwatch.session import new_work_dir, table_path


def _table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(tables_dir, name))


def _fold(folds: int) -> Column:
    """A document's fold for held-out evaluation, from a checksum of its id."""
    return F.crc32(F.col("doc_id").cast("string")) % folds


def archived_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write all pages as a web archive, pages with equal content once, and list the records read back."""
    out = f"{new_work_dir(spark, 'archive')}/warc"
    pages = _table(spark, tables_dir, "pages").select("page_id", "url", F.col("html").cast("binary").alias("payload"))
    warc.write_archive(pages, out)
    return warc.read_archive(spark, out).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def repeated_passages_removed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Remove 13-word sequences that an earlier document holds; digest what is left of each document."""
    kept = substrings.remove_repeats(_table(spark, tables_dir, "documents"), new_work_dir(spark, "repeats"))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))


def secrets_found(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count the secrets in each document by kind and list where they are."""
    found = _table(spark, tables_dir, "documents").select("doc_id", secrets.secret_spans("text").alias("spans"))
    listed = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    of_kind = lambda *kinds: F.filter("spans", lambda s: s["kind"].isin(*kinds))
    return found.select("doc_id", *(F.size(of_kind(k)).cast("long").alias(f"n_{k}") for k in secrets.BASE_KINDS),
                        F.sha2(listed(of_kind(*secrets.BASE_KINDS)), 256).alias("base_sha256"), listed("spans").alias("spans"))


def languages_identified(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predict each document's language with a model that has not seen a fixed quarter of the documents."""
    docs = _table(spark, tables_dir, "documents")
    model = language.train_language(docs.where(_fold(4) != 2))
    found = docs.select("doc_id", (_fold(4) == 2).alias("held_out"), language.language_of("text", model).alias("found"))
    return found.select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), "found.score")


def quality_scored(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score each document's quality with a model that has not seen the labels of a fixed third of the documents."""
    docs = _table(spark, tables_dir, "documents")
    labels = _table(spark, tables_dir, "labels").select("doc_id", F.col("quality").alias("label"))
    weights = quality.train_quality(docs, labels.where(_fold(3) != 1))
    return (docs.select("doc_id", (_fold(3) == 1).alias("held_out"), quality.quality_score("text", weights).alias("score"))
            .select("*", (F.col("score") >= 0.5).cast("int").alias("predicted")))


def packed_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pack all documents into training sequences; one row per piece with a checksum of its token ids."""
    return (packing.pack_documents(_table(spark, tables_dir, "documents"))
            .select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset"))


def benchmark_overlaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """List the documents that hold passages of the benchmark, also with single words replaced."""
    return contamination.find_overlaps(_table(spark, tables_dir, "documents"), _table(spark, tables_dir, "benchmark"),
                                       new_work_dir(spark, "overlaps"))


def similar_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Group documents whose 5-word shingles overlap by at least 80 %, directly or through others."""
    return jaccard.link_similar(_table(spark, tables_dir, "documents"), new_work_dir(spark, "similar"))


def chats_formatted(turns: DataFrame) -> DataFrame:
    """Format conversations for training and digest their turns and learned text as read back from the output."""
    formatted = chat.format_chats(turns).select("conv_id", "in_order", "segments", chat.joined("segments").alias("formatted"))
    back = formatted.select("conv_id", "in_order", "formatted", chat.read_turns("formatted").alias("turns"),
                            chat.learned_text("segments").alias("learned"))
    lines = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return back.select("conv_id", F.size("turns").cast("long").alias("n_turns"), F.sha2(lines, 256).alias("turns_sha256"),
                       F.char_length("learned").cast("long").alias("loss_chars"), F.sha2("learned", 256).alias("loss_sha256"),
                       F.char_length("formatted").cast("long").alias("formatted_chars"), "in_order")


def byte_pairs_encoded(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Encode each document by byte-level BPE and decode it again; digests of the token ids and of the decoded bytes."""
    vocabulary = byte_pairs.read_vocabulary(spark)
    ids = _table(spark, tables_dir, "documents").select("doc_id", byte_pairs.encoded("text", vocabulary).alias("ids"))
    return ids.select("doc_id", F.size("ids").cast("long").alias("n_tokens"),
                      F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
                      F.sha2(byte_pairs.decoded("ids", vocabulary), 256).alias("decoded_sha256"))


def benchmark_searched(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Index all documents and find the ten best for each benchmark item."""
    work_dir = new_work_dir(spark, "search")
    benchmark = _table(spark, tables_dir, "benchmark")
    ranked_search.build_index(_table(spark, tables_dir, "documents"), f"{work_dir}/index", benchmark)
    return ranked_search.search(f"{work_dir}/index", benchmark, work_dir)


def benchmark_like_drawn(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Draw one in twenty documents so that the sample resembles the benchmark's texts."""
    return resampling.draw_like(_table(spark, tables_dir, "documents"), _table(spark, tables_dir, "benchmark"),
                                new_work_dir(spark, "resampling"))
