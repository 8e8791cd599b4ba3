"""The operators applied to whole table folders: ``job(spark, root)``, with their production parameters."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from subledger.llm import (
    divergence, exact_dedup, line_runs, minhash, packing, piece_bpe, quality, repeated_text, secret_scan, suffix_tree, topk_search, warc)
from subledger.llm.texts import read, texts
from subledger.session import shared_dir


def tokenizer_file(name: str) -> str:
    """A file of the folder that the environment variable TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def packed_sequences(spark: SparkSession, root: str) -> DataFrame:
    """Training sequences of 4096 tokens, filled with all documents."""
    return packing.pack_documents(read(spark, root, "documents"), tokenizer_file("word_bpe_49k.json"))


def archived_pages(spark: SparkSession, root: str) -> DataFrame:
    """All pages written to WARC archives in the shared folder, and read back from them."""
    pages = warc.pages_with_payload(read(spark, root, "pages"))
    records = warc.read_archives(warc.write_archives(pages, f"{shared_dir(spark)}/archives"))
    return records.select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def exact_copies(spark: SparkSession, root: str) -> DataFrame:
    """For every document, which one of its exact copies stays."""
    docs = read(spark, root, "documents")
    copies = exact_dedup.exact_duplicates(docs).withColumnRenamed("doc_id", "copy_id")
    digests = texts(docs).select("doc_id", F.sha2("text", 256).alias("text_sha256"))
    keep = F.coalesce("keep_id", "doc_id")
    return digests.join(copies, F.col("doc_id") == F.col("copy_id"), "left").select(
        "doc_id", keep.alias("keep_id"), F.coalesce("group_size", F.lit(1)).alias("group_size"),
        (keep == F.col("doc_id")).alias("kept"), "text_sha256")


def near_copies(spark: SparkSession, root: str) -> DataFrame:
    """For every document, its group of near copies by shingles of four words."""
    groups = minhash.near_duplicates(read(spark, root, "documents"), shingle_words=4)
    return groups.withColumn("kept", F.col("doc_id") == F.col("component_id"))


def repeated_passages(spark: SparkSession, root: str) -> DataFrame:
    """For every document, how much of it repeats earlier documents, and a digest of the rest."""
    cleaned = repeated_text.without_repeats(read(spark, root, "documents"))
    removed = F.aggregate(F.zip_with("ends", "starts", lambda e, s: e - s), F.lit(0).cast("long"), lambda a, x: a + x)
    return cleaned.select("doc_id", "n_bytes", removed.alias("n_removed"), F.size("starts").cast("long").alias("n_spans"),
                          F.sha2("kept", 256).alias("kept_sha256"))


def repeated_lines(spark: SparkSession, root: str) -> DataFrame:
    """All documents without the runs of three or more lines, or of over 50 words, that repeat earlier ones."""
    return line_runs.without_repeated_lines(read(spark, root, "documents"))


def text_scores(spark: SparkSession, root: str) -> DataFrame:
    """Every document's probability, learnt from nine tenths of them."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 10 == 0
    return suffix_tree.score_texts(read(spark, root, "documents"), held_out)


def quality_scores(spark: SparkSession, root: str) -> DataFrame:
    """Every document's quality, learnt from two thirds of the labels; the others can measure it."""
    docs, held_out = read(spark, root, "documents"), F.crc32(F.col("doc_id").cast("string")) % 3 == 1
    model = quality.train(docs, read(spark, root, "labels").where(~held_out))
    return quality.score_quality(docs, model).select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def nearest_vectors(spark: SparkSession, root: str) -> DataFrame:
    """The ten nearest vectors of every hundredth one, by exact inner product."""
    return topk_search.top_k(read(spark, root, "embeddings"), F.col("vec_id") % 100 == 0)


def piece_digests(spark: SparkSession, root: str) -> DataFrame:
    """Every document encoded into pieces and decoded again, as digests."""
    return piece_bpe.round_trip_digests(read(spark, root, "documents"), tokenizer_file("piece_bpe_32k.model"))


def source_divergence(spark: SparkSession, root: str) -> DataFrame:
    """How the word use of each source differs from its language's other sources, and its ten most typical terms."""
    return divergence.source_divergence(read(spark, root, "documents"))


def secrets(spark: SparkSession, root: str) -> DataFrame:
    """The credentials in every document, with a digest of those that patterns find."""
    found = secret_scan.find_secrets(read(spark, root, "documents"))
    return found.select("doc_id", "n_assign", "n_access", "n_hex", F.sha2("base_spans", 256).alias("base_sha256"), "spans",
                        "n_live", "n_copied", "most_repositories")
