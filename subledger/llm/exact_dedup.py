"""Exact duplicates by progressive refinement: length, then prefix hash, then full hash."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from subledger.llm.texts import cut_lineage, texts


def _shared_slots(rows: DataFrame, slot: Column) -> DataFrame:
    """Slots that hold more than one row. There are never more of them than slots, so they can be broadcast."""
    return rows.groupBy(slot.alias("slot")).agg(F.count("*").alias("n")).where("n > 1").select("slot")


def exact_duplicates(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", keep: str = "largest", prefix_chars: int = 64,
    slots: int = 1 << 20,
) -> DataFrame:
    """Documents whose text occurs more than once: ``doc_id``, ``keep_id``, ``group_size``.

    ``keep`` says which id of a group ``keep_id`` is, the ``largest`` or the ``smallest``.

    Rows are first grouped by the text's length, the survivors by a hash of the first ``prefix_chars``
    characters, and only texts that still share a group are read in full and hashed. The first two
    groupings go into a fixed number of ``slots``, so that what is broadcast has a fixed bound; rows that
    merely share a slot part ways at the full hash. A larger corpus wants more slots; with too few, more
    texts are hashed in full and the result is the same.

    A null text equals an empty one. Rows that repeat an id are one document: they count in
    ``group_size`` and share the decision. Rows without an id can't be told apart and are left out.
    """
    documents = texts(docs, id_col, text_col).where("doc_id IS NOT NULL")
    length = F.octet_length("text")
    by_length = F.pmod(F.xxhash64(length), F.lit(slots))
    by_prefix = F.pmod(F.xxhash64(length, F.substring("text", 1, prefix_chars)), F.lit(slots))
    keys = cut_lineage(documents.select(by_length.alias("length_slot"), by_prefix.alias("prefix_slot")))
    lengths = _shared_slots(keys, F.col("length_slot")).withColumnRenamed("slot", "length_slot")
    prefixes = _shared_slots(keys.join(F.broadcast(lengths), "length_slot", "left_semi"), F.col("prefix_slot"))
    survivors = documents.withColumn("slot", by_prefix).join(F.broadcast(prefixes), "slot", "left_semi")
    members = cut_lineage(survivors.select("doc_id", F.sha2("text", 256).alias("digest")))
    chosen = {"largest": F.max, "smallest": F.min}[keep]
    groups = members.groupBy("digest").agg(chosen("doc_id").alias("keep_id"), F.count("*").alias("group_size"))
    # Stored first, so that adaptive execution can split the rows of a text that is copied very often.
    groups = cut_lineage(groups.where("group_size > 1"))
    return members.join(groups, "digest").select("doc_id", "keep_id", "group_size").distinct()


def drop_exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with all its columns, but of equal texts only the row with the largest id."""
    copies = exact_duplicates(docs, id_col, text_col).where("doc_id <> keep_id").select(F.col("doc_id").alias("__copy"))
    return docs.join(copies, F.col(id_col) == F.col("__copy"), "left_anti")
