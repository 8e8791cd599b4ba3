"""What the text operators share: reading texts, dealing them into blocks, freezing intermediate tables."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from subledger.session import cut_lineage

__all__ = ["cut_lineage", "read", "texts", "texts_of", "text_blocks"]


def read(spark: SparkSession, root: str, table: str) -> DataFrame:
    """The stored ``table`` of a folder."""
    return spark.read.parquet(f"{root}/{table}.parquet")


def texts(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Only ``doc_id`` and ``text`` of ``docs``; a null text is empty."""
    return docs.select(F.col(id_col).cast("long").alias("doc_id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))


def text_blocks(documents: DataFrame, block_bytes: int, least: int = 256) -> DataFrame:
    """Deal ``documents`` (``doc_id``, ``text``) into blocks of about ``block_bytes``, by a hash of the id.

    A block is what one task holds at a time; their number follows the size of the input. Plans that
    group the result by ``block`` more than once share a single shuffle of the texts.
    """
    total = documents.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = max(least, math.ceil(total / block_bytes))
    return documents.withColumn("block", F.pmod(F.xxhash64("doc_id"), F.lit(blocks)).cast("int"))


def texts_of(documents: DataFrame, ids: DataFrame, slots: int = 1 << 20) -> DataFrame:
    """The ``documents`` whose ``doc_id`` is in the stored table ``ids``.

    Most of the others are left out before texts are shuffled, by the slots that hashes of the ids fall in.
    Their number is fixed, so they can be broadcast; a very long list of ids wants more of them.
    """
    slot = F.pmod(F.xxhash64("doc_id"), F.lit(slots))
    near = documents.withColumn("slot", slot).join(F.broadcast(ids.select(slot.alias("slot")).distinct()), "slot", "left_semi")
    return near.drop("slot").join(ids.hint("merge"), "doc_id", "left_semi")
