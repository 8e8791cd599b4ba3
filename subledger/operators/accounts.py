"""Accounts that belong to one customer: who is connected, and what their rows become when they are merged."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from subledger.session import cut_lineage


def connected_accounts(pairs: DataFrame) -> DataFrame:
    """id, kept_id: for every account in ``pairs`` (two id columns), the lowest id it is connected to, itself included.

    Every round an account takes the lowest id that its neighbours know, then the one which that account knows,
    so long chains take few rounds. Order and repetition of pairs don't matter.
    """
    a, b = (F.col(c).cast("bigint") for c in pairs.columns)
    one_way = pairs.select(a.alias("id"), b.alias("other")).where(F.col("id").isNotNull() & F.col("other").isNotNull())
    both_ways = one_way.unionByName(one_way.select(F.col("other").alias("id"), F.col("id").alias("other")))
    links = cut_lineage(both_ways.distinct())
    found = cut_lineage(links.groupBy("id").agg(F.least("id", F.min("other")).alias("kept_id")))
    # Known ids only ever fall, so an unchanged sum means that no account learnt anything.
    total = F.sum(F.col("kept_id").cast("decimal(38,0)"))
    before, now = None, found.agg(total).first()[0]
    while now != before:
        known = found.select(F.col("id").alias("other"), F.col("kept_id").alias("known"))
        heard = links.join(known, "other").groupBy("id").agg(F.min("known").alias("heard"))
        nearer = cut_lineage(found.join(heard, "id").select("id", F.least("kept_id", "heard").alias("kept_id")))
        further = nearer.select(F.col("id").alias("kept_id"), F.col("kept_id").alias("further"))
        found = cut_lineage(nearer.join(further, "kept_id").select("id", F.col("further").alias("kept_id")))
        before, now = now, found.agg(total).first()[0]
    return found


def merged_accounts(subscribers: DataFrame, members: DataFrame) -> DataFrame:
    """kept_id with its new balance, last_payment_date and suspended, over all ``members`` (id, kept_id) of a customer.

    A sum beyond the balance's type fails the job.
    """
    return subscribers.join(members, "id").groupBy("kept_id").agg(
        F.sum("balance").cast(subscribers.schema["balance"].dataType).alias("balance"),
        F.max("last_payment_date").alias("last_payment_date"), F.max("suspended").alias("suspended"))


def replace_merged(subscribers: DataFrame, removed: DataFrame, merged: DataFrame) -> DataFrame:
    """``subscribers`` without the ``removed`` accounts, and with the ``merged`` values of the kept ones."""
    values = merged.select(F.col("kept_id").alias("id"), F.struct(*merged.columns).alias("__new"))
    rows = subscribers.join(removed.select("id"), "id", "left_anti").join(values, "id", "left")
    changed = F.col("__new").isNotNull()
    return rows.select(*[F.when(changed, F.col("__new")[c]).otherwise(F.col(c)).alias(c)
                         if c in merged.columns else F.col(c) for c in subscribers.columns])


def refer_to_kept(rows: DataFrame, column: str, removed: DataFrame) -> DataFrame:
    """``rows`` whose ``column`` named a removed account now name the kept one; nothing else changes."""
    kept = removed.select(F.col("id").alias(column), F.col("kept_id").alias("__kept"))
    return rows.join(kept, column, "left").withColumn(column, F.coalesce("__kept", column)).select(*rows.columns)
