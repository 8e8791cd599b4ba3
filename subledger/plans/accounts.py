"""Merging of accounts that turned out to be one customer's."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from subledger.operators import accounts
from subledger.operators.changes import matching
from subledger.plans.common import open_snapshot
from subledger.schema import referencing
from subledger.session import cut_lineage
from subledger.sources.snapshots import publish, rewrite_touched


def merge_accounts(spark: SparkSession, root: str, pairs: DataFrame) -> DataFrame:
    """Merge subscribers that ``pairs`` (two id columns) connect into the one with the lowest id; publish all tables at once.

    The kept account gets the sum of all balances, the latest payment date, and is suspended if any was. Rows of other
    tables that refer to a removed account then refer to the kept one. Pairs with an unknown id are ignored.
    Returns one row per removed account: id, kept_id, balance (the kept account's new one) and moved_rows.
    """
    snap = open_snapshot(spark, root)
    subscribers = snap.table("subscribers")
    for column in pairs.columns:
        pairs = pairs.join(subscribers.select(F.col("id").alias(column)), column, "left_semi")
    members = accounts.connected_accounts(pairs)
    removed = cut_lineage(members.where("id <> kept_id"))
    members = matching(members, removed.select("kept_id").distinct())
    merged = cut_lineage(accounts.merged_accounts(subscribers, members))

    rewritten = {"subscribers": rewrite_touched(
        snap, "subscribers", lambda rows: matching(rows, members.select("id")),
        lambda rows: accounts.replace_merged(rows, removed, merged))}
    moved = []
    for name, key in referencing("subscribers"):
        old = removed.select(F.col("id").alias(key.column))
        rewritten[name] = rewrite_touched(
            snap, name, lambda rows, old=old: matching(rows, old),
            lambda rows, key=key: accounts.refer_to_kept(rows, key.column, removed))
        # Counted before the join, as one account may have very many rows.
        moved.append(snap.table(name).groupBy(F.col(key.column).alias("id")).agg(F.count(F.lit(1)).alias("n")))
    counts = matching(reduce(DataFrame.unionByName, moved), removed.select("id")).groupBy("id").agg(F.sum("n").alias("n"))
    report = cut_lineage(removed.join(merged.select("kept_id", "balance"), "kept_id").join(counts, "id", "left").select(
        "id", "kept_id", "balance", F.coalesce("n", F.lit(0)).alias("moved_rows")))
    publish(spark, {}, base=snap, rewritten=rewritten)
    return report
