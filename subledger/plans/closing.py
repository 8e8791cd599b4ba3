"""Jobs that combine several others into one published change."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from subledger.operators import billing, screening
from subledger.operators.audit import job_clock
from subledger.plans.common import AS_OF, BILLING_ACTOR, job_actor, open_snapshot
from subledger.plans.ingest import checked_payments, split_quarantine
from subledger.session import cut_lineage
from subledger.sources.snapshots import publish


def month_end_close(spark: SparkSession, root: str, as_of: dt.date = AS_OF, actor: str | None = None,
                    at: dt.datetime | None = None) -> DataFrame:
    """Take in waiting ledger entries, suspend subscribers in arrears, bill the month of ``as_of``, and publish it all at once.

    Each stage works on the tables as the one before leaves them: entries just taken in count as payments when
    suspending, this run's charges don't. Readers see all changes or none. Returns, per subscriber, id,
    entries_taken, amount_taken, suspended, newly_suspended, charge and balance.
    """
    snap = open_snapshot(spark, root)
    at = at or job_clock()
    subscribers, subscriptions, services, packages = snap.tables("subscribers", "subscriptions", "services", "packages")
    taken = checked_payments(snap, actor or job_actor(spark), at)
    entries = cut_lineage(taken.accepted)
    payments = snap.table("payments").unionByName(entries, allowMissingColumns=True)
    flagged = cut_lineage(screening.flagged_subscribers(subscriptions, services, packages, payments, as_of).distinct())
    run = billing.bill(screening.suspend(subscribers, flagged), subscriptions, services, payments, as_of.month, as_of.year,
                       BILLING_ACTOR, at)
    # The report and the new table read the same rows.
    after = cut_lineage(run.subscribers)
    new, known = split_quarantine(snap, {"payment_quarantine": taken.rejected})
    publish(spark, new | {"subscribers": after.drop("newly_suspended")}, base=snap,
            appended=known | {"payments": entries.unionByName(run.ledger_rows)})
    sums = entries.groupBy(F.col("subscriber_id").alias("id")).agg(
        F.count(F.lit(1)).alias("entries_taken"), F.sum("amount").cast("decimal(20,2)").alias("amount_taken"))
    charges = run.charges.select(F.col("subscriber_id").alias("id"), F.col("amount").alias("charge"))
    return after.join(sums, "id", "left").join(charges, "id", "left").select(
        "id", F.coalesce("entries_taken", F.lit(0)).cast("long").alias("entries_taken"),
        F.coalesce("amount_taken", F.lit(0)).cast("decimal(20,2)").alias("amount_taken"), "suspended", "newly_suspended", "charge", "balance")
