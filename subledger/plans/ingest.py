"""Ingest jobs: validate a batch, append accepted rows and quarantine the rest, in one snapshot."""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from subledger.operators import ingest, screening
from subledger.operators.changes import ConstraintViolation
from subledger.operators.audit import job_clock
from subledger.plans.common import AS_OF, job_actor, open_snapshot
from subledger.sources.snapshots import Snapshot, publish


def _publish(spark, snap, accepted: dict[str, DataFrame], quarantine: dict[str, DataFrame], verdicts: DataFrame,
             on_error: str) -> DataFrame:
    """Append accepted rows and write the quarantines in one snapshot; return the verdicts.

    ``on_error='raise'`` refuses the whole batch, publishing nothing, when any
    row is rejected (as a failing statement aborts its transaction);
    ``'quarantine'`` sets rejected rows aside and accepts the rest.
    """
    if on_error == "raise":
        rejected = verdicts.where(~F.col("accepted")).groupBy("reject_reason").count().collect()
        if rejected:
            raise ConstraintViolation(f"{', '.join(accepted)} batch refused: " + ", ".join(
                f"{r['reject_reason']}={r['count']}" for r in rejected))
    elif on_error != "quarantine":
        raise ValueError(f"on_error must be 'raise' or 'quarantine', got {on_error!r}")
    new, known = split_quarantine(snap, quarantine)
    publish(spark, new, base=snap, appended=accepted | known)
    return verdicts


def split_quarantine(snap: Snapshot, quarantine: dict[str, DataFrame]) -> tuple[dict[str, DataFrame], dict[str, DataFrame]]:
    """Quarantine tables to create and those to append to, so that rows of earlier batches stay."""
    known = {n for n in quarantine if snap.published and n in snap.paths}
    return ({n: rows for n, rows in quarantine.items() if n not in known}, {n: quarantine[n] for n in known})


def subscriber_ingest(spark: SparkSession, root: str, as_of: dt.date = AS_OF,
                      on_error: str = "quarantine") -> DataFrame:
    """Validate new subscribers; append the accepted ones and quarantine the rest with a reason."""
    snap = open_snapshot(spark, root)
    batch = snap.table("subscriber_batch")
    under = screening.underpaying_subscribers(snap.table("subscriptions"), snap.table("services"),
                                              snap.table("packages"), snap.table("payments"), as_of,
                                              only=batch.select("id"))
    result = ingest.ingest_subscribers(batch, snap.business("subscribers"), under)
    return _publish(spark, snap, {"subscribers": result.accepted}, {"subscriber_quarantine": result.rejected}, result.verdicts, on_error)


def subscription_request_ingest(spark: SparkSession, root: str, as_of: dt.date = AS_OF, actor: str | None = None,
                                at: dt.datetime | None = None, on_error: str = "quarantine") -> DataFrame:
    """Turn requests by name into stamped, numbered subscriptions; quarantine the rest."""
    snap = open_snapshot(spark, root)
    result = ingest.ingest_subscription_requests(
        snap.table("subscription_requests"), snap.table("subscriptions"), snap.table("subscribers"),
        snap.table("services"), snap.table("packages"), snap.table("payments"), as_of,
        actor or job_actor(spark), at or job_clock())
    return _publish(spark, snap, {"subscriptions": result.accepted}, {"request_quarantine": result.rejected}, result.verdicts, on_error)


def movie_order_ingest(spark: SparkSession, root: str, as_of: dt.date = AS_OF, actor: str | None = None,
                       at: dt.datetime | None = None, on_error: str = "quarantine") -> DataFrame:
    """Validate incoming movie orders; append the accepted ones and quarantine the rest."""
    snap = open_snapshot(spark, root)
    result = ingest.ingest_movie_orders(snap.table("order_batch"), snap.table("movie_orders"),
                                        snap.table("subscribers"), snap.table("movies"), as_of,
                                        actor or job_actor(spark), at or job_clock())
    return _publish(spark, snap, {"movie_orders": result.accepted}, {"order_quarantine": result.rejected}, result.verdicts, on_error)


def checked_payments(snap: Snapshot, actor: str, at: dt.datetime) -> ingest.IngestResult:
    """The waiting ledger entries, validated."""
    return ingest.ingest_entries(
        snap.table("payment_batch").dropDuplicates(), snap.table("payments"), "payments",
        {"subscriber_id": snap.table("subscribers")}, ["received_at", "subscriber_id", "payment_date", "amount"], actor, at)


def payment_ingest(spark: SparkSession, root: str, actor: str | None = None, at: dt.datetime | None = None,
                   on_error: str = "quarantine") -> DataFrame:
    """Validate incoming ledger entries; append the accepted ones and quarantine the rest with a reason."""
    snap = open_snapshot(spark, root)
    result = checked_payments(snap, actor or job_actor(spark), at or job_clock())
    return _publish(spark, snap, {"payments": result.accepted}, {"payment_quarantine": result.rejected}, result.verdicts, on_error)


def catalogue_ingest(spark: SparkSession, root: str, actor: str | None = None, at: dt.datetime | None = None,
                     on_error: str = "quarantine") -> DataFrame:
    """Validate incoming services, packages and movies; append them to their catalogues, all three or none.

    Returns table_name, id, name (a movie's title), price, received_at, accepted and reject_reason.
    """
    snap = open_snapshot(spark, root)
    actor, at = actor or job_actor(spark), at or job_clock()
    offers = snap.table("offer_batch").dropDuplicates()
    batches = {
        "services": offers.where("NOT is_package").withColumn("id", F.col("service_id")),
        "packages": offers.where("is_package").withColumn("id", F.col("package_id")),
        "movies": snap.table("movie_batch").dropDuplicates(),
    }
    results, verdicts = {}, []
    for name, batch in batches.items():
        title, price = ("title", "price") if name == "movies" else ("name", "monthly_price")
        results[name] = ingest.ingest_entries(batch, snap.table(name), name, {}, ["received_at", title, price], actor, at)
        verdicts.append(results[name].verdicts.select(
            F.lit(name).alias("table_name"), "id", F.col(title).alias("name"), F.col(price).alias("price"), "received_at",
            "accepted", "reject_reason"))
    offered = results["services"].rejected.unionByName(results["packages"].rejected).drop("id")
    return _publish(spark, snap, {name: result.accepted for name, result in results.items()},
                    {"offer_quarantine": offered, "movie_quarantine": results["movies"].rejected},
                    reduce(DataFrame.unionByName, verdicts), on_error)
