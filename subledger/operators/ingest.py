"""Validated ingest of incoming batches.

Each pipeline deduplicates redeliveries, applies defaults, evaluates every rule
as a column over the whole batch (joins against per-key aggregates and key
sets, never per-row lookups), gives each row the first reason that applies,
numbers the accepted rows that arrived without a key, and stamps them. The
result holds every distinct batch row with ``accepted`` and ``reject_reason``;
the jobs append the accepted rows and write the rejected ones to a quarantine
table in the same published snapshot.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from subledger.functions.money import zero_money
from subledger.operators.audit import stamp_inserted
from subledger.operators.constraints import conform, missing_required, present_values, repeated_values, with_flag
from subledger.operators.keys import max_key, number_rows
from subledger.operators.screening import ages, in_arrears, only_keys, payment_totals, underage
from subledger.schema import SPECS, TableSpec
from subledger.session import cut_lineage


@dataclass
class IngestResult:
    """Per-row verdicts, the rows to append, and the whole incoming rows that were rejected, with their reason."""

    verdicts: DataFrame
    accepted: DataFrame
    rejected: DataFrame


def first_reason(*rules: tuple[Column, str]) -> Column:
    """The label of the first rule that holds, else NULL."""
    out = None
    for condition, label in rules:
        cond = F.coalesce(condition, F.lit(False))
        out = F.when(cond, F.lit(label)) if out is None else out.when(cond, F.lit(label))
    return out


def _union_ids(*frames: DataFrame) -> DataFrame:
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def ingest_subscribers(batch: DataFrame, subscribers: DataFrame, underpaying: DataFrame) -> IngestResult:
    """Validate new sign-ups.

    Reasons in order: underpaid (a given id flagged by the underpayment rule),
    null_required (name, address or phone), duplicate_key (id already used or
    shared by distinct batch rows), duplicate_phone (phone already used or
    shared by distinct batch rows; every sharer is rejected).
    """
    rows = conform(batch.dropDuplicates(), "subscribers", keep=["received_at"])
    rows = with_flag(rows, "id", underpaying.select(F.col("subscriber_id").alias("__v")), "__underpaid")
    rows = with_flag(rows, "id", _union_ids(present_values(subscribers, "id", rows, "id"),
                                            repeated_values(rows, "id")), "__dup_id")
    rows = with_flag(rows, "phone", _union_ids(present_values(subscribers, "phone", rows, "phone"),
                                               repeated_values(rows, "phone")), "__dup_phone")
    reason = first_reason(
        (F.col("__underpaid"), "underpaid"),
        (F.size(missing_required(["name", "address", "phone"])) > 0, "null_required"),
        (F.col("__dup_id"), "duplicate_key"),
        (F.col("__dup_phone"), "duplicate_phone"))
    judged = rows.withColumn("reject_reason", reason).withColumn("accepted", F.col("reject_reason").isNull())
    # Frozen once: every later branch (ids in use, numbering, verdicts) reads these rows.
    judged = cut_lineage(judged.drop("__underpaid", "__dup_id", "__dup_phone"))
    taken = _union_ids(subscribers.select("id"), judged.select("id"))
    fresh = number_rows(judged.where(F.col("accepted") & F.col("id").isNull()).drop("id"),
                        ["received_at", "name", "phone", "address", "balance", "suspended", "last_payment_date",
                         "date_of_birth"], max_key(taken), "id")
    verdicts = judged.where(~(F.col("accepted") & F.col("id").isNull())).unionByName(fresh.select(*judged.columns))
    accepted = verdicts.where("accepted").select(*subscribers.columns)
    return IngestResult(
        verdicts.select("id", "name", "phone", "received_at", "balance", "suspended", "accepted", "reject_reason"),
        accepted, verdicts.where("NOT accepted"))


def ingest_subscription_requests(requests: DataFrame, subscriptions: DataFrame, subscribers: DataFrame,
                                 services: DataFrame, packages: DataFrame, payments: DataFrame,
                                 as_of: dt.date | str, actor: str, at: dt.datetime) -> IngestResult:
    """Turn requests by service and package name into subscriptions.

    Each service whose name equals the request's exactly yields a candidate; a
    request matching none yields one row with a NULL service. Reasons in order:
    unknown_service, ambiguous_package, arrears, null_required (subscriber,
    start or end missing), orphan (unknown subscriber). Accepted candidates get
    new ids and surrogate numbers in order of received_at, request_id,
    service_id, and insert stamps.
    """
    reqs = requests.dropDuplicates(["request_id"])
    catalogue = services.select(F.col("id").alias("service_id"), F.col("name").alias("service_name"))
    package_names = packages.groupBy(F.col("name").alias("package_name")).agg(
        F.count(F.lit(1)).alias("__n_packages"), F.min("id").alias("__package_id"))
    totals = payment_totals(only_keys(payments, "subscriber_id", reqs.select("subscriber_id"))).select(
        "subscriber_id", F.col("last_payment_date").alias("__last"), F.col("total_paid").alias("__total"))
    cands = reqs.join(catalogue, "service_name", "left").join(package_names, "package_name", "left").join(
        totals, "subscriber_id", "left")
    cands = with_flag(cands, "subscriber_id", present_values(subscribers, "id", reqs, "subscriber_id"), "__known")
    reason = first_reason(
        (F.col("service_id").isNull(), "unknown_service"),
        (F.col("__n_packages") > 1, "ambiguous_package"),
        (in_arrears(F.col("__last"), F.coalesce(F.col("__total"), zero_money()), as_of), "arrears"),
        (F.size(missing_required(["subscriber_id", "start_date", "end_date"])) > 0, "null_required"),
        (~F.col("__known"), "orphan"))
    judged = cands.withColumn("package_id", F.when(F.col("__n_packages") == 1, F.col("__package_id"))).withColumn(
        "reject_reason", reason).withColumn("accepted", F.col("reject_reason").isNull()).drop(
        "__n_packages", "__package_id", "__last", "__total", "__known")
    judged = cut_lineage(judged)
    order = ["received_at", "request_id", "service_id"]
    good = judged.where("accepted")
    numbered = number_rows(good, order, max_key(subscriptions), "id")
    in_use = _union_ids(subscriptions.select("subscription_id"), reqs.select("subscription_id"))
    given = numbered.where(F.col("subscription_id").isNotNull())
    filled = number_rows(numbered.where(F.col("subscription_id").isNull()).drop("subscription_id"), order,
                         max_key(in_use, "subscription_id"), "subscription_id")
    good = given.unionByName(filled.select(*given.columns))
    accepted = stamp_inserted(good.select("id", "subscriber_id", "service_id", "package_id", "start_date",
                                          "end_date", "subscription_id"), "subscriptions", actor, at)
    verdict_cols = ["request_id", "service_id", "package_id", "subscription_id", "accepted", "reject_reason"]
    rejected = judged.where(~F.col("accepted"))
    verdicts = good.select(*verdict_cols).unionByName(
        rejected.withColumn("subscription_id", F.lit(None).cast("bigint")).select(*verdict_cols))
    return IngestResult(verdicts, accepted, rejected)


def ingest_movie_orders(batch: DataFrame, movie_orders: DataFrame, subscribers: DataFrame, movies: DataFrame,
                        as_of: dt.date | str, actor: str, at: dt.datetime, min_age: int = 18,
                        restricted_genre: str = "adult") -> IngestResult:
    """Validate incoming movie orders.

    Reasons in order: underage, null_required (subscriber missing),
    duplicate_key (id already used or shared by distinct batch rows), orphan
    (unknown subscriber or movie). Accepted rows without id get new ids above
    every id in use, and insert stamps.
    """
    rows = conform(batch.dropDuplicates(), "movie_orders", keep=["received_at"])
    rows = ages(rows, subscribers, movies, as_of)
    rows = with_flag(rows, "id", _union_ids(present_values(movie_orders, "id", rows, "id"),
                                            repeated_values(rows, "id")), "__dup_id")
    rows = with_flag(rows, "subscriber_id", present_values(subscribers, "id", rows, "subscriber_id"), "__known_sub")
    rows = with_flag(rows, "movie_id", present_values(movies, "id", rows, "movie_id"), "__known_movie")
    reason = first_reason(
        (underage(F.col("age"), F.col("genre"), min_age, restricted_genre), "underage"),
        (F.col("subscriber_id").isNull(), "null_required"),
        (F.col("__dup_id"), "duplicate_key"),
        (~F.col("__known_sub") | ~F.col("__known_movie"), "orphan"))
    cols = ["id", "subscriber_id", "movie_id", "order_date", "price", "received_at"]
    judged = rows.withColumn("reject_reason", reason).withColumn(
        "accepted", F.col("reject_reason").isNull()).select(*cols, "accepted", "reject_reason")
    judged = cut_lineage(judged)
    taken = _union_ids(movie_orders.select("id"), judged.select("id"))
    fresh = number_rows(judged.where(F.col("accepted") & F.col("id").isNull()).drop("id"),
                        ["received_at", "subscriber_id", "movie_id", "order_date", "price"], max_key(taken), "id")
    verdicts = judged.where(~(F.col("accepted") & F.col("id").isNull())).unionByName(fresh.select(*judged.columns))
    accepted = stamp_inserted(verdicts.where("accepted").select(*cols[:-1]), "movie_orders", actor, at)
    return IngestResult(verdicts, accepted, verdicts.where("NOT accepted"))


def ingest_entries(batch: DataFrame, table: DataFrame, spec: TableSpec | str, parents: dict[str, DataFrame],
                   order_by: list[str], actor: str, at: dt.datetime) -> IngestResult:
    """Validate new rows of any table with creator stamps against its declared constraints.

    ``batch`` has no repeated rows, the table's columns (absent ones take their defaults) and ``received_at``.
    ``parents`` maps the columns that must refer to existing rows to the tables they refer to. Reasons in order:
    null_required (a required column without default is missing), duplicate_key (id already used or shared by
    distinct batch rows; every sharer is rejected), orphan. Accepted rows without id get new ids above every stored
    or given one, in the order of ``order_by``. Rejected rows are kept as they came in.
    """
    spec = SPECS[spec] if isinstance(spec, str) else spec
    rows = conform(batch.withColumn("__row", F.struct(*batch.columns)), spec, keep=["received_at", "__row"])
    rows = with_flag(rows, "id", _union_ids(present_values(table, "id", rows, "id"), repeated_values(rows, "id")), "__used")
    for column, parent in parents.items():
        rows = with_flag(rows, column, present_values(parent, "id", rows, column), f"__known_{column}")
    required = [c for c in spec.required if c != spec.key]
    orphan = [F.col(c).isNotNull() & ~F.col(f"__known_{c}") for c in parents]
    reason = first_reason((F.size(missing_required(required)) > 0, "null_required"), (F.col("__used"), "duplicate_key"),
                          *[(condition, "orphan") for condition in orphan])
    judged = rows.withColumn("reject_reason", reason).withColumn("accepted", F.col("reject_reason").isNull())
    judged = cut_lineage(judged.select(*spec.business_columns, "received_at", "accepted", "reject_reason", "__row"))
    unnumbered = F.col("accepted") & F.col("id").isNull()
    taken = _union_ids(table.select("id"), judged.select("id"))
    fresh = number_rows(judged.where(unnumbered).drop("id"), order_by, max_key(taken), "id")
    verdicts = judged.where(~unnumbered).unionByName(fresh)
    accepted = stamp_inserted(verdicts.where("accepted").select(*spec.business_columns), spec, actor, at)
    return IngestResult(verdicts.drop("__row"), accepted, judged.where("NOT accepted").select("__row.*", "reject_reason"))
