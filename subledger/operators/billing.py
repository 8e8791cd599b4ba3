"""Set-based monthly billing.

A subscription is in force on day ``d`` when ``start_date <= d`` and its end is
open (NULL) or ``end_date >= d``. A subscriber's charge for a month is the sum
of the service prices of its subscriptions in force on the month's first day:
every subscription counts (repeats and overlaps included), packages and movies
are not billed, suspension does not matter and a zero sum is still a charge.

Billing never loops over subscribers. Charges are one grouped aggregate; the
balance update is one join; the ledger rows are the same aggregate with
sequential ids. Catalogue joins (services) are left to Spark's size-checked
broadcast, and the per-subscriber aggregate is combined map-side before it
shuffles, so a subscriber with a huge share of rows costs one partial row per
task.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from subledger.functions.dates import first_of_month
from subledger.functions.money import to_money
from subledger.operators.audit import stamp_inserted
from subledger.operators.keys import max_key, number_rows
from subledger.session import cut_lineage


def in_force(start: Column, end: Column, day: Column) -> Column:
    return (start <= day) & (end.isNull() | (end >= day))


def active_subscriptions(subscriptions: DataFrame, services: DataFrame, month: int, year: int) -> DataFrame:
    """Subscriptions in force on the first day of the month, with their service price."""
    day = F.lit(first_of_month(year, month))
    active = subscriptions.where(in_force(F.col("start_date"), F.col("end_date"), day))
    prices = services.select(F.col("id").alias("service_id"), "monthly_price")
    return active.join(prices, "service_id").select(
        "id", "subscriber_id", "service_id", "start_date", "end_date", "monthly_price")


def monthly_charges(subscriptions: DataFrame, services: DataFrame, month: int, year: int) -> DataFrame:
    """subscriber_id, amount: the month's charge of every subscriber with an active subscription.

    A sum beyond DECIMAL(10,2) fails the job.
    """
    active = active_subscriptions(subscriptions.select("id", "subscriber_id", "service_id", "start_date", "end_date"),
                                  services, month, year)
    return active.groupBy("subscriber_id").agg(to_money(F.sum("monthly_price")).alias("amount"))


@dataclass
class BillingRun:
    """Outcome of a billing run: the new subscribers table, the ledger rows to
    append, and the charges (subscriber_id, amount[, payment_date]) they come
    from, materialised once so every output reads the same figures."""

    subscribers: DataFrame
    ledger_rows: DataFrame
    charges: DataFrame

    def report(self, subscribers: DataFrame | None = None) -> DataFrame:
        """id, balance, charge per subscriber (charge NULL when not billed).

        Pass the published subscribers table to report the stored balances.
        """
        base = (subscribers if subscribers is not None else self.subscribers).select("id", "balance")
        per_subscriber = self.charges.groupBy(F.col("subscriber_id").alias("id")).agg(
            to_money(F.sum("amount")).alias("charge"))
        return base.join(per_subscriber, "id", "left").select("id", "balance", "charge")


def apply_charges(subscribers: DataFrame, charges: DataFrame) -> DataFrame:
    """Raise balances by ``charges`` (subscriber_id, amount); adds a ``charge`` column."""
    joined = subscribers.join(
        charges.select(F.col("subscriber_id").alias("id"), F.col("amount").alias("charge")), "id", "left")
    balance = F.when(F.col("charge").isNull(), F.col("balance")).otherwise(to_money(F.col("balance") + F.col("charge")))
    return joined.withColumn("balance", balance).select(*subscribers.columns, "charge")


def ledger_entries(charges: DataFrame, payments: DataFrame, actor: str, at: dt.datetime) -> DataFrame:
    """Ledger rows for ``charges`` (subscriber_id, amount, payment_date).

    New ids continue above every payment id, in order of date then subscriber,
    and the rows carry insert stamps.
    """
    numbered = number_rows(charges.select("subscriber_id", "amount", "payment_date"),
                           ["payment_date", "subscriber_id"], max_key(payments), "id")
    return stamp_inserted(numbered.select("id", "subscriber_id", "amount", "payment_date"), "payments", actor, at)


def of_subscribers(charges: DataFrame, subscribers: DataFrame) -> DataFrame:
    """Only charges whose subscriber exists."""
    return charges.join(subscribers.select(F.col("id").alias("subscriber_id")), "subscriber_id", "left_semi")


def bill(subscribers: DataFrame, subscriptions: DataFrame, services: DataFrame, payments: DataFrame,
         month: int, year: int, actor: str, at: dt.datetime, subscriber_id: int | None = None) -> BillingRun:
    """Bill every subscriber (or one, when ``subscriber_id`` is given) for a month."""
    if subscriber_id is not None:
        subscriptions = subscriptions.where(F.col("subscriber_id") == F.lit(subscriber_id))
        subscribers = subscribers.where(F.col("id") == F.lit(subscriber_id))
    charges = of_subscribers(monthly_charges(subscriptions, services, month, year), subscribers)
    # The balances, the ledger rows and the report all read the charges: compute them once.
    charges = cut_lineage(charges)
    updated = apply_charges(subscribers, charges)
    ledger = ledger_entries(charges.withColumn("payment_date", F.lit(first_of_month(year, month))), payments, actor, at)
    return BillingRun(updated.drop("charge"), ledger, charges)


def unbilled_charges(subscriptions: DataFrame, services: DataFrame, payments: DataFrame,
                     month: int, year: int) -> DataFrame:
    """Charges of a month that the ledger does not hold yet.

    A subscriber counts as billed when a ledger row has its subscriber_id, the
    month's first day and the same amount. Only that one day of the ledger is
    read, so the check stays cheap however long the ledger grows.
    """
    day = first_of_month(year, month)
    charges = monthly_charges(subscriptions, services, month, year)
    billed = payments.where(F.col("payment_date") == F.lit(day)).select(
        "subscriber_id", F.col("amount").alias("billed_amount"))
    pending = charges.join(
        billed, (charges.subscriber_id == billed.subscriber_id) & (charges.amount == billed.billed_amount),
        "left_anti")
    return pending.select("subscriber_id", "amount", F.lit(day).alias("payment_date"))


def resume_billing(subscribers: DataFrame, subscriptions: DataFrame, services: DataFrame, payments: DataFrame,
                   month: int, year: int, actor: str, at: dt.datetime) -> BillingRun:
    """Bill only the subscribers whose charge for the month is not in the ledger yet."""
    pending = unbilled_charges(subscriptions, services, payments, month, year)
    pending = cut_lineage(of_subscribers(pending, subscribers))
    updated = apply_charges(subscribers, pending.select("subscriber_id", "amount"))
    ledger = ledger_entries(pending, payments, actor, at)
    return BillingRun(updated.drop("charge"), ledger, pending)


def _covering(subscriptions: DataFrame, first_month: dt.date, last_month: dt.date) -> tuple[DataFrame, Column, Column]:
    """The subscriptions in force on any first-of-month day in the range, and each one's first and last such day."""
    first = F.greatest(F.lit(first_month), F.add_months(F.trunc(F.date_sub("start_date", 1), "month"), 1))
    last = F.least(F.lit(last_month), F.coalesce(F.trunc("end_date", "month"), F.lit(last_month)))
    covering = subscriptions.where(
        (F.col("start_date") <= F.lit(last_month)) & (F.col("end_date").isNull() | (F.col("end_date") >= F.lit(first_month))))
    return covering.where(first <= last), first, last


def within_month_starts(subscriptions: DataFrame, first_month: dt.date, last_month: dt.date) -> DataFrame:
    """The subscriptions in force on any first-of-month day in the range, with the first and last such day as their dates."""
    covering, first, last = _covering(subscriptions, first_month, last_month)
    return covering.withColumns({"start_date": first, "end_date": last})


def month_starts_between(subscriptions: DataFrame, first_month: dt.date, last_month: dt.date) -> DataFrame:
    """One row per subscription and first-of-month day in the range on which it is in force.

    Each subscription expands to the months that its period covers, so the work
    stays proportional to the table.
    """
    covering, first, last = _covering(subscriptions, first_month, last_month)
    return covering.withColumn("month", F.explode(F.sequence(first, last, F.expr("INTERVAL 1 MONTH"))))


def month_starts_in_force(subscriptions: DataFrame, year: int) -> DataFrame:
    """One row per subscription and first-of-month day of ``year`` on which it is in force."""
    return month_starts_between(subscriptions, dt.date(year, 1, 1), dt.date(year, 12, 1))


def charges_by_month(subscriptions: DataFrame, services: DataFrame, year: int) -> DataFrame:
    """subscriber_id, month (first day), amount for every month of ``year``; each must fit DECIMAL(10,2)."""
    months = month_starts_in_force(subscriptions.select("subscriber_id", "service_id", "start_date", "end_date"), year)
    prices = services.select(F.col("id").alias("service_id"), "monthly_price")
    return months.join(prices, "service_id").groupBy("subscriber_id", "month").agg(
        to_money(F.sum("monthly_price")).alias("amount"))


def backfill_year(subscribers: DataFrame, subscriptions: DataFrame, services: DataFrame, payments: DataFrame,
                  year: int, actor: str, at: dt.datetime) -> BillingRun:
    """Twelve monthly runs in order, computed as one job.

    Running balances are checked month by month against DECIMAL(10,2), as twelve
    separate runs would; the window is partitioned by subscriber and holds at
    most twelve rows each. ``charges`` holds one row per subscriber and month.
    """
    monthly = cut_lineage(of_subscribers(charges_by_month(subscriptions, services, year), subscribers))
    starting = subscribers.select(F.col("id").alias("subscriber_id"), F.col("balance").alias("start_balance"))
    running = monthly.join(starting, "subscriber_id").withColumn(
        "running_balance",
        to_money(F.col("start_balance") + F.sum("amount").over(
            Window.partitionBy("subscriber_id").orderBy("month").rowsBetween(Window.unboundedPreceding, 0))))
    final = running.groupBy(F.col("subscriber_id").alias("id")).agg(
        F.max_by("running_balance", "month").alias("final_balance"))
    new_subscribers = subscribers.join(final, "id", "left").withColumn(
        "balance", F.coalesce("final_balance", "balance")).select(*subscribers.columns)
    ledger = ledger_entries(monthly.withColumnRenamed("month", "payment_date"), payments, actor, at)
    return BillingRun(new_subscribers, ledger, monthly)


def year_report(subscribers: DataFrame, monthly: DataFrame) -> DataFrame:
    """id, months_billed, total_charged (DECIMAL(12,2)), balance from a year's monthly charges."""
    per_subscriber = monthly.groupBy(F.col("subscriber_id").alias("id")).agg(
        F.count(F.lit(1)).cast("int").alias("months_billed"),
        F.sum("amount").cast("decimal(12,2)").alias("total_charged"))
    return subscribers.select("id", "balance").join(per_subscriber, "id", "left").select(
        "id", F.coalesce("months_billed", F.lit(0)).alias("months_billed"),
        F.coalesce("total_charged", F.lit(0).cast("decimal(12,2)")).alias("total_charged"), "balance")


def revenue_by_service(subscriptions: DataFrame, services: DataFrame, year: int) -> DataFrame:
    """month, service_id, active_subscriptions, revenue for each month of ``year``."""
    months = month_starts_in_force(subscriptions.select("service_id", "start_date", "end_date"), year)
    counts = months.groupBy("month", "service_id").agg(F.count(F.lit(1)).alias("active_subscriptions"))
    prices = services.select(F.col("id").alias("service_id"), "monthly_price")
    return counts.join(prices, "service_id").select(
        "month", "service_id", "active_subscriptions",
        (F.col("active_subscriptions") * F.col("monthly_price")).cast("decimal(20,2)").alias("revenue"))
