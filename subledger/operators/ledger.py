"""Checks and corrections of the payment ledger, and what its entries say about customers.

Every entry, a billed charge or a payment, adds its amount to the balance. Entries are summed per subscriber and day
before they meet anything else, so an account with a very large share of the ledger costs no task more than one row
per day.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from subledger.functions.money import to_money
from subledger.operators.billing import month_starts_between, within_month_starts

TOTAL = "decimal(20,2)"


def reconcile(subscribers: DataFrame, balances: DataFrame, payments: DataFrame) -> DataFrame:
    """Compare stored balances with earlier ones plus all entries since.

    ``balances`` (subscriber_id, taken_on, balance) gives each subscriber a cut-off date of its own: the balance is
    that at the end of this day, so entries dated on it are in it already. Returns id, taken_on, snapshot_balance,
    ledger_total, expected_balance, balance, drift and drifted; all but id and balance are NULL without an earlier balance.
    """
    earlier = balances.select("subscriber_id", "taken_on", F.col("balance").alias("snapshot_balance"))
    first = balances.agg(F.min("taken_on")).scalar()
    daily = payments.where(F.col("payment_date") > first).groupBy("subscriber_id", "payment_date").agg(
        F.sum("amount").alias("amount"))
    since = daily.join(earlier.select("subscriber_id", "taken_on"), "subscriber_id").where("payment_date > taken_on")
    totals = since.groupBy("subscriber_id").agg(F.sum("amount").cast(TOTAL).alias("total"))
    joined = subscribers.select("id", "balance").join(
        earlier.join(totals, "subscriber_id", "left").withColumnRenamed("subscriber_id", "id"), "id", "left")
    total = F.when(F.col("taken_on").isNotNull(), F.coalesce("total", F.lit(0).cast(TOTAL)))
    expected = (F.col("snapshot_balance") + F.col("ledger_total")).cast(TOTAL)
    return joined.withColumn("ledger_total", total).withColumn("expected_balance", expected).withColumn(
        "drift", (F.col("balance") - F.col("expected_balance")).cast(TOTAL)).select(
        "id", "taken_on", "snapshot_balance", "ledger_total", "expected_balance", "balance", "drift",
        (F.col("drift") != 0).alias("drifted"))


def account_history(subscribers: DataFrame, payments: DataFrame) -> DataFrame:
    """Every ledger entry with its account's balance before and after it: id, subscriber_id, payment_date, amount,
    balance_before, balance_after.

    Entries follow each other by date, then id, and the last one leads to the stored balance. Running sums are taken
    over days first and then within each day, so a very busy account is spread over its days.
    """
    days = payments.groupBy("subscriber_id", "payment_date").agg(F.sum("amount").alias("day_total"))
    account, day = Window.partitionBy("subscriber_id"), Window.partitionBy("subscriber_id", "payment_date")
    earlier = account.orderBy("payment_date").rowsBetween(Window.unboundedPreceding, -1)
    none = F.lit(0).cast(TOTAL)
    days = days.withColumns({"before": F.coalesce(F.sum("day_total").over(earlier), none), "all": F.sum("day_total").over(account)})
    opening = days.join(subscribers.select(F.col("id").alias("subscriber_id"), "balance"), "subscriber_id", "left").select(
        "subscriber_id", "payment_date", (F.col("balance") - F.col("all") + F.col("before")).alias("opening"))
    within = F.sum("amount").over(day.orderBy("id").rowsBetween(Window.unboundedPreceding, 0))
    after = (F.col("opening") + F.col("within")).cast(TOTAL)
    return payments.select("id", "subscriber_id", "payment_date", "amount").withColumn("within", within).join(
        opening, ["subscriber_id", "payment_date"]).select(
        "id", "subscriber_id", "payment_date", "amount", (after - F.col("amount")).cast(TOTAL).alias("balance_before"),
        after.alias("balance_after"))


def audit_billing(subscribers: DataFrame, subscriptions: DataFrame, services: DataFrame, payments: DataFrame,
                  first: dt.date, last: dt.date, actor: str) -> DataFrame:
    """Subscribers and months whose charges differ from the billing rule: subscriber_id, month, due, billed, entries, difference.

    Checks every first of a month from ``first`` to ``last``. ``due`` sums the present prices of the subscriptions in
    force, ``billed`` the ledger entries that ``actor`` wrote for the day; NULL means that there are none, which
    differs from 0.00. A charge written in several entries is right if their sum is.

    Periods expand to months only once all rows of a subscriber are in one place. Before that, periods of the same months
    are summed, so a subscriber with very many subscriptions has no more rows there than there are such periods.
    """
    periods = within_month_starts(subscriptions.select("subscriber_id", "service_id", "start_date", "end_date"), first, last)
    prices = services.select(F.col("id").alias("service_id"), "monthly_price")
    due = periods.join(prices, "service_id").groupBy("subscriber_id", "start_date", "end_date").agg(F.sum("monthly_price").alias("due"))
    written = payments.where((F.col("ucr") == F.lit(actor)) & F.col("payment_date").between(first, last) & (F.day("payment_date") == 1))
    billed = written.groupBy("subscriber_id", F.col("payment_date").alias("start_date")).agg(
        F.sum("amount").alias("billed"), F.count(F.lit(1)).alias("entries")).withColumn("end_date", F.col("start_date"))
    # Rows expand and are summed and sorted in the same task, so it gets half as many subscribers as elsewhere. Without a
    # number, partitions would be merged by their size before rows expand.
    partitions = 2 * int(subscribers.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    together = due.unionByName(billed, allowMissingColumns=True).repartition(partitions, "subscriber_id")
    months = month_starts_between(together, first, last).groupBy("subscriber_id", "month").agg(
        F.sum("due").cast(TOTAL).alias("due"), F.sum("billed").cast(TOTAL).alias("billed"), F.sum("entries").alias("entries"))
    known = subscribers.select(F.col("id").alias("subscriber_id"))
    none = F.lit(0).cast(TOTAL)
    return months.where(~F.col("due").eqNullSafe(F.col("billed"))).join(known, "subscriber_id", "left_semi").select(
        "subscriber_id", "month", "due", "billed", F.coalesce("entries", F.lit(0)).cast("long").alias("entries"),
        (F.coalesce("billed", none) - F.coalesce("due", none)).cast(TOTAL).alias("difference"))


def repeated_charges(payments: DataFrame, actor: str) -> DataFrame:
    """Ledger rows that ``actor`` wrote more than once for a subscriber, date and amount, except the first of each.

    Only the groups that repeat are joined with the ledger again.
    """
    same = ["subscriber_id", "payment_date", "amount"]
    charges = payments.where(F.col("ucr") == F.lit(actor)).select("id", *same)
    groups = charges.groupBy(*same).agg(F.min("id").alias("first_id"), F.count(F.lit(1)).alias("entries")).where("entries > 1")
    return charges.join(groups, same).where("id <> first_id").select("id", *same)


def reversal(surplus: DataFrame) -> DataFrame:
    """subscriber_id, entries_removed, amount_removed: what removing the ``surplus`` ledger rows gives back."""
    return surplus.groupBy("subscriber_id").agg(F.count(F.lit(1)).alias("entries_removed"),
                                                F.sum("amount").cast(TOTAL).alias("amount_removed"))


def give_back(subscribers: DataFrame, reversals: DataFrame) -> DataFrame:
    """``subscribers`` with balances lowered by ``amount_removed``; a balance beyond DECIMAL(10,2) fails the job."""
    owed = reversals.select(F.col("subscriber_id").alias("id"), "amount_removed")
    lowered = to_money(F.col("balance") - F.coalesce("amount_removed", F.lit(0)))
    return subscribers.join(owed, "id", "left").withColumn("balance", lowered).select(*subscribers.columns)


def customer_periods(subscriptions: DataFrame) -> DataFrame:
    """Unbroken runs of days on which a subscriber held any subscription.

    Returns subscriber_id, start_date, end_date, days and subscriptions. Periods that overlap or adjoin belong to one
    run; a single free day ends it. Subscriptions that end before they start are ignored, and open-ended ones (a NULL
    end) last forever, with NULL end_date and days.

    Subscriptions that start on the same day are merged first, so the window sees at most one row per subscriber and day.
    """
    forever = F.lit("9999-12-31").cast("date")
    valid = subscriptions.where("start_date IS NOT NULL AND (end_date IS NULL OR end_date >= start_date)")
    starts = valid.groupBy("subscriber_id", "start_date").agg(
        F.max(F.coalesce("end_date", forever)).alias("end_date"), F.count(F.lit(1)).alias("subscriptions"))
    by_start = Window.partitionBy("subscriber_id").orderBy("start_date")
    covered = F.max("end_date").over(by_start.rowsBetween(Window.unboundedPreceding, -1))
    begins = F.coalesce(F.date_diff("start_date", covered) > 1, F.lit(True))
    runs = starts.withColumn("begins", begins.cast("int")).withColumn("run", F.sum("begins").over(by_start))
    merged = runs.groupBy("subscriber_id", "run").agg(F.min("start_date").alias("start_date"), F.max("end_date").alias("last"),
                                                      F.sum("subscriptions").alias("subscriptions"))
    end = F.when(F.col("last") < forever, F.col("last"))
    return merged.select("subscriber_id", "start_date", end.alias("end_date"),
                         (F.date_diff(end, "start_date") + 1).alias("days"), "subscriptions")

