"""Billing jobs: monthly charges, billing runs, restart guard and yearly backfill."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from subledger.operators import billing
from subledger.operators.audit import job_clock
from subledger.plans.common import AS_OF, BILLING_ACTOR, BILLING_MONTH, BILLING_YEAR, open_snapshot
from subledger.sources.snapshots import publish, rewrite_touched

# Each subscriber's charge for July 2022.
MONTHLY_CHARGES_SQL = """
SELECT s.subscriber_id, CAST(sum(v.monthly_price) AS DECIMAL(10,2)) AS amount
FROM subscriptions s JOIN services v ON v.id = s.service_id
WHERE s.start_date <= DATE '2022-07-01' AND (s.end_date IS NULL OR s.end_date >= DATE '2022-07-01')
GROUP BY s.subscriber_id
"""

# Subscriptions in force on 1 July 2022 with their service price.
ACTIVE_SUBSCRIPTIONS_SQL = """
SELECT s.id, s.subscriber_id, s.service_id, s.start_date, s.end_date, v.monthly_price
FROM subscriptions s JOIN services v ON v.id = s.service_id
WHERE s.start_date <= DATE '2022-07-01' AND (s.end_date IS NULL OR s.end_date >= DATE '2022-07-01')
"""

_BILLED = """
WITH c AS (
  SELECT s.subscriber_id, CAST(sum(v.monthly_price) AS DECIMAL(10,2)) AS amount
  FROM subscriptions s JOIN services v ON v.id = s.service_id
  WHERE s.start_date <= DATE '{d}' AND (s.end_date IS NULL OR s.end_date >= DATE '{d}') {extra}
  GROUP BY s.subscriber_id)
SELECT b.id, CAST(b.balance + coalesce(c.amount, 0) AS DECIMAL(10,2)) AS balance, c.amount AS charge
FROM subscribers b LEFT JOIN c ON c.subscriber_id = b.id {where}
"""
# Balances and charges after billing everyone for July 2022.
MONTHLY_BILLING_RUN_SQL = _BILLED.format(d="2022-07-01", extra="", where="")
# Balance and charge of subscriber 7 after billing it for January 2022.
BILL_ONE_SUBSCRIBER_SQL = _BILLED.format(d="2022-01-01", extra="AND s.subscriber_id = 7", where="WHERE b.id = 7")

# July 2022 charges not yet present in the ledger as an equal entry on 1 July.
BILLING_RESTART_GUARD_SQL = """
WITH c AS (
  SELECT s.subscriber_id, CAST(sum(v.monthly_price) AS DECIMAL(10,2)) AS amount
  FROM subscriptions s JOIN services v ON v.id = s.service_id
  WHERE s.start_date <= DATE '2022-07-01' AND (s.end_date IS NULL OR s.end_date >= DATE '2022-07-01')
  GROUP BY s.subscriber_id)
SELECT c.subscriber_id, c.amount, DATE '2022-07-01' AS payment_date FROM c
WHERE NOT EXISTS (SELECT 1 FROM payments p WHERE p.subscriber_id = c.subscriber_id
                  AND p.payment_date = DATE '2022-07-01' AND p.amount = c.amount)
"""

# Twelve monthly runs of 2022: months billed, total charged and final balance.
BILLING_BACKFILL_YEAR_SQL = """
WITH m AS (SELECT CAST(make_date(2022, k, 1) AS DATE) AS d FROM range(1, 13) t(k)),
c AS (
  SELECT s.subscriber_id, m.d, CAST(sum(v.monthly_price) AS DECIMAL(10,2)) AS amount
  FROM subscriptions s JOIN services v ON v.id = s.service_id
  JOIN m ON s.start_date <= m.d AND (s.end_date IS NULL OR s.end_date >= m.d)
  GROUP BY s.subscriber_id, m.d),
t AS (SELECT subscriber_id, count(*) AS n, sum(amount) AS total FROM c GROUP BY subscriber_id)
SELECT b.id, CAST(coalesce(t.n, 0) AS INTEGER) AS months_billed,
       CAST(coalesce(t.total, 0) AS DECIMAL(12,2)) AS total_charged,
       CAST(b.balance + coalesce(t.total, 0) AS DECIMAL(10,2)) AS balance
FROM subscribers b LEFT JOIN t ON t.subscriber_id = b.id
"""

# Billed revenue per service and month of 2022.
MONTHLY_REVENUE_BY_SERVICE_SQL = """
WITH m AS (SELECT CAST(make_date(2022, k, 1) AS DATE) AS d FROM range(1, 13) t(k))
SELECT m.d AS month, s.service_id, count(*) AS active_subscriptions,
       CAST(count(*) * max(v.monthly_price) AS DECIMAL(20,2)) AS revenue
FROM subscriptions s JOIN services v ON v.id = s.service_id
JOIN m ON s.start_date <= m.d AND (s.end_date IS NULL OR s.end_date >= m.d)
GROUP BY m.d, s.service_id
"""

# Charges of subscribers that the run for October 2023 would write.
BILLING_PREVIEW_NEXT_MONTH_SQL = """
SELECT s.subscriber_id, CAST(sum(v.monthly_price) AS DECIMAL(10,2)) AS amount, DATE '2023-10-01' AS payment_date
FROM subscriptions s JOIN services v ON v.id = s.service_id
WHERE s.start_date <= DATE '2023-10-01' AND (s.end_date IS NULL OR s.end_date >= DATE '2023-10-01')
  AND s.subscriber_id IN (SELECT id FROM subscribers)
GROUP BY s.subscriber_id
"""


def monthly_charges(spark: SparkSession, root: str) -> DataFrame:
    """Each subscriber's service charge for the billing month."""
    snap = open_snapshot(spark, root)
    return billing.monthly_charges(snap.table("subscriptions"), snap.table("services"), BILLING_MONTH, BILLING_YEAR)


def active_subscriptions(spark: SparkSession, root: str) -> DataFrame:
    """Subscriptions in force on the first day of the billing month, with their price."""
    snap = open_snapshot(spark, root)
    return billing.active_subscriptions(snap.table("subscriptions"), snap.table("services"), BILLING_MONTH,
                                        BILLING_YEAR)


def _publish_run(snap, run: billing.BillingRun):
    """Publish the new balances and the appended ledger rows together."""
    return publish(snap.spark, {"subscribers": run.subscribers}, base=snap, appended={"payments": run.ledger_rows})


def monthly_billing_run(spark: SparkSession, root: str, month: int = BILLING_MONTH, year: int = BILLING_YEAR,
                        actor: str = BILLING_ACTOR) -> DataFrame:
    """Bill everyone for a month: publish new balances and the appended charge rows together.

    Returns id, balance (as published) and charge.
    """
    snap = open_snapshot(spark, root)
    run = billing.bill(snap.table("subscribers"), snap.table("subscriptions"), snap.table("services"),
                       snap.table("payments"), month, year, actor, job_clock())
    published = _publish_run(snap, run)
    return run.report(published.business("subscribers"))


def bill_one_subscriber(spark: SparkSession, root: str, subscriber_id: int = 7, month: int = 1,
                        year: int = 2022, actor: str = BILLING_ACTOR) -> DataFrame:
    """Bill one subscriber for a month (by default subscriber 7 for January 2022)."""
    snap = open_snapshot(spark, root)
    run = billing.bill(snap.table("subscribers"), snap.table("subscriptions"), snap.table("services"), snap.table("payments"),
                       month, year, actor, job_clock(), subscriber_id=subscriber_id)
    billed = rewrite_touched(snap, "subscribers", lambda rows: rows.where(F.col("id") == F.lit(subscriber_id)),
                             lambda rows: billing.apply_charges(rows, run.charges).drop("charge"))
    published = publish(spark, {}, base=snap, rewritten={"subscribers": billed}, appended={"payments": run.ledger_rows})
    mine = published.business("subscribers").where(F.col("id") == F.lit(subscriber_id))
    return run.report(mine)


def billing_preview_next_month(spark: SparkSession, root: str, as_of: dt.date = AS_OF) -> DataFrame:
    """The charges that billing the month after ``as_of`` would write; nothing is changed."""
    snap = open_snapshot(spark, root)
    month, year = as_of.month % 12 + 1, as_of.year + as_of.month // 12
    charges = billing.monthly_charges(snap.table("subscriptions"), snap.table("services"), month, year)
    return billing.of_subscribers(charges, snap.table("subscribers")).withColumn(
        "payment_date", F.lit(dt.date(year, month, 1)))


def billing_restart_guard(spark: SparkSession, root: str, month: int = BILLING_MONTH, year: int = BILLING_YEAR,
                          actor: str = BILLING_ACTOR) -> DataFrame:
    """Resume a month's billing: charge only subscribers the ledger does not show as billed.

    Returns the charges this run appended. When the month was finished there are none, and nothing is published.
    """
    snap = open_snapshot(spark, root)
    run = billing.resume_billing(snap.table("subscribers"), snap.table("subscriptions"), snap.table("services"),
                                 snap.table("payments"), month, year, actor, job_clock())
    if not run.charges.isEmpty():
        _publish_run(snap, run)
    return run.charges


def billing_backfill_year(spark: SparkSession, root: str, year: int = 2022, actor: str = BILLING_ACTOR) -> DataFrame:
    """Bill every month of a year in order; report months billed, total and final balance."""
    snap = open_snapshot(spark, root)
    run = billing.backfill_year(snap.table("subscribers"), snap.table("subscriptions"), snap.table("services"),
                                snap.table("payments"), year, actor, job_clock())
    published = _publish_run(snap, run)
    return billing.year_report(published.business("subscribers"), run.charges)


def monthly_revenue_by_service(spark: SparkSession, root: str, year: int = 2022) -> DataFrame:
    """Billed revenue per service for each month of a year."""
    snap = open_snapshot(spark, root)
    return billing.revenue_by_service(snap.table("subscriptions"), snap.table("services"), year)
