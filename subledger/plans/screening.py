"""Screening jobs: payment summaries, underpayment, arrears, age checks and suspension."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from subledger.operators import screening
from subledger.plans.common import AS_OF, open_snapshot
from subledger.session import cut_lineage
from subledger.sources.snapshots import publish

# Latest payment date and lifetime total per subscriber.
PAYMENT_SUMMARY_SQL = """
SELECT b.id, t.last_payment_date, CAST(coalesce(t.total_paid, 0) AS DECIMAL(20,2)) AS total_paid
FROM subscribers b LEFT JOIN (
  SELECT subscriber_id, max(payment_date) AS last_payment_date, sum(amount) AS total_paid
  FROM payments GROUP BY subscriber_id) t ON t.subscriber_id = b.id
"""

_UNDERPAID = """
WITH s AS (
  SELECT x.subscriber_id, count(*) AS n_subscriptions,
         CAST(sum(v.monthly_price + coalesce(p.monthly_price, 0)) AS DECIMAL(20,2)) AS due
  FROM subscriptions x JOIN services v ON v.id = x.service_id LEFT JOIN packages p ON p.id = x.package_id
  WHERE x.end_date > DATE '2023-09-01' GROUP BY x.subscriber_id),
pay AS (
  SELECT subscriber_id, count(*) AS n_payments, CAST(sum(amount) AS DECIMAL(20,2)) AS paid
  FROM payments WHERE payment_date >= DATE '2023-06-01' GROUP BY subscriber_id),
flagged AS (
  SELECT s.subscriber_id, s.n_subscriptions, s.due, pay.n_payments, pay.paid
  FROM s JOIN pay ON pay.subscriber_id = s.subscriber_id
  WHERE pay.paid * s.n_subscriptions < s.due * pay.n_payments)
"""
# Subscribers whose recent payments fall short of their unexpired subscriptions at 2023-09-01.
UNDERPAYING_SUBSCRIBERS_SQL = _UNDERPAID + "SELECT * FROM flagged"
# Incoming subscriber rows marked 'underpaid' when their id is flagged.
SCREEN_UNDERPAYMENT_SQL = _UNDERPAID + """
SELECT b.id, b.name, b.phone, CAST(b.received_at AS TIMESTAMP) AS received_at,
       CASE WHEN f.subscriber_id IS NOT NULL THEN 'underpaid' END AS reject_reason
FROM subscriber_batch b LEFT JOIN flagged f ON f.subscriber_id = b.id
"""
# Subscription requests marked 'arrears': positive total, no payment since 2023-06-01.
SCREEN_ARREARS_SQL = """
WITH t AS (SELECT subscriber_id, max(payment_date) AS last_payment_date, sum(amount) AS total_paid
           FROM payments GROUP BY subscriber_id)
SELECT r.request_id, r.subscriber_id, t.last_payment_date,
       CAST(coalesce(t.total_paid, 0) AS DECIMAL(20,2)) AS total_paid,
       CASE WHEN (t.last_payment_date IS NULL OR t.last_payment_date < DATE '2023-06-01')
                 AND coalesce(t.total_paid, 0) > 0 THEN 'arrears' END AS reject_reason
FROM subscription_requests r LEFT JOIN t ON t.subscriber_id = r.subscriber_id
"""
# Incoming orders marked 'underage': under 18 at 2023-09-01 ordering the genre 'adult'.
SCREEN_AGE_SQL = """
WITH o AS (
  SELECT b.id, b.subscriber_id, b.movie_id, b.received_at, m.genre,
         CAST(date_part('year', age(DATE '2023-09-01', s.date_of_birth)) AS INTEGER) AS age
  FROM order_batch b LEFT JOIN subscribers s ON s.id = b.subscriber_id LEFT JOIN movies m ON m.id = b.movie_id)
SELECT id, subscriber_id, movie_id, CAST(received_at AS TIMESTAMP) AS received_at, age,
       CASE WHEN age < 18 AND genre = 'adult' THEN 'underage' END AS reject_reason FROM o
"""
# Suspension after flagging underpayment or arrears at 2023-09-01.
SUSPEND_FLAGGED_SQL = _UNDERPAID + """,
arrears AS (SELECT subscriber_id FROM payments GROUP BY subscriber_id
            HAVING max(payment_date) < DATE '2023-06-01' AND sum(amount) > 0),
f AS (SELECT subscriber_id FROM flagged UNION SELECT subscriber_id FROM arrears)
SELECT b.id, b.suspended OR f.subscriber_id IS NOT NULL AS suspended,
       f.subscriber_id IS NOT NULL AND NOT b.suspended AS newly_suspended
FROM subscribers b LEFT JOIN f ON f.subscriber_id = b.id
"""
# Subscribers per bucket of days since their last payment at 2023-09-01.
ARREARS_AGING_SQL = """
WITH t AS (SELECT subscriber_id, max(payment_date) AS last_payment_date FROM payments GROUP BY subscriber_id),
a AS (SELECT b.balance, b.suspended,
             CASE WHEN t.last_payment_date IS NULL THEN 'never'
                  WHEN DATE '2023-09-01' - t.last_payment_date <= 30 THEN '0-30'
                  WHEN DATE '2023-09-01' - t.last_payment_date <= 60 THEN '31-60'
                  WHEN DATE '2023-09-01' - t.last_payment_date <= 90 THEN '61-90'
                  WHEN DATE '2023-09-01' - t.last_payment_date <= 180 THEN '91-180'
                  ELSE '181+' END AS bucket
      FROM subscribers b LEFT JOIN t ON t.subscriber_id = b.id)
SELECT bucket, count(*) AS subscribers, CAST(sum(balance) AS DECIMAL(20,2)) AS total_balance,
       count(*) FILTER (WHERE suspended) AS suspended
FROM a GROUP BY bucket
"""


def payment_summary(spark: SparkSession, root: str) -> DataFrame:
    """Latest payment date and lifetime total for every subscriber."""
    snap = open_snapshot(spark, root)
    return screening.payment_summary(snap.table("subscribers"), snap.table("payments"))


def _underpaying(snap, as_of, only=None):
    return screening.underpaying_subscribers(snap.table("subscriptions"), snap.table("services"),
                                             snap.table("packages"), snap.table("payments"), as_of, only)


def underpaying_subscribers(spark: SparkSession, root: str, as_of=AS_OF) -> DataFrame:
    """Subscribers whose recent payments fall short of their unexpired subscriptions."""
    return _underpaying(open_snapshot(spark, root), as_of)


def screen_underpayment(spark: SparkSession, root: str, as_of=AS_OF) -> DataFrame:
    """Mark incoming subscriber rows the underpayment rule rejects."""
    snap = open_snapshot(spark, root)
    batch = snap.table("subscriber_batch")
    return screening.screen_underpayment(batch, _underpaying(snap, as_of, only=batch.select("id")))


def screen_arrears(spark: SparkSession, root: str, as_of=AS_OF) -> DataFrame:
    """Mark subscription requests from subscribers in arrears."""
    snap = open_snapshot(spark, root)
    return screening.screen_arrears(snap.table("subscription_requests"), snap.table("payments"), as_of)


def screen_age(spark: SparkSession, root: str, as_of=AS_OF) -> DataFrame:
    """Mark incoming movie orders of restricted titles by minors."""
    snap = open_snapshot(spark, root)
    return screening.screen_age(snap.table("order_batch"), snap.table("subscribers"), snap.table("movies"), as_of)


def suspend_flagged(spark: SparkSession, root: str, as_of=AS_OF) -> DataFrame:
    """Suspend subscribers flagged for underpayment or arrears and publish the new table.

    Returns id, suspended, newly_suspended from the published snapshot.
    """
    snap = open_snapshot(spark, root)
    flagged = cut_lineage(screening.flagged_subscribers(snap.table("subscriptions"), snap.table("services"),
                                                        snap.table("packages"), snap.table("payments"),
                                                        as_of).distinct())
    updated = screening.suspend(snap.table("subscribers"), flagged)
    published = publish(spark, {"subscribers": updated.drop("newly_suspended"),
                                "suspension_report": updated.select("id", "suspended", "newly_suspended")}, base=snap)
    return spark.read.parquet(*published.path("suspension_report"))


def arrears_aging(spark: SparkSession, root: str, as_of=AS_OF) -> DataFrame:
    """Subscribers, balances and suspensions per bucket of days since the last payment."""
    snap = open_snapshot(spark, root)
    return screening.arrears_aging(snap.table("subscribers"), snap.table("payments"), as_of)
