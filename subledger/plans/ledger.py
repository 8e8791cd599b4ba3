"""Ledger jobs: reconciliation, reversal of repeated charges, customer periods and audit activity."""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from subledger.operators import audit, changes, ledger
from subledger.plans.common import BILLING_ACTOR, open_snapshot
from subledger.schema import OPERATIONAL_TABLES, SPECS
from subledger.session import cut_lineage
from subledger.sources.snapshots import publish, rewrite_touched

# Stored balances against the earlier balance plus all ledger entries since.
LEDGER_RECONCILIATION_SQL = """
WITH t AS (
  SELECT b.subscriber_id, b.taken_on, b.balance AS snapshot_balance,
         CAST(coalesce(sum(p.amount), 0) AS DECIMAL(20,2)) AS ledger_total
  FROM balance_snapshot b LEFT JOIN payments p ON p.subscriber_id = b.subscriber_id AND p.payment_date > b.taken_on
  GROUP BY ALL)
SELECT s.id, t.taken_on, t.snapshot_balance, t.ledger_total, t.snapshot_balance + t.ledger_total AS expected_balance,
       s.balance, s.balance - t.snapshot_balance - t.ledger_total AS drift,
       s.balance <> t.snapshot_balance + t.ledger_total AS drifted
FROM subscribers s LEFT JOIN t ON t.subscriber_id = s.id
"""
# Every ledger entry with the balance before and after it.
ACCOUNT_HISTORY_SQL = """
WITH r AS (
  SELECT p.id, p.subscriber_id, p.payment_date, p.amount,
         CAST(s.balance - sum(p.amount) OVER (PARTITION BY p.subscriber_id) + sum(p.amount) OVER (
           PARTITION BY p.subscriber_id ORDER BY p.payment_date, p.id ROWS UNBOUNDED PRECEDING) AS DECIMAL(20,2)) AS b
  FROM payments p LEFT JOIN subscribers s ON s.id = p.subscriber_id)
SELECT id, subscriber_id, payment_date, amount, b - amount AS balance_before, b AS balance_after FROM r
"""
# Months whose charges differ from the billing rule, from 2018 to August 2023.
BILLING_AUDIT_SQL = """
WITH m AS (SELECT CAST(unnest(range(DATE '2018-01-01', DATE '2023-08-02', INTERVAL 1 MONTH)) AS DATE) AS d),
due AS (
  SELECT s.subscriber_id, m.d, sum(v.monthly_price) AS due FROM subscriptions s
  JOIN services v ON v.id = s.service_id JOIN m ON s.start_date <= m.d AND s.end_date >= m.d GROUP BY ALL),
billed AS (
  SELECT subscriber_id, payment_date AS d, sum(amount) AS billed, count(*) AS entries FROM payments
  WHERE ucr = 'billing_job' AND payment_date IN (SELECT d FROM m) GROUP BY ALL)
SELECT subscriber_id, d AS month, CAST(due AS DECIMAL(20,2)) AS due, CAST(billed AS DECIMAL(20,2)) AS billed,
       coalesce(entries, 0) AS entries, CAST(coalesce(billed, 0) - coalesce(due, 0) AS DECIMAL(20,2)) AS difference
FROM due FULL JOIN billed USING (subscriber_id, d)
WHERE due IS DISTINCT FROM billed AND subscriber_id IN (SELECT id FROM subscribers)
"""
# What repeated billing runs charged too much, and the balances without it.
REVERSE_REPEATED_CHARGES_SQL = """
WITH g AS (
  SELECT *, min(id) OVER (PARTITION BY subscriber_id, payment_date, amount) AS first_id
  FROM payments WHERE ucr = 'billing_job'),
r AS (
  SELECT subscriber_id, count(*) AS entries_removed, CAST(sum(amount) AS DECIMAL(20,2)) AS amount_removed
  FROM g WHERE id <> first_id GROUP BY subscriber_id)
SELECT r.*, CAST(s.balance - r.amount_removed AS DECIMAL(10,2)) AS balance
FROM r LEFT JOIN subscribers s ON s.id = r.subscriber_id
"""
# Rows created and last edited per table, user and month.
AUDIT_ACTIVITY_SQL = "WITH stamps AS (" + " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, {a.creator} AS user_name, {a.created} AS moment, 1 AS created, 0 AS edited FROM {t} "
    f"UNION ALL SELECT '{t}', {a.editor}, {a.edited}, 0, 1 FROM {t} WHERE {a.edited} IS DISTINCT FROM {a.created}"
    for t, a in ((n, SPECS[n].audit) for n in OPERATIONAL_TABLES) if a) + """)
SELECT table_name, user_name, CAST(date_trunc('month', moment) AS DATE) AS month,
       CAST(sum(created) AS BIGINT) AS created_rows, CAST(sum(edited) AS BIGINT) AS edited_rows
FROM stamps WHERE user_name IS NOT NULL AND moment IS NOT NULL GROUP BY ALL
"""
# Unbroken customer periods: a run starts where no earlier subscription reaches the day before.
CONTINUOUS_CUSTOMER_PERIODS_SQL = """
WITH s AS (SELECT subscriber_id, start_date, end_date FROM subscriptions WHERE end_date >= start_date),
c AS (SELECT *, max(end_date) OVER (PARTITION BY subscriber_id ORDER BY start_date, end_date
                                    ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS covered FROM s),
r AS (SELECT *, sum(CASE WHEN covered IS NULL OR start_date > covered + 1 THEN 1 ELSE 0 END)
                OVER (PARTITION BY subscriber_id ORDER BY start_date, end_date ROWS UNBOUNDED PRECEDING) AS run FROM c)
SELECT subscriber_id, min(start_date) AS start_date, max(end_date) AS end_date,
       CAST(max(end_date) - min(start_date) + 1 AS INTEGER) AS days, count(*) AS subscriptions
FROM r GROUP BY subscriber_id, run
"""


def ledger_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    """Flag subscribers whose balance differs from an earlier balance plus all ledger entries since."""
    snap = open_snapshot(spark, root)
    return ledger.reconcile(*snap.tables("subscribers", "balance_snapshot", "payments"))


def account_history(spark: SparkSession, root: str) -> DataFrame:
    """Every ledger entry with its account's balance before and after it."""
    snap = open_snapshot(spark, root)
    return ledger.account_history(*snap.tables("subscribers", "payments"))


def billing_audit(spark: SparkSession, root: str, first: dt.date = dt.date(2018, 1, 1),
                  last: dt.date = dt.date(2023, 8, 1), actor: str = BILLING_ACTOR) -> DataFrame:
    """Missing, wrong and unfounded charges of every past month."""
    snap = open_snapshot(spark, root)
    return ledger.audit_billing(*snap.tables("subscribers", "subscriptions", "services", "payments"), first, last, actor)


def reverse_repeated_charges(spark: SparkSession, root: str, actor: str = BILLING_ACTOR) -> DataFrame:
    """Remove charges that a repeated billing run wrote again, and lower the balances by them, in one snapshot.

    Returns subscriber_id, entries_removed, amount_removed and the new balance. Without repeated charges nothing is
    published.
    """
    snap = open_snapshot(spark, root)
    surplus = cut_lineage(ledger.repeated_charges(snap.table("payments"), actor))
    reversals = cut_lineage(ledger.reversal(surplus))
    if reversals.isEmpty():
        return reversals.withColumn("balance", F.lit(None).cast("decimal(10,2)"))
    ids = reversals.select(F.col("subscriber_id").alias("id"))
    published = publish(spark, {}, base=snap, rewritten={
        "payments": rewrite_touched(snap, "payments", lambda rows: changes.matching(rows, surplus),
                                    lambda rows: changes.without_matching(rows, surplus)),
        "subscribers": rewrite_touched(snap, "subscribers", lambda rows: changes.matching(rows, ids),
                                       lambda rows: ledger.give_back(rows, reversals))})
    balances = published.table("subscribers").select(F.col("id").alias("subscriber_id"), "balance")
    return reversals.join(balances, "subscriber_id", "left")


def continuous_customer_periods(spark: SparkSession, root: str) -> DataFrame:
    """Unbroken periods in which each subscriber held any subscription."""
    return ledger.customer_periods(open_snapshot(spark, root).table("subscriptions"))


def audit_activity(spark: SparkSession, root: str) -> DataFrame:
    """How many rows each user created and last edited, per table and month."""
    snap = open_snapshot(spark, root)
    return reduce(DataFrame.unionByName, [audit.activity(snap.table(n), n) for n in OPERATIONAL_TABLES if SPECS[n].audit])
