"""Streaming jobs: run the stream over the stored rows until caught up and return the result."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from subledger.plans.common import open_snapshot
from subledger.streaming import ledger

# Per subscriber: latest payment date, lifetime total and entries.
PAYMENT_LEDGER_STREAM_SQL = """
SELECT subscriber_id, max(payment_date) AS last_payment_date, CAST(sum(amount) AS DECIMAL(20,2)) AS total_paid,
       count(*) AS entries
FROM (SELECT DISTINCT ON (id) * FROM payments) GROUP BY subscriber_id
"""
# Per order date: orders, revenue and the share of subscriber 1's orders.
ORDER_REVENUE_STREAM_SQL = """
SELECT order_date, count(*) AS orders, CAST(sum(price) AS DECIMAL(20,2)) AS revenue,
       CAST(count(*) FILTER (WHERE subscriber_id = 1) AS DOUBLE) / count(*) AS hot_share
FROM (SELECT DISTINCT ON (id) * FROM movie_orders) GROUP BY order_date
"""


def payment_ledger_stream(spark: SparkSession, root: str, stream: str | None = None) -> DataFrame:
    """Latest payment date, total and entries per subscriber, maintained from the ledger as a stream.

    Give ``stream`` a name to keep following a ledger that grows from snapshot to snapshot.
    """
    snap = open_snapshot(spark, root)
    sink, checkpoint = ledger.stream_folders(spark, "payment_ledger", snap.path("payments"), stream)
    return ledger.payment_ledger_stream(spark, snap.path("payments"), sink, checkpoint)


def order_revenue_stream(spark: SparkSession, root: str, stream: str | None = None) -> DataFrame:
    """Daily movie revenue maintained from movie orders as a stream; ``stream`` as for the ledger."""
    snap = open_snapshot(spark, root)
    sink, checkpoint = ledger.stream_folders(spark, "order_revenue", snap.path("movie_orders"), stream)
    return ledger.order_revenue_stream(spark, snap.path("movie_orders"), sink, checkpoint)
