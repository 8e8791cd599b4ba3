"""Analytics jobs over orders, the ledger and contract periods."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from subledger.operators import affinity, analytics, sketches
from subledger.plans.common import AS_OF, open_snapshot

# One statement line per subscriber at 2023-09-01.
SUBSCRIBER_ACCOUNT_STATEMENT_SQL = """
WITH a AS (SELECT s.subscriber_id, count(*) AS n, sum(v.monthly_price) AS charge
           FROM subscriptions s JOIN services v ON v.id = s.service_id
           WHERE s.start_date <= DATE '2023-09-01' AND (s.end_date IS NULL OR s.end_date >= DATE '2023-09-01')
           GROUP BY s.subscriber_id),
p AS (SELECT subscriber_id, max(payment_date) AS last_payment_date, sum(amount) AS total FROM payments
      GROUP BY subscriber_id),
o AS (SELECT subscriber_id, count(*) AS n, sum(price) AS spend FROM movie_orders GROUP BY subscriber_id)
SELECT b.id, b.name, b.balance, coalesce(a.n, 0) AS active_subscriptions,
       CAST(coalesce(a.charge, 0) AS DECIMAL(20,2)) AS monthly_charge, p.last_payment_date,
       CAST(coalesce(p.total, 0) AS DECIMAL(20,2)) AS total_paid, coalesce(o.n, 0) AS orders,
       CAST(coalesce(o.spend, 0) AS DECIMAL(20,2)) AS order_spend
FROM subscribers b LEFT JOIN a ON a.subscriber_id = b.id LEFT JOIN p ON p.subscriber_id = b.id
LEFT JOIN o ON o.subscriber_id = b.id
"""
# Orders, revenue and distinct buyers per exact genre and month.
MOVIE_SALES_BY_GENRE_MONTH_SQL = """
SELECT m.genre, CAST(date_trunc('month', o.order_date) AS DATE) AS month, count(*) AS orders,
       CAST(sum(o.price) AS DECIMAL(20,2)) AS revenue, count(DISTINCT o.subscriber_id) AS buyers
FROM movie_orders o LEFT JOIN movies m ON m.id = o.movie_id GROUP BY 1, 2
"""
# The ten most ordered movies of each month (ties by lower movie id).
TOP_MOVIES_PER_MONTH_SQL = """
WITH c AS (SELECT CAST(date_trunc('month', order_date) AS DATE) AS month, movie_id, count(*) AS orders,
                  CAST(sum(price) AS DECIMAL(20,2)) AS revenue FROM movie_orders GROUP BY 1, 2),
r AS (SELECT *, row_number() OVER (PARTITION BY month ORDER BY orders DESC, movie_id) AS rank FROM c)
SELECT month, CAST(rank AS INTEGER) AS rank, movie_id, orders, revenue FROM r WHERE rank <= 10
"""
# The ten movies with the most similar buyers, for each movie.
MOVIES_BOUGHT_TOGETHER_SQL = """
WITH b AS (SELECT DISTINCT subscriber_id, movie_id FROM movie_orders WHERE subscriber_id IS NOT NULL AND movie_id IS NOT NULL),
n AS (SELECT movie_id, count(*) AS buyers FROM b GROUP BY movie_id),
c AS (SELECT x.movie_id, y.movie_id AS other_movie_id, count(*) AS common_buyers
      FROM b x JOIN b y ON y.subscriber_id = x.subscriber_id AND y.movie_id <> x.movie_id GROUP BY 1, 2 HAVING count(*) > 1),
s AS (SELECT c.*, common_buyers / (n.buyers + o.buyers - common_buyers) AS similarity
      FROM c JOIN n ON n.movie_id = c.movie_id JOIN n o ON o.movie_id = c.other_movie_id),
r AS (SELECT *, row_number() OVER (PARTITION BY movie_id ORDER BY similarity DESC, other_movie_id) AS rank FROM s)
SELECT movie_id, CAST(rank AS INTEGER) AS rank, other_movie_id, common_buyers, similarity FROM r WHERE rank <= 10
"""
# Billing charges written more than once.
DUPLICATE_BILLING_CHARGES_SQL = """
SELECT subscriber_id, payment_date, amount, count(*) AS entries, min(id) AS kept_id,
       CAST(amount * (count(*) - 1) AS DECIMAL(20,2)) AS excess
FROM payments WHERE ucr = 'billing_job' GROUP BY subscriber_id, payment_date, amount HAVING count(*) > 1
"""
# Rows recorded more than 30 days after their business date, per table and month.
LATE_ROWS_REPORT_SQL = """
SELECT 'movie_orders' AS table_name, CAST(date_trunc('month', order_date) AS DATE) AS month, count(*) AS row_count,
       count(*) FILTER (WHERE dcr > CAST(order_date AS TIMESTAMP) + INTERVAL 30 DAY) AS late_rows,
       count(*) FILTER (WHERE dcr IS NULL) AS unknown_rows
FROM movie_orders GROUP BY 2
UNION ALL
SELECT 'payments', CAST(date_trunc('month', payment_date) AS DATE), count(*),
       count(*) FILTER (WHERE dcr > CAST(payment_date AS TIMESTAMP) + INTERVAL 30 DAY),
       count(*) FILTER (WHERE dcr IS NULL)
FROM payments GROUP BY 2
"""
# Subscriptions ending before they start.
INVALID_SUBSCRIPTION_PERIODS_SQL = """
SELECT id, subscriber_id, service_id, start_date, end_date, CAST(start_date - end_date AS INTEGER) AS days_negative
FROM subscriptions WHERE end_date < start_date
"""
# Subscriptions sharing a day with another of the same subscriber and service.
OVERLAPPING_SUBSCRIPTIONS_SQL = """
SELECT a.id, a.subscriber_id, a.service_id, count(*) AS overlaps
FROM subscriptions a JOIN subscriptions b
  ON a.subscriber_id = b.subscriber_id AND a.service_id = b.service_id AND a.id <> b.id
 AND b.start_date <= b.end_date AND a.start_date <= a.end_date
 AND b.start_date <= a.end_date AND a.start_date <= b.end_date
GROUP BY a.id, a.subscriber_id, a.service_id
"""
# Subscriptions, distinct subscribers and catalogue row per subscribed package.
PACKAGE_POPULARITY_SQL = """
SELECT s.package_id, p.name, p.monthly_price, count(*) AS subscriptions, count(DISTINCT s.subscriber_id) AS subscribers
FROM subscriptions s JOIN packages p ON p.id = s.package_id GROUP BY s.package_id, p.name, p.monthly_price
"""
# Per month of 2022: subscribers in force on the first, those not in force a month later, and new ones.
MONTHLY_CHURN_SQL = """
WITH m AS (SELECT CAST(make_date(2022, k, 1) AS DATE) AS d FROM range(1, 13) t(k)),
a AS (SELECT DISTINCT m.d, s.subscriber_id FROM m JOIN subscriptions s
      ON s.start_date <= m.d AND (s.end_date IS NULL OR s.end_date >= m.d)),
nxt AS (SELECT DISTINCT m.d, s.subscriber_id FROM m JOIN subscriptions s
        ON s.start_date <= CAST(m.d + INTERVAL 1 MONTH AS DATE)
       AND (s.end_date IS NULL OR s.end_date >= CAST(m.d + INTERVAL 1 MONTH AS DATE))),
prv AS (SELECT DISTINCT m.d, s.subscriber_id FROM m JOIN subscriptions s
        ON s.start_date <= CAST(m.d - INTERVAL 1 MONTH AS DATE)
       AND (s.end_date IS NULL OR s.end_date >= CAST(m.d - INTERVAL 1 MONTH AS DATE)))
SELECT a.d AS month, count(*) AS active_subscribers,
       count(*) FILTER (WHERE NOT EXISTS (SELECT 1 FROM nxt WHERE nxt.d = a.d AND nxt.subscriber_id = a.subscriber_id))
         AS churned_next_month,
       count(*) FILTER (WHERE NOT EXISTS (SELECT 1 FROM prv WHERE prv.d = a.d AND prv.subscriber_id = a.subscriber_id))
         AS new_this_month
FROM a GROUP BY a.d
"""
# Orders paid above the list price, or at zero.
ORDER_PRICE_EXCEPTIONS_SQL = """
SELECT o.id, o.subscriber_id, o.movie_id, o.order_date, o.price, m.price AS list_price,
       CASE WHEN o.price = 0 THEN 'free' ELSE 'above_list' END AS kind
FROM movie_orders o LEFT JOIN movies m ON m.id = o.movie_id
WHERE o.price = 0 OR o.price > m.price
"""
# Subscriptions ending from 2023-09-01 up to (not including) 2023-10-01, with names.
EXPIRING_SUBSCRIPTIONS_SQL = """
SELECT s.id, s.subscriber_id, b.name AS subscriber_name, s.service_id, v.name AS service_name, s.end_date
FROM subscriptions s LEFT JOIN services v ON v.id = s.service_id LEFT JOIN subscribers b ON b.id = s.subscriber_id
WHERE s.end_date >= DATE '2023-09-01' AND s.end_date < DATE '2023-10-01'
"""


def order_price_exceptions(spark: SparkSession, root: str) -> DataFrame:
    """Orders paid above the list price or at zero, for pricing and fraud review."""
    snap = open_snapshot(spark, root)
    return analytics.order_price_exceptions(snap.table("movie_orders"), snap.table("movies"))


def expiring_subscriptions(spark: SparkSession, root: str, as_of=AS_OF) -> DataFrame:
    """Subscriptions ending in the month after the as-of date, with subscriber and service names."""
    snap = open_snapshot(spark, root)
    return analytics.expiring_subscriptions(snap.table("subscriptions"), snap.table("subscribers"),
                                            snap.table("services"), as_of)


def package_popularity(spark: SparkSession, root: str) -> DataFrame:
    """Subscriptions and distinct subscribers per subscribed package."""
    snap = open_snapshot(spark, root)
    return analytics.package_popularity(snap.table("subscriptions"), snap.table("packages"))


def monthly_churn(spark: SparkSession, root: str, year: int = 2022) -> DataFrame:
    """Subscribers in force, leaving and arriving, per month of a year."""
    return analytics.monthly_churn(open_snapshot(spark, root).table("subscriptions"), year)


def subscriber_account_statement(spark: SparkSession, root: str, as_of=AS_OF) -> DataFrame:
    """One statement line per subscriber."""
    snap = open_snapshot(spark, root)
    return analytics.account_statement(snap.table("subscribers"), snap.table("subscriptions"),
                                       snap.table("services"), snap.table("payments"), snap.table("movie_orders"),
                                       as_of)


def movie_sales_by_genre_month(spark: SparkSession, root: str) -> DataFrame:
    """Movie orders and revenue per genre and month."""
    snap = open_snapshot(spark, root)
    return analytics.sales_by_genre_month(snap.table("movie_orders"), snap.table("movies"))


def top_movies_per_month(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    """The k most ordered movies in each month."""
    return analytics.top_movies_per_month(open_snapshot(spark, root).table("movie_orders"), k)


def duplicate_billing_charges(spark: SparkSession, root: str) -> DataFrame:
    """Billing charges written more than once."""
    return analytics.duplicate_charges(open_snapshot(spark, root).table("payments"))


def late_rows_report(spark: SparkSession, root: str) -> DataFrame:
    """Late-recorded order and ledger rows per table and month."""
    snap = open_snapshot(spark, root)
    return analytics.late_rows(snap.table("movie_orders"), "movie_orders", "order_date").unionByName(
        analytics.late_rows(snap.table("payments"), "payments", "payment_date"))


def invalid_subscription_periods(spark: SparkSession, root: str) -> DataFrame:
    """Subscriptions ending before they start."""
    return analytics.invalid_periods(open_snapshot(spark, root).table("subscriptions"))


def overlapping_subscriptions(spark: SparkSession, root: str) -> DataFrame:
    """Subscriptions overlapping another of the same subscriber and service."""
    return analytics.overlapping_subscriptions(open_snapshot(spark, root).table("subscriptions"))


def movies_bought_together(spark: SparkSession, root: str) -> DataFrame:
    """For each movie, the ten others that share most of its buyers, to offer on its page in the shop."""
    return affinity.bought_together(open_snapshot(spark, root).table("movie_orders"))


def approx_distinct_buyers_per_movie(spark: SparkSession, root: str) -> DataFrame:
    """Estimated distinct buyers per movie."""
    return sketches.distinct_buyers_per_movie(open_snapshot(spark, root).table("movie_orders"))


def approx_balance_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Approximate balance percentiles."""
    return sketches.balance_quantiles(open_snapshot(spark, root).table("subscribers"))


def approx_top_movies(spark: SparkSession, root: str) -> DataFrame:
    """Movies with a large share of all orders."""
    return sketches.heavy_hitter_movies(open_snapshot(spark, root).table("movie_orders"))
