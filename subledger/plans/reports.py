"""Read-only report jobs over the subscription tables, with their default parameters."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from subledger.operators import aggregates, filters, joins, recursion
from subledger.plans.common import open_snapshot

SUBSCRIBER_COLUMNS = "id, name, address, phone, balance, last_payment_date, suspended, date_of_birth"
MOVIE_COLUMNS = "id, title, genre, release_date, price"

# All subscribers ordered by name, then id.
SUBSCRIBERS_BY_NAME_SQL = f"SELECT {SUBSCRIBER_COLUMNS} FROM subscribers ORDER BY name, id"
# Balance above 1000 or suspended.
HIGH_BALANCE_OR_SUSPENDED_SQL = f"SELECT {SUBSCRIBER_COLUMNS} FROM subscribers WHERE balance > 1000 OR suspended"
# Address starting 'New York' and phone not starting '+1'.
NEW_YORK_NON_US_PHONE_SQL = (f"SELECT {SUBSCRIBER_COLUMNS} FROM subscribers "
                             "WHERE starts_with(address, 'New York') AND NOT starts_with(phone, '+1')")
# Titles containing 'Memento' (case-sensitive).
MOVIES_BY_TITLE_SQL = f"SELECT {MOVIE_COLUMNS} FROM movies WHERE contains(title, 'Memento')"
# Released from 2020-01-01 to 2022-12-31 inclusive.
MOVIES_RELEASED_BETWEEN_SQL = (f"SELECT {MOVIE_COLUMNS} FROM movies "
                               "WHERE release_date BETWEEN DATE '2020-01-01' AND DATE '2022-12-31'")
# Genre exactly 'comedy' or 'drama'.
MOVIES_IN_GENRES_SQL = f"SELECT {MOVIE_COLUMNS} FROM movies WHERE genre IN ('comedy', 'drama')"
# Balance above the exact mean balance.
ABOVE_AVERAGE_BALANCE_SQL = (f"SELECT {SUBSCRIBER_COLUMNS} FROM subscribers "
                             "WHERE balance * (SELECT count(*) FROM subscribers) "
                             "> (SELECT sum(balance) FROM subscribers)")
# Balance at least every service price (everyone when there are no services).
CAN_AFFORD_EVERY_SERVICE_SQL = (f"SELECT {SUBSCRIBER_COLUMNS} FROM subscribers "
                                "WHERE balance >= ALL (SELECT monthly_price FROM services)")
# Mean service price rounded half away from zero to six places.
AVERAGE_SERVICE_PRICE_SQL = """
SELECT CAST(CASE WHEN count(*) = 0 THEN NULL ELSE
  round(CAST(sum(monthly_price) AS DECIMAL(38,10)) / count(*), 6) END AS DECIMAL(14,6)) AS avg_monthly_price
FROM services
"""
# Movies per genre, NULL genre as its own group.
MOVIES_PER_GENRE_SQL = "SELECT genre, count(*) AS num_movies FROM movies GROUP BY genre"
# Subscriptions with service and package prices: cheap service with a package, or cheap package.
LOW_PRICE_SUBSCRIPTIONS_SQL = """
SELECT s.id, s.subscriber_id, s.service_id, s.package_id, s.start_date, s.end_date,
       v.monthly_price AS service_price, p.monthly_price AS package_price
FROM subscriptions s LEFT JOIN services v ON v.id = s.service_id LEFT JOIN packages p ON p.id = s.package_id
WHERE (v.monthly_price < 50 AND s.package_id IS NOT NULL) OR p.monthly_price < 50
ORDER BY s.start_date, s.id
"""
# Orders by subscribers with balance above 500 or of movies listed above 100, newest first.
HIGH_VALUE_MOVIE_ORDERS_SQL = """
SELECT o.id, o.subscriber_id, o.movie_id, o.order_date, o.price, b.balance, m.price AS movie_price
FROM movie_orders o LEFT JOIN subscribers b ON b.id = o.subscriber_id LEFT JOIN movies m ON m.id = o.movie_id
WHERE b.balance > 500 OR m.price > 100
ORDER BY o.order_date DESC, o.id
"""
# Subscriber and service name per subscription; NULL service for subscribers without one.
SUBSCRIBER_SERVICES_SQL = """
SELECT b.id AS subscriber_id, b.name AS subscriber_name, v.name AS service_name
FROM subscribers b LEFT JOIN subscriptions s ON s.subscriber_id = b.id LEFT JOIN services v ON v.id = s.service_id
"""
# Subscribers with at least one subscription.
SUBSCRIBERS_WITH_SUBSCRIPTION_SQL = (f"SELECT {SUBSCRIBER_COLUMNS} FROM subscribers b WHERE EXISTS "
                                     "(SELECT 1 FROM subscriptions s WHERE s.subscriber_id = b.id)")
# Subscribers whose suspended flag equals the flag selected per subscription (their own).
SUBSCRIBERS_MATCHING_ANY_SQL = (f"SELECT {SUBSCRIBER_COLUMNS} FROM subscribers b WHERE b.suspended = ANY "
                                "(SELECT b.suspended FROM subscriptions s WHERE s.subscriber_id = b.id)")
# Subscriptions per service with the catalogue row.
SERVICE_POPULARITY_SQL = """
SELECT c.service_id, c.subscribers_count, v.id, v.name, v.description, v.monthly_price
FROM (SELECT service_id, count(*) AS subscribers_count FROM subscriptions GROUP BY service_id) c
JOIN services v ON v.id = c.service_id
"""
# Per service: subscriptions and the subscription-weighted mean balance.
SERVICE_BALANCE_SUMMARY_SQL = """
SELECT s.service_id, count(*) AS subscribers_count,
       CAST(round(CAST(sum(b.balance) AS DECIMAL(38,10)) / count(*), 6) AS DECIMAL(14,6)) AS avg_balance
FROM subscriptions s JOIN subscribers b ON b.id = s.subscriber_id GROUP BY s.service_id
"""
# Subscriptions started per service and month of 2022.
MONTHLY_STARTS_SQL = """
SELECT service_id, CAST(month(start_date) AS INTEGER) AS month, count(*) AS subscribers_count
FROM subscriptions WHERE start_date BETWEEN DATE '2022-01-01' AND DATE '2022-12-31'
GROUP BY 1, 2 ORDER BY 1, 2
"""
# The same as one row per service with a column per month (NULL for none).
MONTHLY_STARTS_CROSSTAB_SQL = "SELECT service_id, " + ", ".join(
    f"CAST(nullif(count(*) FILTER (WHERE month(start_date) = {i + 1}), 0) AS INTEGER) AS {m}"
    for i, m in enumerate(aggregates.MONTH_NAMES)) + """
FROM subscriptions WHERE start_date BETWEEN DATE '2022-01-01' AND DATE '2022-12-31' GROUP BY service_id
"""
# Distinct (name, price) pairs over services and packages.
CATALOGUE_PRICE_POINTS_SQL = "SELECT name, monthly_price FROM services UNION SELECT name, monthly_price FROM packages"
# Packages named exactly 'tv' (the self-joined walk adds nothing).
PACKAGE_CLOSURE_SQL = "SELECT DISTINCT id, name, monthly_price FROM packages WHERE name = 'tv'"
# Packages under those named 'tv' over parent_id, with the first level reached.
PACKAGE_SUBTREE_SQL = """
WITH RECURSIVE walk(id, depth) AS (
  SELECT id, 0 FROM packages WHERE name = 'tv'
  UNION
  SELECT p.id, w.depth + 1 FROM packages p JOIN walk w ON p.parent_id = w.id
  WHERE p.name LIKE '%' AND w.depth < (SELECT count(*) FROM packages)
)
SELECT p.id, p.name, p.monthly_price, CAST(min(w.depth) AS INTEGER) AS depth
FROM walk w JOIN packages p ON p.id = w.id GROUP BY p.id, p.name, p.monthly_price
"""


def subscribers_by_name(spark: SparkSession, root: str) -> DataFrame:
    """Every subscriber, ordered by name then id."""
    return open_snapshot(spark, root).business("subscribers").orderBy("name", "id")


def high_balance_or_suspended(spark: SparkSession, root: str, above=1000) -> DataFrame:
    """Subscribers with balance above a threshold, or suspended."""
    return filters.high_balance_or_suspended(open_snapshot(spark, root).business("subscribers"), above)


def new_york_non_us_phone(spark: SparkSession, root: str, address_prefix: str = "New York",
                          phone_prefix: str = "+1") -> DataFrame:
    """Subscribers whose address starts with one prefix and phone not with another."""
    return filters.by_address_and_phone(open_snapshot(spark, root).business("subscribers"), address_prefix,
                                        phone_prefix)


def movies_by_title(spark: SparkSession, root: str, needle: str = "Memento") -> DataFrame:
    """Movies whose title contains a text."""
    return filters.movies_by_title(open_snapshot(spark, root).business("movies"), needle)


def movies_released_between(spark: SparkSession, root: str) -> DataFrame:
    """Movies released in an inclusive date range."""
    return filters.movies_released_between(open_snapshot(spark, root).business("movies"))


def movies_in_genres(spark: SparkSession, root: str) -> DataFrame:
    """Movies whose genre is one of a list."""
    return filters.movies_in_genres(open_snapshot(spark, root).business("movies"))


def above_average_balance(spark: SparkSession, root: str) -> DataFrame:
    """Subscribers with balance above the exact mean."""
    return filters.above_average_balance(open_snapshot(spark, root).business("subscribers"))


def can_afford_every_service(spark: SparkSession, root: str) -> DataFrame:
    """Subscribers whose balance covers every service price."""
    snap = open_snapshot(spark, root)
    return filters.can_afford_every_service(snap.business("subscribers"), snap.table("services"))


def average_service_price(spark: SparkSession, root: str) -> DataFrame:
    """Mean monthly price over the service catalogue."""
    return aggregates.average_service_price(open_snapshot(spark, root).table("services"))


def movies_per_genre(spark: SparkSession, root: str) -> DataFrame:
    """Number of movies per exact genre value."""
    return aggregates.movies_per_genre(open_snapshot(spark, root).table("movies"))


def low_price_subscriptions(spark: SparkSession, root: str) -> DataFrame:
    """Subscriptions with cheap services (and a package) or cheap packages, by start date."""
    snap = open_snapshot(spark, root)
    return joins.low_price_subscriptions(snap.table("subscriptions"), snap.table("services"), snap.table("packages"))


def high_value_movie_orders(spark: SparkSession, root: str) -> DataFrame:
    """Orders by well-funded subscribers or of expensive titles, newest first."""
    snap = open_snapshot(spark, root)
    return joins.high_value_movie_orders(snap.table("movie_orders"), snap.table("subscribers"), snap.table("movies"))


def subscriber_services(spark: SparkSession, root: str) -> DataFrame:
    """Subscribers with the names of their services, keeping those without any."""
    snap = open_snapshot(spark, root)
    return joins.subscriber_services(snap.table("subscribers"), snap.table("subscriptions"), snap.table("services"))


def subscribers_with_subscription(spark: SparkSession, root: str) -> DataFrame:
    """Subscribers with at least one subscription."""
    snap = open_snapshot(spark, root)
    return joins.subscribers_with_subscription(snap.business("subscribers"), snap.table("subscriptions"))


def subscribers_matching_any(spark: SparkSession, root: str) -> DataFrame:
    """Subscribers matched by a correlated ``= ANY`` over their subscriptions."""
    snap = open_snapshot(spark, root)
    return joins.subscribers_matching_any(snap.business("subscribers"), snap.table("subscriptions"))


def service_popularity(spark: SparkSession, root: str) -> DataFrame:
    """Subscriptions per subscribed service with its catalogue row."""
    snap = open_snapshot(spark, root)
    return joins.service_popularity(snap.table("subscriptions"), snap.table("services"))


def service_balance_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per service: subscriptions and the mean balance of their holders."""
    snap = open_snapshot(spark, root)
    return aggregates.service_balance_summary(snap.table("subscriptions"), snap.table("subscribers"))


def monthly_starts(spark: SparkSession, root: str, year: int = 2022) -> DataFrame:
    """Subscriptions started per service and month of a year."""
    return aggregates.monthly_starts(open_snapshot(spark, root).table("subscriptions"), year)


def monthly_starts_crosstab(spark: SparkSession, root: str, year: int = 2022) -> DataFrame:
    """Monthly starts as one row per service and a column per month."""
    return aggregates.monthly_starts_crosstab(open_snapshot(spark, root).table("subscriptions"), year)


def catalogue_price_points(spark: SparkSession, root: str) -> DataFrame:
    """Distinct name and price pairs over services and packages."""
    snap = open_snapshot(spark, root)
    return aggregates.catalogue_price_points(snap.table("services"), snap.table("packages"))


def package_closure(spark: SparkSession, root: str, seed: str = "tv", pattern: str = "tv") -> DataFrame:
    """Recursive package walk joined on the package's own id."""
    walk = recursion.package_walk(open_snapshot(spark, root).table("packages"), seed=seed, link="id", pattern=pattern)
    return walk.select("id", "name", "monthly_price")


def package_subtree(spark: SparkSession, root: str, seed: str = "tv", pattern: str = "%") -> DataFrame:
    """Packages below the packages named ``seed`` over parent_id, with their depth."""
    return recursion.package_walk(open_snapshot(spark, root).table("packages"), seed=seed, link="parent_id",
                                  pattern=pattern)
