"""Join reports between subscriptions, subscribers, the catalogues and orders.

Catalogue sides (services, packages, movies) are small and Spark broadcasts them
after checking their size; fact-to-dimension joins (orders to subscribers) stay
sort-merge joins whose hot keys adaptive execution splits.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SUBSCRIPTION_COLUMNS = ["id", "subscriber_id", "service_id", "package_id", "start_date", "end_date"]


def low_price_subscriptions(subscriptions: DataFrame, services: DataFrame, packages: DataFrame,
                            below=50) -> DataFrame:
    """(cheap service and a package) or cheap package, ordered by start_date then id.

    Both branches need a package, so rows without one are filtered before any join.
    """
    subs = subscriptions.select(*SUBSCRIPTION_COLUMNS).where(F.col("package_id").isNotNull())
    service_prices = services.select(F.col("id").alias("service_id"), F.col("monthly_price").alias("service_price"))
    package_prices = packages.select(F.col("id").alias("package_id"), F.col("monthly_price").alias("package_price"))
    joined = subs.join(service_prices, "service_id", "left").join(package_prices, "package_id", "left")
    kept = joined.where((F.col("service_price") < F.lit(below)) | (F.col("package_price") < F.lit(below)))
    return kept.select(*SUBSCRIPTION_COLUMNS, "service_price", "package_price").orderBy("start_date", "id")


def high_value_movie_orders(movie_orders: DataFrame, subscribers: DataFrame, movies: DataFrame,
                            balance=500, price=100) -> DataFrame:
    """Orders by subscribers with balance above ``balance`` or of movies listed above ``price``.

    Newest first, ties by id. The price paid is not tested.
    """
    orders = movie_orders.select("id", "subscriber_id", "movie_id", "order_date", "price")
    list_prices = movies.select(F.col("id").alias("movie_id"), F.col("price").alias("movie_price"))
    balances = subscribers.select(F.col("id").alias("subscriber_id"), "balance")
    joined = orders.join(list_prices, "movie_id", "left").join(balances, "subscriber_id", "left")
    kept = joined.where((F.col("balance") > F.lit(balance)) | (F.col("movie_price") > F.lit(price)))
    return kept.select("id", "subscriber_id", "movie_id", "order_date", "price", "balance", "movie_price").orderBy(
        F.col("order_date").desc(), F.col("id").asc())


def subscriber_services(subscribers: DataFrame, subscriptions: DataFrame, services: DataFrame) -> DataFrame:
    """Every (subscriber, subscription) pair with the service name; NULL for subscribers with none."""
    subs = subscriptions.select("subscriber_id", "service_id")
    names = services.select(F.col("id").alias("service_id"), F.col("name").alias("service_name"))
    people = subscribers.select(F.col("id").alias("subscriber_id"), F.col("name").alias("subscriber_name"))
    return people.join(subs.join(names, "service_id", "left"), "subscriber_id", "left").select(
        "subscriber_id", "subscriber_name", "service_name")


def subscribers_with_subscription(subscribers: DataFrame, subscriptions: DataFrame) -> DataFrame:
    """``EXISTS`` as a semi join: each subscriber once, however many subscriptions it has."""
    return subscribers.join(subscriptions.select(F.col("subscriber_id").alias("id")), "id", "left_semi")


def matches_any(outer: DataFrame, inner: DataFrame, on: Column, value: Column, candidate: Column) -> DataFrame:
    """Correlated ``value = ANY (SELECT candidate FROM inner WHERE on)`` as a semi join.

    A NULL comparison never keeps a row.
    """
    return outer.join(inner, on & (value == candidate), "left_semi")


def subscribers_matching_any(subscribers: DataFrame, subscriptions: DataFrame) -> DataFrame:
    """Subscribers whose suspended flag equals a value selected per subscription.

    The selected value is the subscriber's own flag (subscriptions carry none),
    so this keeps subscribers with a subscription and a non-NULL flag.
    """
    s, t = subscribers.alias("s"), subscriptions.select("subscriber_id").alias("t")
    return matches_any(s, t, F.col("t.subscriber_id") == F.col("s.id"), F.col("s.suspended"),
                       F.col("s.suspended")).select(*subscribers.columns)


def service_popularity(subscriptions: DataFrame, services: DataFrame) -> DataFrame:
    """Subscriptions per service joined to the catalogue row; unused services are absent."""
    counts = subscriptions.groupBy("service_id").agg(F.count(F.lit(1)).alias("subscribers_count"))
    catalogue = services.select("id", "name", "description", "monthly_price")
    return counts.join(catalogue, counts.service_id == catalogue.id).select(
        "service_id", "subscribers_count", "id", "name", "description", "monthly_price")
