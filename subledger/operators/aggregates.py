"""Grouped reports: catalogue averages, genre counts, monthly starts and crosstabs."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MONTH_NAMES = ["Jan", "Feb", "Mar", "Apr", "May", "Jun", "Jul", "Aug", "Sep", "Oct", "Nov", "Dec"]


def average_service_price(services: DataFrame) -> DataFrame:
    """One row: the mean monthly price as DECIMAL(14,6), NULL for an empty catalogue."""
    return services.agg(F.avg("monthly_price").cast("decimal(14,6)").alias("avg_monthly_price"))


def movies_per_genre(movies: DataFrame) -> DataFrame:
    return movies.groupBy("genre").agg(F.count(F.lit(1)).alias("num_movies"))


def service_balance_summary(subscriptions: DataFrame, subscribers: DataFrame) -> DataFrame:
    """Per service: subscriptions and the subscription-weighted mean balance of their holders."""
    pairs = subscriptions.select("service_id", F.col("subscriber_id").alias("id")).join(
        subscribers.select("id", "balance"), "id")
    return pairs.groupBy("service_id").agg(
        F.count(F.lit(1)).alias("subscribers_count"),
        F.avg("balance").cast("decimal(14,6)").alias("avg_balance"))


def _started_in(subscriptions: DataFrame, year: int) -> DataFrame:
    # A date range, not year(start_date) = year, so the bound reaches the Parquet scan.
    return subscriptions.where(F.col("start_date").between(F.lit(dt.date(year, 1, 1)), F.lit(dt.date(year, 12, 31))))


def monthly_starts(subscriptions: DataFrame, year: int = 2022) -> DataFrame:
    started = _started_in(subscriptions, year)
    return started.groupBy("service_id", F.month("start_date").alias("month")).agg(
        F.count(F.lit(1)).alias("subscribers_count")).orderBy("service_id", "month")


def monthly_starts_crosstab(subscriptions: DataFrame, year: int = 2022) -> DataFrame:
    """One row per service, a column per month; empty cells are NULL.

    The twelve pivot values are given, so Spark plans no extra job to discover them.
    """
    started = _started_in(subscriptions, year).select("service_id", F.month("start_date").alias("m"))
    pivoted = started.groupBy("service_id").pivot("m", list(range(1, 13))).agg(F.count(F.lit(1)))
    return pivoted.select("service_id", *[F.col(str(i + 1)).cast("int").alias(n) for i, n in enumerate(MONTH_NAMES)])


def union_distinct(a: DataFrame, b: DataFrame) -> DataFrame:
    """``UNION``: rows of either input, each distinct row once (columns matched by name)."""
    return a.unionByName(b).distinct()


def catalogue_price_points(services: DataFrame, packages: DataFrame) -> DataFrame:
    """Distinct (name, monthly_price) pairs across services and packages."""
    return union_distinct(services.select("name", "monthly_price"), packages.select("name", "monthly_price"))
