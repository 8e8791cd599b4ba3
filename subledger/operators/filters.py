"""Row filters over subscribers and movies.

All string tests are exact and case-sensitive. Prefix tests use ``startswith``
so Catalyst can push them into the Parquet scan; quantified comparisons
(``> (SELECT avg ...)``, ``>= ALL (...)``) become scalar subqueries that Spark
evaluates once and folds into the filter, instead of joins.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def high_balance_or_suspended(subscribers: DataFrame, above=1000) -> DataFrame:
    return subscribers.where((F.col("balance") > F.lit(above)) | F.col("suspended"))


def by_address_and_phone(subscribers: DataFrame, address_prefix: str = "New York",
                         phone_prefix: str = "+1") -> DataFrame:
    """Address starts with one prefix and phone does not start with another."""
    return subscribers.where(F.col("address").startswith(address_prefix)
                             & ~F.col("phone").startswith(phone_prefix))


def movies_by_title(movies: DataFrame, needle: str = "Memento") -> DataFrame:
    return movies.where(F.col("title").contains(needle))


def movies_released_between(movies: DataFrame, lo: dt.date = dt.date(2020, 1, 1),
                            hi: dt.date = dt.date(2022, 12, 31)) -> DataFrame:
    return movies.where(F.col("release_date").between(F.lit(lo), F.lit(hi)))


def movies_in_genres(movies: DataFrame, genres: Sequence[str] = ("comedy", "drama")) -> DataFrame:
    return movies.where(F.col("genre").isin(*genres))


def above_average_balance(subscribers: DataFrame) -> DataFrame:
    """Balance strictly above the exact mean, compared as ``balance * n > sum`` (no rounding)."""
    totals = subscribers.agg(F.sum("balance").alias("s"), F.count(F.lit(1)).alias("n"))
    total = totals.select("s").scalar()
    count = totals.select("n").scalar()
    return subscribers.where(F.col("balance") * count > total)


def can_afford_every_service(subscribers: DataFrame, services: DataFrame) -> DataFrame:
    """``balance >= ALL (prices)``: true for everyone when there are no services."""
    top = services.agg(F.max("monthly_price")).scalar()
    return subscribers.where(top.isNull() | (F.col("balance") >= top))
