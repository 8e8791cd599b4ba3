"""Operational analytics over orders, the ledger and contract periods."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from subledger.functions.dates import as_date, date_plus_days_utc, month_of, months_before
from subledger.functions.money import zero_money
from subledger.operators.billing import in_force, month_starts_in_force
from subledger.operators.screening import payment_totals


def account_statement(subscribers: DataFrame, subscriptions: DataFrame, services: DataFrame, payments: DataFrame,
                      movie_orders: DataFrame, as_of: dt.date | str) -> DataFrame:
    """One line per subscriber: balance, subscriptions in force, charge, payments and movie spending.

    Each fact table is aggregated per subscriber before it is joined, so every
    join is one-to-one on the subscriber key and the hot subscriber of the
    orders table costs one partial row per task.
    """
    day = F.lit(as_date(as_of))
    prices = services.select(F.col("id").alias("service_id"), "monthly_price")
    active = subscriptions.where(in_force(F.col("start_date"), F.col("end_date"), day)).join(prices, "service_id")
    subs = active.groupBy(F.col("subscriber_id").alias("id")).agg(
        F.count(F.lit(1)).alias("active_subscriptions"), F.sum("monthly_price").alias("monthly_charge"))
    paid = payment_totals(payments).withColumnRenamed("subscriber_id", "id")
    orders = movie_orders.groupBy(F.col("subscriber_id").alias("id")).agg(
        F.count(F.lit(1)).alias("orders"), F.sum("price").alias("order_spend"))
    zero20 = zero_money().cast("decimal(20,2)")
    joined = subscribers.select("id", "name", "balance").join(subs, "id", "left").join(paid, "id", "left").join(
        orders, "id", "left")
    return joined.select(
        "id", "name", "balance",
        F.coalesce("active_subscriptions", F.lit(0).cast("bigint")).alias("active_subscriptions"),
        F.coalesce(F.col("monthly_charge").cast("decimal(20,2)"), zero20).alias("monthly_charge"),
        "last_payment_date",
        F.coalesce(F.col("total_paid").cast("decimal(20,2)"), zero20).alias("total_paid"),
        F.coalesce("orders", F.lit(0).cast("bigint")).alias("orders"),
        F.coalesce(F.col("order_spend").cast("decimal(20,2)"), zero20).alias("order_spend"))


def sales_by_genre_month(movie_orders: DataFrame, movies: DataFrame) -> DataFrame:
    """genre, month, orders, revenue, buyers (distinct subscribers)."""
    genres = movies.select(F.col("id").alias("movie_id"), "genre")
    orders = movie_orders.select("movie_id", "subscriber_id", "price", month_of("order_date").alias("month"))
    return orders.join(genres, "movie_id", "left").groupBy("genre", "month").agg(
        F.count(F.lit(1)).alias("orders"), F.sum("price").cast("decimal(20,2)").alias("revenue"),
        F.countDistinct("subscriber_id").alias("buyers"))


def top_movies_per_month(movie_orders: DataFrame, k: int = 10) -> DataFrame:
    """month, rank, movie_id, orders, revenue for the ``k`` most ordered movies of each month.

    Orders are counted per (month, movie) first; the rank filter lets Spark
    keep only the local top ``k`` of each month before the window's shuffle.
    """
    counts = movie_orders.groupBy(month_of("order_date").alias("month"), "movie_id").agg(
        F.count(F.lit(1)).alias("orders"), F.sum("price").cast("decimal(20,2)").alias("revenue"))
    ranked = counts.withColumn("rank", F.row_number().over(
        Window.partitionBy("month").orderBy(F.col("orders").desc(), F.col("movie_id").asc())))
    return ranked.where(F.col("rank") <= k).select("month", F.col("rank").cast("int"), "movie_id", "orders",
                                                   "revenue")


def duplicate_charges(payments: DataFrame, actor: str = "billing_job") -> DataFrame:
    """Billing entries written more than once: same subscriber, date and amount."""
    charges = payments.where(F.col("ucr") == F.lit(actor))
    groups = charges.groupBy("subscriber_id", "payment_date", "amount").agg(
        F.count(F.lit(1)).alias("entries"), F.min("id").alias("kept_id"))
    return groups.where(F.col("entries") > 1).select(
        "subscriber_id", "payment_date", "amount", "entries", "kept_id",
        (F.col("amount") * (F.col("entries") - 1)).cast("decimal(20,2)").alias("excess"))


def late_rows(table: DataFrame, name: str, business_date: str, recorded: str = "dcr", days: int = 30) -> DataFrame:
    """table_name, month, row_count, late_rows, unknown_rows for one table.

    Late means recorded after the business date's midnight UTC plus ``days``;
    a NULL recording time is unknown, not late.
    """
    limit = date_plus_days_utc(F.col(business_date), days)
    return table.groupBy(month_of(business_date).alias("month")).agg(
        F.count(F.lit(1)).alias("row_count"),
        F.count(F.when(F.col(recorded) > limit, F.lit(1))).alias("late_rows"),
        F.count(F.when(F.col(recorded).isNull(), F.lit(1))).alias("unknown_rows")).select(
        F.lit(name).alias("table_name"), "month", "row_count", "late_rows", "unknown_rows")


def invalid_periods(subscriptions: DataFrame) -> DataFrame:
    """Subscriptions ending before they start, with the number of days between."""
    bad = subscriptions.where(F.col("end_date") < F.col("start_date"))
    return bad.select("id", "subscriber_id", "service_id", "start_date", "end_date",
                      F.datediff("start_date", "end_date").cast("int").alias("days_negative"))


def overlapping_subscriptions(subscriptions: DataFrame) -> DataFrame:
    """Subscriptions sharing a day with another of the same subscriber and service.

    No pairs are formed. For a period [s, e] the number of other periods that
    overlap it is ``#(starts <= e) - #(ends < s) - 1`` within its group: every
    period starting by ``e`` overlaps it unless it already ended before ``s``.
    Both counts come from per-day event counts with a running sum per group,
    so a group's window holds one row per distinct day, however many periods
    the group has, and the periods join back on (group, day).
    """
    grp = ["subscriber_id", "service_id"]
    valid = subscriptions.where(F.col("end_date") >= F.col("start_date")).select("id", *grp, "start_date", "end_date")
    events = valid.select(*grp, F.col("start_date").alias("day"), F.lit(1).alias("s"), F.lit(0).alias("e")).unionByName(
        valid.select(*grp, F.col("end_date").alias("day"), F.lit(0).alias("s"), F.lit(1).alias("e")))
    daily = events.groupBy(*grp, "day").agg(F.sum("s").alias("starts"), F.sum("e").alias("ends"))
    running = Window.partitionBy(*grp).orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    cumulative = daily.select(*grp, "day", F.sum("starts").over(running).alias("starts_upto"),
                              (F.sum("ends").over(running) - F.col("ends")).alias("ends_before"))
    by_end = cumulative.select(*grp, F.col("day").alias("end_date"), "starts_upto")
    by_start = cumulative.select(*grp, F.col("day").alias("start_date"), "ends_before")
    counted = valid.join(by_end, [*grp, "end_date"]).join(by_start, [*grp, "start_date"])
    overlaps = F.col("starts_upto") - F.col("ends_before") - F.lit(1)
    return counted.select("id", *grp, overlaps.cast("bigint").alias("overlaps")).where(F.col("overlaps") > 0)


def package_popularity(subscriptions: DataFrame, packages: DataFrame) -> DataFrame:
    """Per subscribed package: subscriptions, distinct subscribers and the catalogue row."""
    counts = subscriptions.where(F.col("package_id").isNotNull()).groupBy("package_id").agg(
        F.count(F.lit(1)).alias("subscriptions"), F.countDistinct("subscriber_id").alias("subscribers"))
    catalogue = packages.select(F.col("id").alias("package_id"), "name", "monthly_price")
    return counts.join(catalogue, "package_id").select("package_id", "name", "monthly_price", "subscriptions",
                                                       "subscribers")


def monthly_churn(subscriptions: DataFrame, year: int) -> DataFrame:
    """Per first-of-month day of ``year``: subscribers in force, those gone by the next month, and new ones.

    A subscriber is in force on a day when any of its subscriptions is. Months
    are expanded per subscription (at most 13 rows each, December's successor
    included), reduced to distinct (subscriber, month) pairs, and compared with
    the neighbouring month by a window per subscriber, so no pairs are formed.
    """
    spans = subscriptions.select("subscriber_id", "start_date", "end_date")
    this_year = month_starts_in_force(spans, year).select("subscriber_id", "month")
    next_jan = month_starts_in_force(spans, year + 1).where(F.col("month") == F.lit(dt.date(year + 1, 1, 1))).select(
        "subscriber_id", "month")
    dec_before = month_starts_in_force(spans, year - 1).where(F.col("month") == F.lit(dt.date(year - 1, 12, 1))).select(
        "subscriber_id", "month")
    active = this_year.unionByName(next_jan).unionByName(dec_before).distinct()
    per_subscriber = Window.partitionBy("subscriber_id").orderBy("month")
    marked = active.select(
        "subscriber_id", "month",
        (F.lead("month").over(per_subscriber) == F.add_months("month", 1)).alias("stays"),
        (F.lag("month").over(per_subscriber) == F.add_months("month", -1)).alias("was_there"))
    in_year = marked.where(F.year("month") == F.lit(year))
    return in_year.groupBy("month").agg(
        F.count(F.lit(1)).alias("active_subscribers"),
        F.count(F.when(~F.coalesce("stays", F.lit(False)), F.lit(1))).alias("churned_next_month"),
        F.count(F.when(~F.coalesce("was_there", F.lit(False)), F.lit(1))).alias("new_this_month"))


def order_price_exceptions(movie_orders: DataFrame, movies: DataFrame) -> DataFrame:
    """Orders paid above the movie's list price ('above_list') or at 0.00 ('free').

    id, subscriber_id, movie_id, order_date, price, list_price, kind. The
    catalogue side is small and joins by Spark's size-checked broadcast.
    """
    prices = movies.select(F.col("id").alias("movie_id"), F.col("price").alias("list_price"))
    joined = movie_orders.select("id", "subscriber_id", "movie_id", "order_date", "price").join(
        prices, "movie_id", "left")
    kind = F.when(F.col("price") == F.lit(0), F.lit("free")).when(F.col("price") > F.col("list_price"),
                                                                 F.lit("above_list"))
    return joined.withColumn("kind", kind).where(F.col("kind").isNotNull()).select(
        "id", "subscriber_id", "movie_id", "order_date", "price", "list_price", "kind")


def expiring_subscriptions(subscriptions: DataFrame, subscribers: DataFrame, services: DataFrame,
                           as_of: dt.date | str) -> DataFrame:
    """Subscriptions ending within the month after ``as_of`` (a renewal list).

    id, subscriber_id, subscriber_name, service_id, service_name, end_date for
    every subscription with ``as_of <= end_date < as_of + 1 month``. The date
    range reaches the Parquet scan.
    """
    start = as_date(as_of)
    stop = months_before(start, -1)
    ending = subscriptions.where((F.col("end_date") >= F.lit(start)) & (F.col("end_date") < F.lit(stop))).select(
        "id", "subscriber_id", "service_id", "end_date")
    names = services.select(F.col("id").alias("service_id"), F.col("name").alias("service_name"))
    people = subscribers.select(F.col("id").alias("subscriber_id"), F.col("name").alias("subscriber_name"))
    return ending.join(names, "service_id", "left").join(people, "subscriber_id", "left").select(
        "id", "subscriber_id", "subscriber_name", "service_id", "service_name", "end_date")
