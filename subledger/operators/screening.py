"""Payment screening: the rules that decide who is underpaying, in arrears or too young.

Every rule is evaluated for whole batches with joins against per-subscriber
aggregates. Aggregating each fact table per subscriber before any join keeps
the many-to-many pairing of subscriptions with payments out of the plan: the
underpayment test only needs each side's count and sum.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from subledger.functions.dates import as_date, completed_years, months_before
from subledger.functions.money import zero_money

LOOKBACK_MONTHS = 3


def only_keys(table: DataFrame, column: str, keys: DataFrame | None) -> DataFrame:
    """Rows of ``table`` whose ``column`` is among ``keys`` (one column); all rows when ``keys`` is None.

    Screening a batch needs the history of the batch's subscribers only. Spark broadcasts the distinct keys
    or shuffles both sides, by their size; the rows are the same.
    """
    if keys is None:
        return table
    return table.join(keys.select(F.col(keys.columns[0]).alias(column)).distinct(), column, "left_semi")


def payment_totals(payments: DataFrame) -> DataFrame:
    """subscriber_id, last_payment_date, total_paid (DECIMAL(20,2)) over every ledger entry."""
    return payments.groupBy("subscriber_id").agg(
        F.max("payment_date").alias("last_payment_date"), F.sum("amount").alias("total_paid"))


def payment_summary(subscribers: DataFrame, payments: DataFrame) -> DataFrame:
    """id, latest payment date (NULL if none), lifetime total (0.00 if none) per subscriber."""
    totals = payment_totals(payments).withColumnRenamed("subscriber_id", "id")
    return subscribers.select("id").join(totals, "id", "left").select(
        "id", "last_payment_date", F.coalesce("total_paid", zero_money().cast("decimal(20,2)")).alias("total_paid"))


def underpaying_subscribers(subscriptions: DataFrame, services: DataFrame, packages: DataFrame,
                            payments: DataFrame, as_of: dt.date | str, only: DataFrame | None = None) -> DataFrame:
    """Subscribers whose recent payments fall short of their unexpired subscriptions.

    Pairing every unexpired subscription with every payment since the cutoff
    and comparing the pair sums reduces to ``paid * n_subscriptions < due *
    n_payments``, which is computed from per-subscriber counts and sums.
    ``only`` (a one-column DataFrame of subscriber ids) limits the work to those
    subscribers.
    """
    as_of = as_date(as_of)
    cutoff = months_before(as_of, LOOKBACK_MONTHS)
    subscriptions = only_keys(subscriptions, "subscriber_id", only)
    payments = only_keys(payments, "subscriber_id", only)
    subs = subscriptions.where(F.col("end_date") > F.lit(as_of)).select("subscriber_id", "service_id", "package_id")
    service_prices = services.select(F.col("id").alias("service_id"), F.col("monthly_price").alias("sp"))
    package_prices = packages.select(F.col("id").alias("package_id"), F.col("monthly_price").alias("pp"))
    priced = subs.join(service_prices, "service_id").join(package_prices, "package_id", "left")
    due = priced.groupBy("subscriber_id").agg(
        F.count(F.lit(1)).alias("n_subscriptions"),
        F.sum(F.col("sp") + F.coalesce("pp", zero_money())).cast("decimal(20,2)").alias("due"))
    paid = payments.where(F.col("payment_date") >= F.lit(cutoff)).groupBy("subscriber_id").agg(
        F.count(F.lit(1)).alias("n_payments"), F.sum("amount").cast("decimal(20,2)").alias("paid"))
    both = due.join(paid, "subscriber_id")
    return both.where(F.col("paid") * F.col("n_subscriptions") < F.col("due") * F.col("n_payments")).select(
        "subscriber_id", "n_subscriptions", "due", "n_payments", "paid")


def in_arrears(last_payment: Column, total_paid: Column, as_of: dt.date | str) -> Column:
    """Positive lifetime total but no payment since the cutoff (a payment on the cutoff passes)."""
    cutoff = months_before(as_of, LOOKBACK_MONTHS)
    return (last_payment.isNull() | (last_payment < F.lit(cutoff))) & (total_paid > F.lit(0))


def arrears_subscribers(payments: DataFrame, as_of: dt.date | str) -> DataFrame:
    """subscriber_id of everyone in arrears at ``as_of``."""
    totals = payment_totals(payments)
    return totals.where(in_arrears(F.col("last_payment_date"), F.col("total_paid"), as_of)).select("subscriber_id")


def screen_underpayment(batch: DataFrame, flagged: DataFrame) -> DataFrame:
    """id, name, phone, received_at, reject_reason ('underpaid' or NULL) per batch row."""
    hits = flagged.select(F.col("subscriber_id").alias("id"), F.lit("underpaid").alias("reject_reason")).distinct()
    return batch.select("id", "name", "phone", "received_at").join(hits, "id", "left").select(
        "id", "name", "phone", "received_at", "reject_reason")


def screen_arrears(requests: DataFrame, payments: DataFrame, as_of: dt.date | str) -> DataFrame:
    """request_id, subscriber_id, last_payment_date, total_paid, reject_reason ('arrears' or NULL)."""
    totals = payment_totals(only_keys(payments, "subscriber_id", requests.select("subscriber_id")))
    joined = requests.select("request_id", "subscriber_id").join(totals, "subscriber_id", "left")
    total = F.coalesce("total_paid", zero_money().cast("decimal(20,2)"))
    return joined.select(
        "request_id", "subscriber_id", "last_payment_date", total.alias("total_paid"),
        F.when(in_arrears(F.col("last_payment_date"), total, as_of), F.lit("arrears")).alias("reject_reason"))


def ages(orders: DataFrame, subscribers: DataFrame, movies: DataFrame, as_of: dt.date | str) -> DataFrame:
    """Adds ``age`` (whole years at ``as_of``) and ``genre`` to each order row."""
    births = only_keys(subscribers, "id", orders.select("subscriber_id")).select(
        F.col("id").alias("__sid"), "date_of_birth")
    genres = movies.select(F.col("id").alias("__mid"), "genre")
    joined = orders.join(births, F.col("subscriber_id") == F.col("__sid"), "left").join(
        genres, F.col("movie_id") == F.col("__mid"), "left")
    return joined.drop("__sid", "__mid").withColumn("age", completed_years(F.col("date_of_birth"), as_of))


def underage(age: Column, genre: Column, min_age: int = 18, restricted: str = "adult") -> Column:
    """A minor ordering the restricted genre (exact, case-sensitive); unknowns pass."""
    return F.coalesce((age < F.lit(min_age)) & (genre == F.lit(restricted)), F.lit(False))


def screen_age(orders: DataFrame, subscribers: DataFrame, movies: DataFrame, as_of: dt.date | str,
               min_age: int = 18, genre: str = "adult") -> DataFrame:
    """id, subscriber_id, movie_id, received_at, age, reject_reason ('underage' or NULL)."""
    aged = ages(orders.select("id", "subscriber_id", "movie_id", "received_at"), subscribers, movies, as_of)
    return aged.select("id", "subscriber_id", "movie_id", "received_at", "age",
                       F.when(underage(F.col("age"), F.col("genre"), min_age, genre), F.lit("underage"))
                       .alias("reject_reason"))


def suspend(subscribers: DataFrame, flagged: DataFrame) -> DataFrame:
    """Set ``suspended`` on flagged subscribers; adds ``newly_suspended``. Nobody is unsuspended."""
    hits = flagged.select(F.col("subscriber_id").alias("id")).distinct().withColumn("__flag", F.lit(True))
    joined = subscribers.join(hits, "id", "left")
    flag = F.coalesce("__flag", F.lit(False))
    return joined.withColumn("newly_suspended", flag & ~F.col("suspended")).withColumn(
        "suspended", F.col("suspended") | flag).select(*subscribers.columns, "newly_suspended")


def flagged_subscribers(subscriptions: DataFrame, services: DataFrame, packages: DataFrame, payments: DataFrame,
                        as_of: dt.date | str) -> DataFrame:
    """Subscribers flagged for underpayment or arrears (subscriber_id, possibly repeated)."""
    under = underpaying_subscribers(subscriptions, services, packages, payments, as_of).select("subscriber_id")
    return under.unionByName(arrears_subscribers(payments, as_of))


# Aging buckets: (label, largest number of days since the last payment it covers).
AGING_BUCKETS = (("0-30", 30), ("31-60", 60), ("61-90", 90), ("91-180", 180))
AGING_OLDEST, AGING_NEVER = "181+", "never"


def arrears_aging(subscribers: DataFrame, payments: DataFrame, as_of: dt.date | str) -> DataFrame:
    """bucket, subscribers, total_balance, suspended: subscribers grouped by days since their last payment.

    Buckets are 0-30, 31-60, 61-90, 91-180 and 181+ days before ``as_of``, and
    'never' for subscribers without any ledger entry.
    """
    last = payment_totals(payments).select(F.col("subscriber_id").alias("id"), "last_payment_date")
    days = F.datediff(F.lit(as_date(as_of)), F.col("last_payment_date"))
    bucket = F.when(F.col("last_payment_date").isNull(), F.lit(AGING_NEVER))
    for label, upper in AGING_BUCKETS:
        bucket = bucket.when(days <= upper, F.lit(label))
    bucket = bucket.otherwise(F.lit(AGING_OLDEST))
    aged = subscribers.select("id", "balance", "suspended").join(last, "id", "left").withColumn("bucket", bucket)
    return aged.groupBy("bucket").agg(
        F.count(F.lit(1)).alias("subscribers"),
        F.sum("balance").cast("decimal(20,2)").alias("total_balance"),
        F.count(F.when(F.col("suspended"), F.lit(1))).alias("suspended"))
