"""A small hand-made set of tables with rows on the boundaries of each rule.

All rows are made up for the tests. Expected answers in the tests were worked
out by hand from the rules.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from subledger.schema import SPECS

D = dt.date.fromisoformat


def M(value: str) -> Decimal:
    return Decimal(value)


SUBSCRIBERS = [
    (1, "Ada", "New York 1", "+1555", M("1000.00"), None, False, D("1990-01-01")),
    (2, "Bo", "New York 2", "+380555", M("1000.01"), None, False, D("2005-09-01")),
    (3, "Cy", "new york 3", "+44555", M("60.00"), None, True, D("2005-09-02")),
    (4, "Di", "Kyiv 4", "+380556", M("-5.00"), None, False, None),
    (5, "Ed", "Lviv 5", "+380557", M("59.99"), None, False, D("2004-02-29")),
]
SERVICES = [
    (1, "Basic Internet", None, M("29.99")),
    (2, "Fibre", None, M("60.00")),
    (3, "Trial", None, M("0.00")),
    (4, "Unused", None, M("50.00")),
]
PACKAGES = [
    (1, "tv", None, M("49.99"), None),
    (2, "Basic", None, M("50.00"), 1),
    (3, "Sport", None, M("80.00"), 2),
]
MOVIES = [
    (1, "Memento", "drama", D("2020-01-01"), M("100.00")),
    (2, "memento mori", "Drama", D("2022-12-31"), M("100.01")),
    (3, "Late Show", "adult", D("2023-01-01"), M("5.00")),
    (4, "Untitled", None, None, M("0.00")),
]
SUBSCRIPTIONS = [
    (1, 1, 1, None, D("2022-01-01"), D("2022-07-01")),
    (2, 1, 2, 1, D("2022-07-01"), D("2024-01-01")),
    (3, 1, 1, 2, D("2022-07-02"), D("2024-01-01")),
    (4, 2, 3, None, D("2021-12-31"), D("2023-09-01")),
    (5, 3, 2, 3, D("2022-01-15"), D("2024-01-01")),
]
MOVIE_ORDERS = [
    (1, 1, 1, D("2023-01-01"), M("5.00")),
    (2, 3, 2, D("2023-01-02"), M("5.00")),
    (3, 3, 3, D("2023-01-03"), M("150.00")),
    (4, 2, 3, D("2023-01-04"), M("5.00")),
    (5, 4, 3, D("2023-01-05"), M("5.00")),
]
PAYMENTS = [
    (1, 1, M("100.00"), D("2023-06-01")),
    (2, 2, M("10.00"), D("2023-05-31")),
    (3, 3, M("100.00"), D("2023-07-01")),
    (4, 3, M("100.00"), D("2023-08-01")),
    (5, 4, M("0.00"), D("2022-01-01")),
]

COLUMNS = {
    "subscribers": SPECS["subscribers"].business_columns,
    "services": ["id", "name", "description", "monthly_price"],
    "packages": ["id", "name", "description", "monthly_price", "parent_id"],
    "movies": ["id", "title", "genre", "release_date", "price"],
    "subscriptions": ["id", "subscriber_id", "service_id", "package_id", "start_date", "end_date"],
    "movie_orders": ["id", "subscriber_id", "movie_id", "order_date", "price"],
    "payments": ["id", "subscriber_id", "amount", "payment_date"],
}
ROWS = {"subscribers": SUBSCRIBERS, "services": SERVICES, "packages": PACKAGES, "movies": MOVIES,
        "subscriptions": SUBSCRIPTIONS, "movie_orders": MOVIE_ORDERS, "payments": PAYMENTS}


def frame(spark: SparkSession, table: str, rows=None) -> DataFrame:
    """The fixture table with its declared types (audit columns, when declared, are NULL)."""
    spec = SPECS[table]
    given = COLUMNS[table]
    df = spark.createDataFrame(ROWS[table] if rows is None else rows, spec.struct(given))
    for name in spec.column_names:
        if name not in given:
            df = df.withColumn(name, F.lit(None).cast(spec.type_of(name)))
    return df.select(*spec.column_names)


def tables(spark: SparkSession) -> dict[str, DataFrame]:
    return {name: frame(spark, name) for name in ROWS}


def store(spark: SparkSession, root: str, name: str, rows: DataFrame) -> None:
    """Replace the stored table ``name`` of a test's own folder."""
    rows.write.mode("overwrite").parquet(f"{root}/{name}.parquet")


def ids(df: DataFrame, column: str = "id") -> list:
    return sorted(r[column] for r in df.select(column).collect())
