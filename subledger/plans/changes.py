"""Change jobs: updates, inserts, deletes, schema changes and snapshot publishing.

Each job reads the current snapshot, builds the next version of the changed
tables, publishes them as a new snapshot and returns the published rows.
"""

from __future__ import annotations

import datetime as dt
import logging
from decimal import Decimal

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from subledger.operators import changes
from subledger.operators.audit import job_clock, stamp_inserted, stamp_updated
from subledger.operators.keys import fill_surrogate_keys
from subledger.plans.common import job_actor, open_snapshot
from subledger.schema import OPERATIONAL_TABLES, SPECS
from subledger.sources.snapshots import add_column, publish, rewrite_touched

log = logging.getLogger(__name__)

SUBSCRIBER_COLUMNS = "id, name, address, phone, balance, last_payment_date, suspended, date_of_birth"

# The default literal subscriber row: an id and phone not in use, other columns defaulted.
LITERAL_SUBSCRIBERS = ({"id": 1000000001, "name": "Test Person", "address": "1 Test St", "phone": "555-0100"},)

# A service and a package to offer; their ids are assigned.
LITERAL_SERVICES = ({"name": "Basic Internet", "description": "Standard internet service", "monthly_price": Decimal("29.99")},)
LITERAL_PACKAGES = ({"name": "Premium TV", "description": "Includes premium TV channels", "monthly_price": Decimal("49.99")},)

# Both catalogues with one more service and package, numbered after the highest ids.
INSERT_CATALOGUE_ROWS_SQL = """
SELECT 'services' AS table_name, id, name, description, monthly_price, created_by, created_at, modified_by, modified_at
FROM services
UNION ALL SELECT 'packages', id, name, description, monthly_price, ucr, dcr, ulc, dlc FROM packages
UNION ALL
SELECT 'services', (SELECT coalesce(max(id), 0) + 1 FROM services), 'Basic Internet', 'Standard internet service', 29.99,
       'catalogue_admin', TIMESTAMP '2023-09-01', 'catalogue_admin', TIMESTAMP '2023-09-01'
UNION ALL
SELECT 'packages', (SELECT coalesce(max(id), 0) + 1 FROM packages), 'Premium TV', 'Includes premium TV channels', 49.99,
       'catalogue_admin', TIMESTAMP '2023-09-01', 'catalogue_admin', TIMESTAMP '2023-09-01'
"""
# Subscribers after adding 10.00 to subscriber 123's balance.
CREDIT_BALANCE_SQL = f"""
SELECT id, name, address, phone,
       CAST(CASE WHEN id = 123 THEN balance + 10.00 ELSE balance END AS DECIMAL(10,2)) AS balance,
       last_payment_date, suspended, date_of_birth FROM subscribers
"""
# Balances raised by the package price of each subscriber's lowest-id subscription with a package.
ADD_PACKAGE_PRICE_TO_BALANCE_SQL = """
WITH pick AS (
  SELECT s.subscriber_id, arg_min(p.monthly_price, s.id) AS price
  FROM subscriptions s JOIN packages p ON p.id = s.package_id GROUP BY s.subscriber_id)
SELECT b.id, CAST(b.balance + coalesce(pick.price, 0) AS DECIMAL(10,2)) AS balance
FROM subscribers b LEFT JOIN pick ON pick.subscriber_id = b.id
"""
# Subscribers plus the literal row with defaults.
INSERT_LITERAL_ROWS_SQL = f"""
SELECT {SUBSCRIBER_COLUMNS} FROM subscribers
UNION ALL
SELECT 1000000001, 'Test Person', '1 Test St', '555-0100', CAST(0.00 AS DECIMAL(10,2)), NULL, false, NULL
"""
# One 'premium tv series' service per package named exactly 'tv'.
INSERT_SERVICES_FROM_PACKAGES_SQL = """
SELECT CAST(8 AS BIGINT) AS id, 'premium tv series' AS name, '60' AS description,
       CAST(0.00 AS DECIMAL(10,2)) AS monthly_price
FROM packages WHERE name = 'tv'
"""
# Subscriptions left after deleting those of service 2.
DELETE_WHERE_ROWS_SQL = """
SELECT id, subscriber_id, service_id, package_id, start_date, end_date FROM subscriptions
WHERE NOT coalesce(service_id = 2, false)
"""
# Rows removed from and left in each table when subscriber 1 goes with all that refers to it.
DELETE_SUBSCRIBERS_CASCADE_SQL = " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, count(*) FILTER (WHERE {c} = 1) AS deleted_rows, "
    f"count(*) FILTER (WHERE {c} IS DISTINCT FROM 1) AS kept_rows FROM {t}"
    for t, c in (("subscribers", "id"), ("subscriptions", "subscriber_id"), ("movie_orders", "subscriber_id"),
                 ("payments", "subscriber_id")))
# Incoming subscribers in the declared layout with defaults for missing balance and suspension.
CONFORM_BATCH_SQL = """
SELECT id, name, address, phone, CAST(coalesce(balance, 0.00) AS DECIMAL(10,2)) AS balance, last_payment_date,
       coalesce(suspended, false) AS suspended, date_of_birth FROM subscriber_batch
"""
# Movies with a new, empty age_rating column.
ADD_NULLABLE_COLUMN_SQL = ("SELECT id, title, genre, release_date, price, CAST(NULL AS VARCHAR) AS age_rating "
                           "FROM movies")
# Subscribers read with their declared columns.
SCAN_TABLE_SQL = f"SELECT {SUBSCRIBER_COLUMNS} FROM subscribers"
# Row counts of the seven operational tables.
PUBLISH_SNAPSHOT_SQL = " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, count(*) AS row_count FROM {t}" for t in OPERATIONAL_TABLES)


def credit_balance(spark: SparkSession, root: str, subscriber_id: int = 123,
                   delta: Decimal = Decimal("10.00")) -> DataFrame:
    """Add a fixed amount to matching balances and publish the new subscribers table."""
    snap = open_snapshot(spark, root)
    condition = F.col("id") == F.lit(subscriber_id)
    updated = rewrite_touched(snap, "subscribers", lambda rows: rows.where(condition), lambda rows: changes.update_where(
        rows, condition, {"balance": F.col("balance") + F.lit(delta)}))
    return publish(spark, {}, base=snap, rewritten={"subscribers": updated}).business("subscribers")


def add_package_price_to_balance(spark: SparkSession, root: str) -> DataFrame:
    """Raise balances by the price of one subscribed package (lowest subscription id) and publish."""
    snap = open_snapshot(spark, root)
    subscribers = snap.table("subscribers")
    priced = snap.table("subscriptions").where(F.col("package_id").isNotNull()).join(
        snap.table("packages").select(F.col("id").alias("package_id"), "monthly_price"), "package_id").select(
        "subscriber_id", "id", "monthly_price")
    updated = changes.update_from(subscribers, priced, "id", "subscriber_id", "id",
                                  {"balance": F.col("balance") + F.col("src_monthly_price")})
    return publish(spark, {"subscribers": updated}, base=snap).business("subscribers").select("id", "balance")


def insert_literal_rows(spark: SparkSession, root: str, rows=LITERAL_SUBSCRIBERS) -> DataFrame:
    """Append literal subscribers with defaults; refuse the insert on a key or phone clash."""
    snap = open_snapshot(spark, root)
    new_rows = changes.checked_rows(snap.table("subscribers"), changes.literal_rows(spark, rows, "subscribers"), "subscribers")
    return publish(spark, {}, base=snap, appended={"subscribers": new_rows}).business("subscribers")


def insert_catalogue_rows(spark: SparkSession, root: str, services=LITERAL_SERVICES, packages=LITERAL_PACKAGES,
                          actor: str = "catalogue_admin",
                          at: dt.datetime = dt.datetime(2023, 9, 1, tzinfo=dt.timezone.utc)) -> DataFrame:
    """Append literal services and packages, numbered and stamped; refuse all of them if any row is invalid.

    Returns both catalogues after the insert, with the column names of services.
    """
    snap = open_snapshot(spark, root)
    new_rows = {}
    for name, rows in (("services", services), ("packages", packages)):
        if rows:
            checked = changes.checked_rows(snap.table(name), changes.literal_rows(spark, rows, name), name)
            new_rows[name] = stamp_inserted(checked, name, actor, at)
    published = publish(spark, {}, base=snap, appended=new_rows)
    stamps = zip(SPECS["packages"].audit.names, SPECS["services"].audit.names)
    offered = published.table("packages").withColumnsRenamed(dict(stamps))
    columns = SPECS["services"].column_names
    return published.table("services").select(F.lit("services").alias("table_name"), *columns).unionByName(
        offered.select(F.lit("packages").alias("table_name"), *columns))


def insert_services_from_packages(spark: SparkSession, root: str, actor: str | None = None) -> DataFrame:
    """One service per package named 'tv'; appended only when its id is free and unique.

    Returns the candidate rows; a clash is logged and services stays unchanged.
    """
    snap = open_snapshot(spark, root)
    candidates = changes.services_from_packages(snap.table("packages"))
    services = snap.table("services")
    found = changes.clashes(services, candidates, ["id"]).limit(20).collect()
    if found:
        log.warning("services insert refused, clashing ids: %s", ", ".join(r["value"] for r in found))
        return candidates
    stamped = stamp_inserted(candidates, "services", actor or job_actor(spark), job_clock())
    published = publish(spark, {}, base=snap, appended={"services": stamped})
    return published.table("services").join(candidates.select("id"), "id", "left_semi").select(*candidates.columns)


def subscribe_by_name(spark: SparkSession, root: str, subscriber_id: int = 2, service_name: str = "Basic Internet",
                      package_name: str = "Basic", start: dt.date = dt.date(2023, 4, 1),
                      end: dt.date = dt.date(2023, 5, 1), actor: str | None = None) -> DataFrame:
    """Subscribe one subscriber to every service with a name; publish the appended rows."""
    snap = open_snapshot(spark, root)
    subscriptions = snap.table("subscriptions")
    new_rows = changes.subscribe_by_name(subscriptions, snap.table("services"), snap.table("packages"),
                                         subscriber_id, service_name, package_name, start, end)
    keyed = fill_surrogate_keys(new_rows.withColumn("subscription_id", F.lit(None).cast("bigint")), subscriptions,
                                ["id"])
    stamped = stamp_inserted(keyed, "subscriptions", actor or job_actor(spark), job_clock())
    published = publish(spark, {"new_subscriptions": stamped}, base=snap, appended={"subscriptions": stamped})
    return spark.read.parquet(*published.path("new_subscriptions")).select(
        "id", "subscriber_id", "service_id", "package_id", "start_date", "end_date")


def delete_all_rows(spark: SparkSession, root: str, tables=("subscribers", "movies")) -> DataFrame:
    """Empty each table unless another table still references its rows.

    Returns table_name, deleted, row_count (after), blocking_rows.
    """
    snap = open_snapshot(spark, root)
    everything = {n: snap.table(n) for n in OPERATIONAL_TABLES}
    report, emptied = [], {}
    for name in tables:
        table = everything[name]
        counts = table.agg(F.count(F.lit(1)).alias("n")).select(
            "n", changes.blocking_rows(table, everything, name).alias("blocking")).first()
        if counts["blocking"] == 0:
            emptied[name] = changes.delete_all(table)
        report.append((name, counts["blocking"] == 0, 0 if counts["blocking"] == 0 else counts["n"],
                       counts["blocking"]))
    summary = spark.createDataFrame(report, "table_name string, deleted boolean, row_count bigint, "
                                            "blocking_rows bigint")
    published = publish(spark, {**emptied, "delete_report": summary}, base=snap)
    return spark.read.parquet(*published.path("delete_report"))


def delete_where_rows(spark: SparkSession, root: str, service_id: int = 2) -> DataFrame:
    """Delete subscriptions of a service (nothing references subscriptions) and publish."""
    snap = open_snapshot(spark, root)
    subscriptions = snap.table("subscriptions")
    condition = F.col("service_id") == F.lit(service_id)
    everything = {n: snap.table(n) for n in OPERATIONAL_TABLES}
    blocked = changes.delete_blockers(subscriptions.where(condition), everything, "subscriptions")
    if not blocked.isEmpty():
        raise changes.ConstraintViolation("delete refused: rows are still referenced")
    kept = rewrite_touched(snap, "subscriptions", lambda rows: rows.where(condition),
                           lambda rows: changes.delete_where(rows, condition))
    return publish(spark, {}, base=snap, rewritten={"subscriptions": kept}).table("subscriptions").select(
        "id", "subscriber_id", "service_id", "package_id", "start_date", "end_date")


def delete_subscribers_where(spark: SparkSession, root: str, condition) -> DataFrame:
    """Delete subscribers matching ``condition`` unless a deleted one is referenced."""
    snap = open_snapshot(spark, root)
    everything = {n: snap.table(n) for n in OPERATIONAL_TABLES}
    blocked = changes.delete_blockers(everything["subscribers"].where(condition), everything, "subscribers")
    if not blocked.isEmpty():
        raise changes.ConstraintViolation("delete refused: deleted subscribers are still referenced")
    kept = rewrite_touched(snap, "subscribers", lambda rows: rows.where(condition),
                           lambda rows: changes.delete_where(rows, condition))
    return publish(spark, {}, base=snap, rewritten={"subscribers": kept}).business("subscribers")


def delete_subscribers_cascade(spark: SparkSession, root: str, condition: Column | None = None) -> DataFrame:
    """Delete subscribers (by default subscriber 1) with every row that refers to them, in one snapshot.

    Returns table_name, deleted_rows and kept_rows for each table that foreign keys lead to.
    """
    snap = open_snapshot(spark, root)
    condition = F.col("id") == 1 if condition is None else condition
    removed = changes.dependent_keys(snap.table, "subscribers", snap.table("subscribers").where(condition).select("id"))
    rewritten = {"subscribers": rewrite_touched(snap, "subscribers", lambda rows: rows.where(condition),
                                                lambda rows: changes.delete_where(rows, condition))}
    for name, keys in removed.items():
        rewritten[name] = rewrite_touched(snap, name, lambda rows, keys=keys: changes.matching(rows, keys),
                                          lambda rows, keys=keys: changes.without_matching(rows, keys))
    published = publish(spark, {}, base=snap, rewritten=rewritten)
    report = None
    for name in rewritten:
        before, after = (s.table(name).agg(F.count(F.lit(1)).alias("n")) for s in (snap, published))
        row = after.select(F.lit(name).alias("table_name"), (before.scalar() - F.col("n")).alias("deleted_rows"),
                           F.col("n").alias("kept_rows"))
        report = row if report is None else report.unionByName(row)
    return report


def conform_batch(spark: SparkSession, root: str) -> DataFrame:
    """Incoming subscribers in the declared layout, with defaults for unsupplied values."""
    from subledger.operators.constraints import conform

    return conform(open_snapshot(spark, root).table("subscriber_batch"), "subscribers")


def add_nullable_column(spark: SparkSession, root: str, table: str = "movies", column: str = "age_rating",
                        data_type: T.DataType = T.StringType()) -> DataFrame:
    """Publish the table with one more nullable column, without rewriting its files."""
    snap = open_snapshot(spark, root)
    widened = add_column(snap, table, column, data_type)
    return widened.table(table).select(*SPECS[table].business_columns, column)


def stamp_updated_payments(spark: SparkSession, root: str, subscriber_id: int = 1, actor: str | None = None,
                           at: dt.datetime | None = None) -> DataFrame:
    """A no-op update of one subscriber's ledger rows that still records the editor and time."""
    snap = open_snapshot(spark, root)
    condition = F.col("subscriber_id") == F.lit(subscriber_id)
    updated = rewrite_touched(snap, "payments", lambda rows: rows.where(condition), lambda rows: stamp_updated(
        rows, condition, "payments", actor or job_actor(spark), at or job_clock(), {"amount": F.col("amount")}))
    return publish(spark, {}, base=snap, rewritten={"payments": updated}).table("payments").select(
        "id", "amount", "ucr", "dcr", "ulc", "dlc")


def publish_snapshot(spark: SparkSession, root: str) -> DataFrame:
    """Write the seven tables under a new snapshot and report the published row counts."""
    snap = open_snapshot(spark, root)
    published = publish(spark, {n: snap.table(n) for n in OPERATIONAL_TABLES}, base=snap)
    counts = None
    for name in OPERATIONAL_TABLES:
        part = published.table(name).agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(name).alias("table_name"), "row_count")
        counts = part if counts is None else counts.unionByName(part)
    return counts


def scan_table(spark: SparkSession, root: str, table: str = "subscribers") -> DataFrame:
    """The stored table with declared names and types; fails on a stored type mismatch."""
    return open_snapshot(spark, root).scan(table).select(*SPECS[table].business_columns)
