"""Validation, key and audit-stamp jobs over the incoming batches and the snapshot."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from subledger.operators import audit, changes, constraints, keys
from subledger.plans.common import job_actor, open_snapshot
from subledger.schema import OPERATIONAL_TABLES, SPECS

_ORDER_BATCH_ORDER = ["received_at", "subscriber_id", "movie_id", "order_date", "price"]

# Ids for incoming orders without one, after the highest id in use, in arrival order.
ASSIGN_SERIAL_IDS_SQL = """
WITH base AS (SELECT greatest((SELECT coalesce(max(id), 0) FROM movie_orders),
                              (SELECT coalesce(max(id), 0) FROM order_batch)) AS b)
SELECT CASE WHEN id IS NULL THEN (SELECT b FROM base) + row_number() OVER (
         PARTITION BY id IS NULL ORDER BY received_at NULLS FIRST, subscriber_id NULLS FIRST,
         movie_id NULLS FIRST, order_date NULLS FIRST, price NULLS FIRST) ELSE id END AS id,
       subscriber_id, movie_id, order_date, price, CAST(received_at AS TIMESTAMP) AS received_at
FROM order_batch
"""
# Surrogate numbers for requests without one, continuing from the highest number in use.
FILL_SURROGATE_KEYS_SQL = """
WITH r AS (SELECT DISTINCT * FROM subscription_requests),
base AS (SELECT greatest((SELECT coalesce(max(subscription_id), 0) FROM subscriptions),
                         (SELECT coalesce(max(subscription_id), 0) FROM r)) AS b)
SELECT request_id,
       CASE WHEN subscription_id IS NULL THEN (SELECT b FROM base) + row_number() OVER (
         PARTITION BY subscription_id IS NULL ORDER BY received_at, request_id) ELSE subscription_id END
       AS subscription_id
FROM r
"""
# Incoming subscribers missing a required value, one row per missing column.
NULL_VIOLATIONS_SQL = """
SELECT CAST(b.received_at AS TIMESTAMP) AS received_at, b.id, b.phone, c.column_name
FROM subscriber_batch b, (VALUES ('name'), ('address'), ('phone')) c(column_name)
WHERE (c.column_name = 'name' AND b.name IS NULL) OR (c.column_name = 'address' AND b.address IS NULL)
   OR (c.column_name = 'phone' AND b.phone IS NULL)
"""
# Incoming subscribers whose id or phone already exists or repeats in the batch.
UNIQUE_VIOLATIONS_SQL = """
WITH ids AS (SELECT id FROM subscriber_batch WHERE id IS NOT NULL GROUP BY id HAVING count(*) > 1),
phones AS (SELECT phone FROM subscriber_batch WHERE phone IS NOT NULL GROUP BY phone HAVING count(*) > 1)
SELECT CAST(received_at AS TIMESTAMP) AS received_at, id, phone, 'id' AS column_name,
       CASE WHEN id IN (SELECT id FROM subscribers) THEN 'already_exists' ELSE 'repeated_in_batch' END AS reason
FROM subscriber_batch WHERE id IN (SELECT id FROM subscribers) OR id IN (SELECT id FROM ids)
UNION ALL
SELECT CAST(received_at AS TIMESTAMP), id, phone, 'phone',
       CASE WHEN phone IN (SELECT phone FROM subscribers) THEN 'already_exists' ELSE 'repeated_in_batch' END
FROM subscriber_batch WHERE phone IN (SELECT phone FROM subscribers) OR phone IN (SELECT phone FROM phones)
"""
# Incoming orders whose subscriber or movie does not exist.
ORPHAN_VIOLATIONS_SQL = """
SELECT id, subscriber_id, movie_id, CAST(received_at AS TIMESTAMP) AS received_at, 'subscriber_id' AS column_name
FROM order_batch
WHERE subscriber_id IS NOT NULL AND subscriber_id NOT IN (SELECT id FROM subscribers)
UNION ALL
SELECT id, subscriber_id, movie_id, CAST(received_at AS TIMESTAMP), 'movie_id' FROM order_batch
WHERE movie_id IS NOT NULL AND movie_id NOT IN (SELECT id FROM movies)
"""
# Suspended subscribers still referenced, per referencing table.
DELETE_BLOCKERS_SQL = " UNION ALL ".join(
    f"SELECT subscriber_id, '{t}' AS table_name, count(*) AS referencing_rows FROM {t} "
    "WHERE subscriber_id IN (SELECT id FROM subscribers WHERE suspended) GROUP BY subscriber_id"
    for t in ("subscriptions", "movie_orders", "payments"))


def _violation_sql() -> str:
    parts = []
    for name in OPERATIONAL_TABLES:
        spec = SPECS[name]
        for column in spec.required:
            parts.append(f"SELECT '{name}', {spec.key}, 'null_required', '{column}' FROM {name} "
                         f"WHERE {column} IS NULL")
        parts.append(f"SELECT '{name}', {spec.key}, 'duplicate_key', '{spec.key}' FROM {name} WHERE {spec.key} IN "
                     f"(SELECT {spec.key} FROM {name} GROUP BY {spec.key} HAVING count(*) > 1)")
        for column in spec.unique:
            parts.append(f"SELECT '{name}', {spec.key}, 'duplicate_{column}', '{column}' FROM {name} "
                         f"WHERE {column} IN (SELECT {column} FROM {name} GROUP BY {column} HAVING count(*) > 1)")
        for fk in spec.foreign_keys:
            parts.append(f"SELECT '{name}', {spec.key}, 'orphan', '{fk.column}' FROM {name} "
                         f"WHERE {fk.column} IS NOT NULL AND {fk.column} NOT IN "
                         f"(SELECT {fk.parent_column} FROM {fk.parent} WHERE {fk.parent_column} IS NOT NULL)")
    return ("SELECT DISTINCT * FROM (" + " UNION ALL ".join(parts)
            + ") v(table_name, row_id, rule, column_name)")


# Every broken declared constraint of the seven tables.
SNAPSHOT_VALIDATION_SQL = _violation_sql()


def assign_serial_ids(spark: SparkSession, root: str) -> DataFrame:
    """Ids for incoming movie orders that lack one, continuing after the highest id in use."""
    snap = open_snapshot(spark, root)
    batch = snap.table("order_batch")
    in_use = snap.table("movie_orders").select("id").unionByName(batch.select("id"))
    return keys.assign_serial_ids(batch, keys.max_key(in_use), _ORDER_BATCH_ORDER).select(
        "id", "subscriber_id", "movie_id", "order_date", "price", "received_at")


def fill_surrogate_keys(spark: SparkSession, root: str) -> DataFrame:
    """Surrogate numbers for incoming subscription requests that lack one."""
    snap = open_snapshot(spark, root)
    requests = snap.table("subscription_requests").dropDuplicates(["request_id"])
    filled = keys.fill_surrogate_keys(requests, snap.table("subscriptions"), ["received_at", "request_id"])
    return filled.select("request_id", "subscription_id")


def stamp_inserted(spark: SparkSession, root: str, actor: str | None = None,
                   at: dt.datetime | None = None) -> DataFrame:
    """Incoming movie orders with creator, creation time, editor and edit time set."""
    batch = open_snapshot(spark, root).table("order_batch")
    return audit.stamp_inserted(batch, "movie_orders", actor or job_actor(spark), at or audit.job_clock())


def null_violations(spark: SparkSession, root: str) -> DataFrame:
    """Incoming subscriber rows missing a required value."""
    batch = open_snapshot(spark, root).table("subscriber_batch")
    return constraints.null_violations(batch, ["name", "address", "phone"], ["received_at", "id", "phone"])


def unique_violations(spark: SparkSession, root: str) -> DataFrame:
    """Incoming subscriber rows whose id or phone clashes."""
    snap = open_snapshot(spark, root)
    return constraints.unique_violations(snap.table("subscriber_batch"), snap.table("subscribers"), ["id", "phone"],
                                         ["received_at", "id", "phone"])


def orphan_violations(spark: SparkSession, root: str) -> DataFrame:
    """Incoming movie orders referring to an unknown subscriber or movie."""
    snap = open_snapshot(spark, root)
    return constraints.orphan_violations(
        snap.table("order_batch"), {"subscriber_id": snap.table("subscribers"), "movie_id": snap.table("movies")},
        ["id", "subscriber_id", "movie_id", "received_at"])


def delete_blockers(spark: SparkSession, root: str) -> DataFrame:
    """Suspended subscribers that other tables still reference, per table."""
    snap = open_snapshot(spark, root)
    everything = {n: snap.table(n) for n in OPERATIONAL_TABLES}
    deleted = everything["subscribers"].where(F.col("suspended"))
    return changes.delete_blockers(deleted, everything, "subscribers").withColumnRenamed("id", "subscriber_id")


def snapshot_validation(spark: SparkSession, root: str) -> DataFrame:
    """Every broken declared constraint of the seven operational tables.

    Each table is read strictly, so a file whose types differ from the
    declaration fails the job.
    """
    snap = open_snapshot(spark, root)
    tables = {n: snap.scan(n) for n in OPERATIONAL_TABLES}
    return constraints.snapshot_violations(tables)
