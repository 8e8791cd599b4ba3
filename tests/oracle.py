"""Compare a Spark result with SQL run by DuckDB over the same parquet tables."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os

import duckdb

TABLES = ("subscribers", "services", "packages", "movies", "subscriptions", "movie_orders", "payments",
          "acl_events", "role_members", "subscriber_batch", "subscription_requests", "order_batch",
          "payment_batch", "offer_batch", "movie_batch", "balance_snapshot")


def _parquet_files(path: str) -> list[str]:
    if os.path.isdir(path):
        return sorted(os.path.join(d, f) for d, _, files in os.walk(path) for f in files if f.endswith(".parquet"))
    return [path]


def duckdb_rows(root: str, sql: str, tables: dict[str, list[str]] | None = None) -> tuple[list[str], list[tuple]]:
    """Run ``sql`` with each table as a view over ``root/<table>.parquet``, or over ``tables[name]`` paths."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        paths = tables.get(name) if tables else None
        paths = paths or [os.path.join(root, f"{name}.parquet")]
        files = [f for p in paths if os.path.exists(p) for f in _parquet_files(p)]
        if files:
            listed = ", ".join(f"'{f}'" for f in files)
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet([{listed}], union_by_name = true)")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(value):
    if isinstance(value, decimal.Decimal):
        return round(float(value), 6)
    if isinstance(value, float):
        return None if math.isnan(value) else round(value, 6)
    if isinstance(value, dt.datetime):
        return value.replace(tzinfo=None) if value.tzinfo is None else value.astimezone(dt.timezone.utc).replace(
            tzinfo=None)
    return value


def normalise(rows) -> list[tuple]:
    return [tuple(_norm(v) for v in row) for row in rows]


def _key(row):
    return tuple((v is None, str(type(v)), v if v is not None else 0) for v in row)


def assert_same(spark_df, root: str, sql: str, ordered: bool = False, tables: dict[str, list[str]] | None = None):
    cols, expected = duckdb_rows(root, sql, tables)
    got_cols = spark_df.columns
    assert [c.lower() for c in got_cols] == [c.lower() for c in cols], (got_cols, cols)
    got = normalise(tuple(r) for r in spark_df.collect())
    want = normalise(expected)
    if not ordered:
        got, want = sorted(got, key=_key), sorted(want, key=_key)
    assert len(got) == len(want), (len(got), len(want))
    for g, w in zip(got, want):
        assert g == w, (g, w)
