"""Row changes, keys, constraints and snapshots."""

import datetime as dt
import os
import tempfile
from decimal import Decimal

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from subledger.operators import changes, constraints, keys
from subledger.operators.audit import stamp_inserted, stamp_updated
from subledger.sources.snapshots import Snapshot, add_column, publish
from tests.fixtures import frame, tables

AT = dt.datetime(2024, 1, 1, 12, 0, 0)


@pytest.fixture(scope="module")
def t(spark):
    return tables(spark)


def test_update_where_ignores_null_conditions(t):
    out = changes.update_where(t["subscribers"], F.when(F.col("id") == 1, F.lit(None)).otherwise(F.col("id") == 2),
                               {"balance": F.col("balance") + F.lit(Decimal("10.00"))})
    got = {r["id"]: r["balance"] for r in out.collect()}
    assert got[1] == Decimal("1000.00") and got[2] == Decimal("1010.01")


def test_update_overflow_fails(t):
    out = changes.update_where(t["subscribers"], F.col("id") == 1, {"balance": F.col("balance") * 1000000})
    with pytest.raises(Exception):
        out.collect()


def test_joined_update_applies_one_match(t):
    priced = t["subscriptions"].where(F.col("package_id").isNotNull()).join(
        t["packages"].select(F.col("id").alias("package_id"), "monthly_price"), "package_id").select(
        "subscriber_id", "id", "monthly_price")
    out = changes.update_from(t["subscribers"], priced, "id", "subscriber_id", "id",
                              {"balance": F.col("balance") + F.col("src_monthly_price")})
    got = {r["id"]: r["balance"] for r in out.collect()}
    assert got[1] == Decimal("1049.99") and got[3] == Decimal("140.00") and got[2] == Decimal("1000.01")


def test_insert_refuses_clashes_and_applies_defaults(t, spark):
    ok = changes.literal_rows(spark, [{"id": 100, "name": "N", "address": "A", "phone": "+9"}], "subscribers")
    grown = {r["id"]: r for r in changes.insert_rows(t["subscribers"], ok, "subscribers").collect()}
    assert grown[100]["balance"] == Decimal("0.00") and grown[100]["suspended"] is False
    for clash in ({"id": 1, "name": "N", "address": "A", "phone": "+9"},
                  {"id": 101, "name": "N", "address": "A", "phone": "+1555"}):
        rows = changes.literal_rows(spark, [clash], "subscribers")
        with pytest.raises(changes.ConstraintViolation):
            changes.insert_rows(t["subscribers"], rows, "subscribers")
    twice = changes.literal_rows(spark, [{"id": 200, "name": "N", "address": "A", "phone": "+7"},
                                         {"id": 201, "name": "M", "address": "A", "phone": "+7"}], "subscribers")
    with pytest.raises(changes.ConstraintViolation):
        changes.insert_rows(t["subscribers"], twice, "subscribers")


def test_services_from_packages_puts_the_number_in_description(t):
    rows = changes.services_from_packages(t["packages"]).collect()
    assert [(r["id"], r["name"], r["description"], r["monthly_price"]) for r in rows] == [
        (8, "premium tv series", "60", Decimal("0.00"))]


def test_subscribe_by_name_refuses_ambiguous_packages(t, spark):
    new = changes.subscribe_by_name(t["subscriptions"], t["services"], t["packages"], 2, "Basic Internet", "Basic",
                                    dt.date(2023, 4, 1), dt.date(2023, 5, 1)).collect()
    assert [(r["id"], r["service_id"], r["package_id"]) for r in new] == [(6, 1, 2)]
    doubled = t["packages"].unionByName(frame(spark, "packages", [(9, "Basic", None, Decimal("1.00"), None)]))
    with pytest.raises(Exception):
        changes.subscribe_by_name(t["subscriptions"], t["services"], doubled, 2, "Basic Internet", "Basic",
                                  dt.date(2023, 4, 1), dt.date(2023, 5, 1)).collect()


def test_delete_where_keeps_null_conditions(t):
    out = changes.delete_where(t["subscriptions"], F.col("package_id") == 1)
    assert sorted(r["id"] for r in out.collect()) == [1, 3, 4, 5]


def test_delete_blockers(t):
    everything = dict(t)
    blockers = changes.delete_blockers(t["subscribers"].where(F.col("id").isin(1, 5)), everything, "subscribers")
    got = sorted((r["id"], r["table_name"], r["referencing_rows"]) for r in blockers.collect())
    assert got == [(1, "movie_orders", 1), (1, "payments", 1), (1, "subscriptions", 3)]


def test_serial_ids_do_not_depend_on_partitioning(spark):
    rows = [(None if i % 3 else i + 1000, i % 7, f"k{i:04d}") for i in range(300)]
    df = spark.createDataFrame(rows, "id long, g long, k string")
    a = keys.assign_serial_ids(df.repartition(1), 50, ["k"]).collect()
    b = keys.assign_serial_ids(df.repartition(13, "g"), 50, ["k"]).collect()
    assert sorted(map(tuple, a)) == sorted(map(tuple, b))
    generated = sorted(r["id"] for r in a if r["id"] < 1000)
    assert generated == list(range(51, 51 + 200))
    by_key = {r["k"]: r["id"] for r in a}
    assert by_key["k0001"] == 51 and by_key["k0299"] == 250


def test_surrogate_keys_start_above_given_numbers(spark):
    existing = spark.createDataFrame([(5,), (None,)], "subscription_id long")
    batch = spark.createDataFrame([(1, 40), (2, None), (3, None)], "request_id long, subscription_id long")
    got = {r["request_id"]: r["subscription_id"]
           for r in keys.fill_surrogate_keys(batch, existing, ["request_id"]).collect()}
    assert got == {1: 40, 2: 41, 3: 42}


def test_stamps(t):
    stamped = stamp_inserted(t["movie_orders"], "movie_orders", "alice", AT).collect()
    assert {(r["ucr"], r["dcr"], r["ulc"], r["dlc"]) for r in stamped} == {("alice", AT, "alice", AT)}
    touched = stamp_updated(t["payments"], F.col("subscriber_id") == 3, "payments", "bob", AT,
                            {"amount": F.col("amount")}).collect()
    for r in touched:
        assert (r["ulc"], r["dlc"]) == (("bob", AT) if r["subscriber_id"] == 3 else (None, None))
        assert r["ucr"] is None


def test_batch_constraints(spark, t):
    # Made-up incoming rows with missing values and clashes.
    batch = spark.createDataFrame(
        [(1, None, "A", "+1555", dt.datetime(2023, 8, 1)), (None, "N", None, None, dt.datetime(2023, 8, 2)),
         (7, "M", "A", "+77", dt.datetime(2023, 8, 3)), (7, "M", "A", "+77", dt.datetime(2023, 8, 3))],
        "id long, name string, address string, phone string, received_at timestamp")
    nulls = sorted((r["id"] or 0, r["column_name"]) for r in constraints.null_violations(
        batch, ["name", "address", "phone"], ["received_at", "id", "phone"]).collect())
    assert nulls == [(0, "address"), (0, "phone"), (1, "name")]
    unique = sorted((r["id"], r["column_name"], r["reason"]) for r in constraints.unique_violations(
        batch, t["subscribers"], ["id", "phone"], ["received_at", "id", "phone"]).collect())
    assert unique == [(1, "id", "already_exists"), (1, "phone", "already_exists"), (7, "id", "repeated_in_batch"),
                      (7, "id", "repeated_in_batch"), (7, "phone", "repeated_in_batch"),
                      (7, "phone", "repeated_in_batch")]


def test_snapshot_violations(spark, t):
    broken = dict(t)
    broken["payments"] = t["payments"].unionByName(frame(spark, "payments", [(1, 99, Decimal("1.00"),
                                                                              dt.date(2023, 1, 1))]))
    got = sorted((r["table_name"], r["row_id"], r["rule"], r["column_name"])
                 for r in constraints.snapshot_violations(broken).collect())
    assert got == [("payments", 1, "duplicate_key", "id"), ("payments", 1, "orphan", "subscriber_id")]
    assert constraints.snapshot_violations(dict(t)).count() == 0


def test_publish_round_trip_and_schema_change(spark, t):
    root = tempfile.mkdtemp(prefix="snapshots-")
    first = publish(spark, {n: t[n] for n in ("subscribers", "movies")}, root=root)
    reopened = Snapshot.open(spark, first.root)
    assert sorted(map(tuple, reopened.business("subscribers").collect())) == sorted(
        map(tuple, t["subscribers"].collect()))
    widened = add_column(reopened, "movies", "age_rating", T.StringType())
    movies = widened.table("movies")
    assert "age_rating" in movies.columns and movies.where(F.col("age_rating").isNotNull()).count() == 0
    assert movies.count() == 4
    appended = publish(spark, {}, base=widened, appended={"subscribers": t["subscribers"].limit(1)}, root=root)
    assert appended.table("subscribers").count() == 6
    assert reopened.table("subscribers").count() == 5


def test_unpublished_snapshot_is_refused(spark, t):
    root = tempfile.mkdtemp(prefix="snapshots-")
    os.makedirs(os.path.join(root, "half", "_manifest"))
    with pytest.raises(RuntimeError):
        Snapshot.open(spark, os.path.join(root, "half"))


def test_strict_scan_fails_on_type_mismatch(spark, t):
    root = tempfile.mkdtemp(prefix="tables-")
    t["subscribers"].withColumn("balance", F.col("balance").cast("double")).write.parquet(
        os.path.join(root, "subscribers.parquet"))
    with pytest.raises(TypeError):
        Snapshot.open(spark, root).scan("subscribers")


def test_deleting_a_referenced_subscriber_is_refused(spark):
    from subledger.plans.changes import delete_subscribers_where
    from subledger.plans.common import open_snapshot

    root = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    with pytest.raises(changes.ConstraintViolation):
        delete_subscribers_where(spark, root, F.col("id") == 1)
    before = open_snapshot(spark, root).table("subscribers").count()
    assert delete_subscribers_where(spark, root, F.col("id") == -1).count() == before


def test_failed_publish_leaves_no_visible_snapshot(spark, t):
    from subledger.sources.snapshots import latest_snapshot

    root = tempfile.mkdtemp(prefix="snapshots-")
    first = publish(spark, {"subscribers": t["subscribers"]}, root=root)
    broken = t["subscribers"].withColumn("balance", F.col("balance") * Decimal("1000000000"))
    with pytest.raises(Exception):
        publish(spark, {"movies": t["movies"], "subscribers": changes.update_where(
            t["subscribers"], F.lit(True), {"balance": broken["balance"]})}, base=first, root=root)
    assert latest_snapshot(spark, root).root == first.root
    assert first.table("subscribers").count() == 5


def test_insert_numbers_rows_and_refuses_missing_values(spark):
    from subledger.operators import changes

    # Made-up subscribers.
    table = changes.conform(changes.literal_rows(
        spark, [{"id": 7, "name": "Ann", "address": "Kyiv", "phone": "+380 1"}], "subscribers"), "subscribers")
    rows = [{"name": "Bob", "address": "Lviv", "phone": "+380 2"}]
    grown = changes.insert_rows(table, changes.literal_rows(spark, rows, "subscribers"), "subscribers")
    assert sorted((r["id"], r["name"]) for r in grown.collect()) == [(7, "Ann"), (8, "Bob")]
    with pytest.raises(changes.ConstraintViolation, match="name missing"):
        changes.insert_rows(table, changes.literal_rows(spark, [{"address": "Lviv", "phone": "+380 3"}], "subscribers"), "subscribers")
