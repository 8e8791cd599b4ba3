"""Ledger checks and corrections, cascading deletes and snapshot comparison on hand-made tables. All rows are made up."""

import datetime as dt
import random
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from subledger.operators import audit, changes, ledger
from subledger.operators.billing import monthly_charges
from subledger.plans import analytics, billing
from subledger.plans import changes as change_jobs
from subledger.plans import ingest as ingest_jobs
from subledger.plans import ledger as ledger_jobs
from subledger.plans.snapshots import compare_snapshots
from subledger.schema import OPERATIONAL_TABLES, SPECS
from subledger.sources.snapshots import Snapshot, add_column, latest_snapshot, publish, rewrite_touched
from tests.fixtures import D, M, frame, ids, store


def test_small_changes_leave_other_files_in_place(spark, root):
    before = Snapshot.open(spark, root)
    jobs = [("subscribers", lambda: change_jobs.credit_balance(spark, root, subscriber_id=3)),
            ("payments", lambda: change_jobs.stamp_updated_payments(spark, root, subscriber_id=2, actor="clerk")),
            ("subscribers", lambda: billing.bill_one_subscriber(spark, root, subscriber_id=1, month=7, year=2022))]
    for name, job in jobs:
        job()
        after = latest_snapshot(spark)
        assert len(before.files(name) & after.files(name)) == len(before.files(name)) - 1
        assert after.table(name).count() == before.table(name).count()
        for other in {"subscribers", "movies", "subscriptions"} - {name}:
            assert after.path(other) == before.path(other)
    balances = {r["id"]: r["balance"] for r in latest_snapshot(spark).table("subscribers").collect()}
    assert balances[1] == M("1089.99")  # subscriptions 1 and 2 are in force on 1 July
    assert balances[3] == M("60.00")


def test_nothing_touched_changes_nothing(spark, root):
    snap = Snapshot.open(spark, root)
    change = rewrite_touched(snap, "subscribers", lambda rows: rows.where("id = 99"), lambda rows: rows.where("false"))
    assert change.rows is None and change.kept == snap.path("subscribers")
    published = publish(spark, {}, base=snap, rewritten={"subscribers": change})
    assert published.files("subscribers") == snap.files("subscribers")


def test_cascading_delete(spark, root):
    report = {r[0]: tuple(r[1:]) for r in change_jobs.delete_subscribers_cascade(spark, root, F.col("balance") == M("60.00")).collect()}
    assert report == {"subscribers": (1, 4), "subscriptions": (1, 4), "movie_orders": (2, 3), "payments": (2, 3)}
    after = latest_snapshot(spark)
    assert ids(after.table("payments")) == [1, 2, 5] and ids(after.table("subscribers")) == [1, 2, 4, 5]
    again = change_jobs.delete_subscribers_cascade(spark, after.root, F.col("balance") == M("60.00")).collect()
    assert {r["deleted_rows"] for r in again} == {0} and len(again) == 4


def test_deleting_subscribers_keeps_added_columns(spark, root):
    for name in ("subscriptions", "movie_orders", "payments"):
        store(spark, root, name, frame(spark, name, []))
    from pyspark.sql.types import StringType

    wide = add_column(Snapshot.open(spark, root), "subscribers", "tier", StringType())
    change_jobs.delete_subscribers_where(spark, wide.root, F.col("id") == 5)
    after = latest_snapshot(spark).table("subscribers")
    assert "tier" in after.columns and ids(after) == [1, 2, 3, 4]


def test_snapshot_comparison(spark, root):
    old = Snapshot.open(spark, root)
    subscribers = changes.update_where(old.table("subscribers"), F.col("id") == 4, {"date_of_birth": F.lit(D("1999-01-01"))})
    new = publish(spark, {"subscribers": subscribers.where("id <> 5"), "payments": frame(spark, "payments", [(9, 1, M("1.00"), D("2023-01-01"))])}, base=old)
    found = {r[0]: tuple(r[1:]) for r in compare_snapshots(old, new).collect()}
    assert found["subscribers"] == (0, 1, 1, 3) and found["payments"] == (1, 5, 0, 0)
    assert found["movies"] == (0, 0, 0, 4) and set(found) == set(OPERATIONAL_TABLES)
    written = {(r["table_name"], r["id"], r["change"]) for r in latest_snapshot(spark).table("row_changes").collect()}
    assert ("subscribers", 4, "changed") in written and ("subscribers", 5, "removed") in written and len(written) == 8
    back = {r[0]: tuple(r[1:]) for r in compare_snapshots(new, old).collect()}
    assert back["subscribers"] == (1, 0, 1, 3) and back["payments"] == (5, 1, 0, 0)
    assert all(tuple(r[1:4]) == (0, 0, 0) for r in compare_snapshots(old, old).collect())


def test_a_new_empty_column_changes_no_row(spark, root):
    from pyspark.sql.types import StringType

    old = Snapshot.open(spark, root)
    found = {r[0]: tuple(r[1:]) for r in compare_snapshots(old, add_column(old, "movies", "rating", StringType())).collect()}
    assert found["movies"] == (0, 0, 0, 4)


def test_reconciliation_starts_after_each_snapshot_day(spark):
    balances = spark.createDataFrame([(1, D("2023-06-01"), M("900.00")), (2, D("2023-05-30"), M("990.01")), (77, D("2023-01-01"), M("1.00"))],
                                     SPECS["balance_snapshot"].struct())
    payments = frame(spark, "payments", [(1, 1, M("50.00"), D("2023-06-01")), (2, 1, M("-10.00"), D("2023-06-02")),
                                         (3, 1, M("110.00"), D("2024-01-01")), (4, 2, M("10.00"), D("2023-05-31")), (5, 2, M("10.00"), D("2022-01-01"))])
    got = {r["id"]: r for r in ledger.reconcile(frame(spark, "subscribers"), balances, payments).collect()}
    assert (got[1]["ledger_total"], got[1]["expected_balance"], got[1]["drift"], got[1]["drifted"]) == (M("100.00"), M("1000.00"), 0, False)
    assert (got[2]["ledger_total"], got[2]["drift"], got[2]["drifted"]) == (M("10.00"), 0, False)
    assert got[3]["taken_on"] is None and got[3]["ledger_total"] is None and got[3]["drifted"] is None and got[3]["balance"] == M("60.00")
    assert sorted(got) == [1, 2, 3, 4, 5]


def test_reversal_of_repeated_charges(spark, root):
    day = D("2022-07-01")
    rows = [(i, s, M(a), day) for i, s, a in ((1, 1, "10.00"), (2, 1, "10.00"), (3, 1, "10.00"), (4, 1, "11.00"), (5, 2, "-5.00"),
                                              (6, 2, "-5.00"), (7, 3, "0.00"), (8, 99, "1.00"), (9, 99, "1.00"))]
    payments = frame(spark, "payments", [*rows, (10, 4, M("10.00"), day), (11, 4, M("10.00"), day)])
    store(spark, root, "payments", payments.withColumn("ucr", F.when(F.col("id") < 10, "billing_job").otherwise("Billing_job")))
    got = {r[0]: tuple(r[1:]) for r in ledger_jobs.reverse_repeated_charges(spark, root).collect()}
    assert got == {1: (2, M("20.00"), M("980.00")), 2: (1, M("-5.00"), M("1005.01")), 99: (1, M("1.00"), None)}
    after = latest_snapshot(spark)
    assert ids(after.table("payments")) == [1, 4, 5, 7, 8, 10, 11]
    assert analytics.duplicate_billing_charges(spark, after.root).count() == 0
    assert ledger_jobs.reverse_repeated_charges(spark, after.root).count() == 0
    assert latest_snapshot(spark).root == after.root


def test_customer_periods_equal_a_day_by_day_count(spark):
    draw, start, rows = random.Random(5), D("2023-01-01"), []
    for i in range(300):
        begin = start + dt.timedelta(draw.randrange(120))
        rows.append((i, draw.randrange(12), 1, None, begin, begin + dt.timedelta(draw.randrange(-2, 9))))
    got = {tuple(r) for r in ledger.customer_periods(frame(spark, "subscriptions", rows)).collect()}
    want = set()
    for subscriber in {r[1] for r in rows}:
        mine = [(r[4], r[5]) for r in rows if r[1] == subscriber and r[5] >= r[4]]
        days = sorted({b + dt.timedelta(k) for b, e in mine for k in range((e - b).days + 1)})
        first = None
        for i, day in enumerate(days):
            first = first or day
            if i + 1 == len(days) or days[i + 1] > day + dt.timedelta(1):
                want.add((subscriber, first, day, (day - first).days + 1, sum(first <= b <= day for b, _ in mine)))
                first = None
    assert got == want


def test_audit_activity_counts_months_in_utc(spark):
    at = dt.datetime.fromisoformat
    late, next_day = at("2023-01-31T23:30:00+00:00"), at("2023-02-01T00:30:00+00:00")
    rows = [("ann", late, "ann", late), ("ann", late, "bob", next_day), (None, late, "bob", None), ("ann", None, "ann", next_day)]
    stamped = spark.createDataFrame(rows, "ucr string, dcr timestamp, ulc string, dlc timestamp")
    zone = spark.conf.get("spark.sql.session.timeZone")
    try:
        for name in ("UTC", "Asia/Tokyo", "America/New_York"):
            spark.conf.set("spark.sql.session.timeZone", name)
            got = {tuple(r) for r in audit.activity(stamped, "movies").collect()}
            assert got == {("movies", "ann", D("2023-01-01"), 2, 0), ("movies", "bob", D("2023-02-01"), 0, 1), ("movies", "ann", D("2023-02-01"), 0, 1)}
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)


def test_preview_equals_the_run_that_follows(spark, root):
    preview = {tuple(r) for r in billing.billing_preview_next_month(spark, root, D("2022-12-31")).collect()}
    billing.monthly_billing_run(spark, root, month=1, year=2023)
    written = latest_snapshot(spark).table("payments").where("ucr = 'billing_job'").select("subscriber_id", "amount", "payment_date")
    assert {tuple(r) for r in written.collect()} == preview and preview
    assert monthly_charges(frame(spark, "subscriptions"), frame(spark, "services"), 1, 2023).count() == len(preview)


def test_payment_ingest(spark, root):
    at = dt.datetime(2023, 9, 1, 12, tzinfo=dt.timezone.utc)
    day = D("2023-08-01")
    batch = [(None, 1, None, day, at), (None, 1, M("0.00"), day, at), (None, 1, None, day, at), (5, 1, M("1.00"), day, at),
             (70, 1, M("1.00"), day, at), (70, 1, M("2.00"), day, at), (80, 99, M("1.00"), day, at), (None, None, M("1.00"), day, at),
             (90, 2, M("-1.00"), day, at)]
    store(spark, root, "payment_batch", spark.createDataFrame(batch, SPECS["payment_batch"].struct()))
    got = ingest_jobs.payment_ingest(spark, root, actor="clerk", at=at).collect()
    assert sorted((r["id"] or 0, r["reject_reason"] or "") for r in got) == [
        (0, "null_required"), (5, "duplicate_key"), (70, "duplicate_key"), (70, "duplicate_key"), (80, "orphan"), (90, ""), (91, ""), (92, "")]
    after = latest_snapshot(spark)
    new = after.table("payments").where("ucr = 'clerk' AND ulc = 'clerk' AND dcr = dlc")
    assert ids(new) == [90, 91, 92] and after.table("payments").count() == 8
    assert after.table("payment_quarantine").count() == 5


def test_catalogue_ingest(spark, root):
    at = dt.datetime(2023, 9, 1, 12, tzinfo=dt.timezone.utc)
    offers = [(False, None, 3, "New", None, None, at), (False, None, 3, "New", None, None, at), (True, 1, None, "Extra", "x", M("5.00"), at),
              (True, 1, 2, "Taken", None, M("5.00"), at), (False, 9, None, None, None, M("5.00"), at), (False, 9, None, "Nine", None, M("5.00"), at)]
    store(spark, root, "offer_batch", spark.createDataFrame(offers, SPECS["offer_batch"].struct()))
    movies = [(None, "Film", None, None, None, at), (4, "Film", "drama", None, M("1.00"), at)]
    store(spark, root, "movie_batch", spark.createDataFrame(movies, SPECS["movie_batch"].struct()))
    got = {(r["table_name"], r["id"], r["name"], r["price"], r["reject_reason"]) for r in ingest_jobs.catalogue_ingest(spark, root, actor="shop", at=at).collect()}
    assert got == {("services", 10, "New", M("0.00"), None), ("packages", 4, "Extra", M("5.00"), None), ("packages", 2, "Taken", M("5.00"), "duplicate_key"),
                   ("services", 9, None, M("5.00"), "null_required"), ("services", 9, "Nine", M("5.00"), "duplicate_key"),
                   ("movies", 5, "Film", M("0.00"), None), ("movies", 4, "Film", M("1.00"), "duplicate_key")}
    after = latest_snapshot(spark)
    assert ids(after.table("services")) == [1, 2, 3, 4, 10] and ids(after.table("packages")) == [1, 2, 3, 4] and ids(after.table("movies")) == [1, 2, 3, 4, 5]
    assert after.table("services").where("id = 10").first()["created_by"] == "shop"
    assert after.table("offer_quarantine").count() == 3 and after.table("movie_quarantine").first()["price"] == M("1.00")
    store(spark, root, "offer_batch", spark.createDataFrame(offers[4:5], SPECS["offer_batch"].struct()))
    with pytest.raises(changes.ConstraintViolation):
        ingest_jobs.catalogue_ingest(spark, root, on_error="raise")
    assert latest_snapshot(spark).root == after.root


def test_catalogue_inserts(spark, root):
    rows = change_jobs.insert_catalogue_rows(spark, root, services=({"name": "A"}, {"id": 50, "name": "B", "monthly_price": Decimal("1.50")}))
    got = {(r["table_name"], r["id"], r["name"], r["monthly_price"], r["created_by"]) for r in rows.where("created_by IS NOT NULL").collect()}
    assert got == {("services", 51, "A", M("0.00"), "catalogue_admin"), ("services", 50, "B", M("1.50"), "catalogue_admin"),
                   ("packages", 4, "Premium TV", M("49.99"), "catalogue_admin")}
    before = latest_snapshot(spark).root
    for bad in ({"id": 1, "name": "A"}, {"description": "no name"}):
        with pytest.raises(changes.ConstraintViolation):
            change_jobs.insert_catalogue_rows(spark, root, packages=(bad,))
    assert latest_snapshot(spark).root == before


def test_inserted_services_take_stamps(spark):
    at = dt.datetime(2023, 9, 1, tzinfo=dt.timezone.utc)
    services = frame(spark, "services")
    new = changes.literal_rows(spark, [{"name": "Late"}], "services")
    plain, stamped = changes.insert_rows(services, new, "services"), changes.insert_rows(services, new, "services", "ann", at)
    assert plain.columns == services.columns and plain.where("id = 5").first()["created_by"] is None
    assert stamped.where("id = 5").first()["modified_by"] == "ann"
