"""Jobs over whole tables: month-end close, account history, billing audit and pseudonyms, on made-up rows."""

import datetime as dt
import hashlib
import hmac

from pyspark.sql import functions as F

from subledger.operators import joins, ledger
from subledger.operators.constraints import orphan_violations
from subledger.operators.pseudonyms import keyed_hash
from subledger.plans import billing, changes, closing, ingest, reports, screening, snapshots, streams
from subledger.schema import SPECS
from subledger.session import new_run_id
from subledger.sources.snapshots import latest_snapshot
from subledger.streaming.ledger import BATCH, stream_folders
from tests.fixtures import D, M, frame, ids, store

AT = dt.datetime(2023, 9, 1, 12, tzinfo=dt.timezone.utc)


def test_close_equals_its_three_jobs(spark, root):
    batch = [(None, 2, M("500.00"), D("2023-08-30"), AT), (None, 99, M("1.00"), D("2023-08-30"), AT), (None, 4, None, D("2023-08-30"), AT)]
    store(spark, root, "payment_batch", spark.createDataFrame(batch, SPECS["payment_batch"].struct()))
    report = {r["id"]: r for r in closing.month_end_close(spark, root, actor="clerk", at=AT).collect()}
    closed = latest_snapshot(spark)
    ingest.payment_ingest(spark, root, actor="clerk", at=AT)
    screening.suspend_flagged(spark, latest_snapshot(spark).root)
    billing.monthly_billing_run(spark, latest_snapshot(spark).root, month=9, year=2023)
    stepwise = latest_snapshot(spark)
    assert stepwise.root != closed.root
    for name in ("subscribers", "payment_quarantine"):
        assert sorted(map(str, closed.table(name).collect())) == sorted(map(str, stepwise.table(name).collect()))
    columns = ["id", "subscriber_id", "amount", "payment_date", "ucr"]
    both = [sorted(map(tuple, s.table("payments").select(*columns).collect())) for s in (closed, stepwise)]
    assert both[0] == both[1]
    assert (report[2]["entries_taken"], report[2]["amount_taken"], report[1]["entries_taken"]) == (1, M("500.00"), 0)
    assert {i: r["balance"] for i, r in report.items()} == {r["id"]: r["balance"] for r in stepwise.table("subscribers").collect()}


def test_account_history_ends_at_the_stored_balance(spark):
    rows = [(3, 1, M("5.00"), D("2023-01-02")), (1, 1, M("-2.00"), D("2023-01-02")), (9, 1, M("10.00"), D("2023-01-01")), (4, 77, M("1.00"), D("2023-01-01"))]
    got = {r["id"]: (r["balance_before"], r["balance_after"]) for r in ledger.account_history(frame(spark, "subscribers"), frame(spark, "payments", rows)).collect()}
    assert got == {9: (M("987.00"), M("997.00")), 1: (M("997.00"), M("995.00")), 3: (M("995.00"), M("1000.00")), 4: (None, None)}


def test_billing_audit(spark):
    july, august = D("2022-07-01"), D("2022-08-01")
    rows = [(1, 1, M("40.00"), july), (2, 1, M("49.99"), july), (3, 3, M("1.00"), july), (4, 4, M("0.00"), july), (5, 88, M("9.00"), july), (6, 1, M("9.00"), D("2022-07-02"))]
    payments = frame(spark, "payments", rows).withColumn("ucr", F.lit("billing_job"))
    tables = [frame(spark, n) for n in ("subscribers", "subscriptions", "services")]
    got = {tuple(r) for r in ledger.audit_billing(*tables, payments, july, august, "billing_job").collect()}
    # Subscriber 1 paid 89.99 for July in two entries, which is right; subscriber 2 owes a charge of zero.
    assert got == {(1, august, M("89.99"), None, 0, M("-89.99")), (2, july, M("0.00"), None, 0, M("0.00")), (2, august, M("0.00"), None, 0, M("0.00")),
                   (3, july, M("60.00"), M("1.00"), 1, M("-59.00")), (3, august, M("60.00"), None, 0, M("-60.00")), (4, july, None, M("0.00"), 1, M("0.00"))}


def test_billing_audit_sums_periods_before_they_expand_to_months(spark):
    first, last = D("2022-01-01"), D("2022-12-01")
    # Subscriber 1 has a very large share of all subscriptions, some of them equal; id 9 comes twice, and one start and one subscriber are missing.
    periods = [(i, 1, 1, D(f"2022-0{1 + i % 3}-15"), D("2022-05-31") if i % 2 else None) for i in range(60)]
    periods += [(90, 3, 2, D("2021-01-01"), D("2022-01-01")), (90, 3, 2, D("2021-01-01"), D("2022-01-01")), (91, 3, 1, None, None), (92, None, 1, first, None)]
    subscriptions = spark.createDataFrame(periods, "id long, subscriber_id long, service_id long, start_date date, end_date date")
    services = spark.createDataFrame([(1, M("2.50")), (2, None)], "id long, monthly_price decimal(10,2)")
    subscribers = spark.createDataFrame([(1,), (3,), (3,), (None,)], "id long")
    charges = [(9, 1, M("1.00"), first, "job"), (9, 1, M("1.00"), first, "job"), (10, 3, None, last, "job"), (11, None, M("7.00"), last, "job"), (12, 3, M("7.00"), None, "job")]
    payments = spark.createDataFrame(charges, "id long, subscriber_id long, amount decimal(10,2), payment_date date, ucr string")
    found = ledger.audit_billing(subscribers, subscriptions, services, payments, first, last, "job")

    expected = {(1, first, None, M("2.00"), 2, M("2.00"))}
    for day in (D(f"2022-{m:02}-01") for m in range(2, 13)):
        due = M("2.50") * sum(s <= day and (e is None or e >= day) for _, i, _, s, e in periods if i == 1)
        expected.add((1, day, due, None, 0, -due))
    got = [tuple(r) for r in found.collect()]
    assert set(got) == expected and len(got) == len(expected)
    # The rows that expand to months are dealt out before that, by their subscriber alone, and not again.
    plan = found._jdf.queryExecution().optimizedPlan().toString()
    assert plan.index("Generate explode") < plan.index("RepartitionByExpression [subscriber_id") < plan.index("Union")


def test_pseudonyms(spark, root):
    value = spark.createDataFrame([("Ä b",), (None,)], "v string").select(keyed_hash(F.col("v"), b"key").alias("h"))
    assert [r["h"] for r in value.collect()] == [hmac.new(b"key", "Ä b".encode(), hashlib.sha256).hexdigest(), None]
    same = [snapshots.pseudonymised_copy(spark, root, secret=s).orderBy("id").collect() for s in (b"one", b"one", b"two")]
    assert same[0] == same[1] and same[0][0]["name"] != same[2][0]["name"]
    assert [r["date_of_birth"] for r in same[0]] == [D("1990-01-01"), D("2005-01-01"), D("2005-01-01"), None, D("2004-01-01")]
    assert len({r["phone"] for r in same[0]}) == 5 and same[0][0]["balance"] == M("1000.00")
    assert latest_snapshot(spark) is None


def test_a_second_stream_run_reads_only_new_rows(spark, root):
    def totals(where, name=None):
        return {r["subscriber_id"]: r["entries"] for r in streams.payment_ledger_stream(spark, where, name).collect()}

    name = f"test-{new_run_id()}"
    first = totals(root, name)
    billing.monthly_billing_run(spark, root)
    billed = latest_snapshot(spark)
    second = totals(billed.root, name)
    charged = {r["subscriber_id"] for r in billed.table("payments").where("ucr = 'billing_job'").collect()}
    assert second == {s: first.get(s, 0) + (s in charged) for s in first.keys() | charged}
    sink = spark.read.parquet(stream_folders(spark, "payment_ledger", [], name)[0])
    last = sink.agg(F.max(BATCH)).first()[0]
    assert {r["subscriber_id"] for r in sink.where(F.col(BATCH) == last).collect()} == charged
    assert totals(billed.root, name) == second
    # Without a name, each snapshot has a stream of its own, which can be run again.
    assert totals(root) == first and totals(billed.root) == second and totals(root) == first


def test_service_popularity_counts_subscriptions(spark):
    got = {tuple(r)[:4] for r in joins.service_popularity(frame(spark, "subscriptions"), frame(spark, "services")).collect()}
    assert got == {(1, 2, 1, "Basic Internet"), (2, 2, 2, "Fibre"), (3, 1, 3, "Trial")}


def test_subscribers_come_in_order_of_name(spark, root):
    rows = [(i, name, "x", str(i), M("0.00"), None, False, None) for i, name in ((5, "b"), (4, "B"), (3, "b"), (2, "Ärger"), (1, "a"))]
    store(spark, root, "subscribers", frame(spark, "subscribers", rows))
    assert [r["id"] for r in reports.subscribers_by_name(spark, root).collect()] == [4, 1, 3, 5, 2]


def test_orphans(spark):
    orders = frame(spark, "movie_orders", [(1, 1, 1, D("2023-01-01"), M("1.00")), (2, 99, 98, D("2023-01-01"), M("1.00")), (3, None, 97, D("2023-01-01"), M("1.00"))])
    parents = {"subscriber_id": frame(spark, "subscribers"), "movie_id": frame(spark, "movies")}
    assert {tuple(r) for r in orphan_violations(orders, parents, ["id"]).collect()} == {(2, "subscriber_id"), (2, "movie_id"), (3, "movie_id")}


def test_emptying_tables(spark, root):
    store(spark, root, "movie_orders", frame(spark, "movie_orders", []))
    got = {r[0]: tuple(r[1:]) for r in changes.delete_all_rows(spark, root).collect()}
    assert got == {"subscribers": (False, 5, 4), "movies": (True, 0, 0)}
    after = latest_snapshot(spark)
    assert after.table("movies").count() == 0 and len(ids(after.table("subscribers"))) == 5


def test_services_from_packages_are_refused_when_the_id_is_taken(spark, root):
    before = latest_snapshot(spark)
    store(spark, root, "services", frame(spark, "services", [(8, "Taken", None, M("1.00"))]))
    assert [r["id"] for r in changes.insert_services_from_packages(spark, root).collect()] == [8]
    assert latest_snapshot(spark) is before is None
    store(spark, root, "services", frame(spark, "services"))
    changes.insert_services_from_packages(spark, root, actor="shop")
    assert ids(latest_snapshot(spark).table("services")) == [1, 2, 3, 4, 8]
