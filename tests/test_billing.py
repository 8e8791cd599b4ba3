"""Billing on the edge fixture, plus the properties a billing run must keep."""

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from subledger.operators import billing
from tests.fixtures import frame, tables

AT = dt.datetime(2024, 1, 1, 12, 0, 0)


@pytest.fixture(scope="module")
def t(spark):
    return tables(spark)


def charges(df):
    return {r["subscriber_id"]: r["amount"] for r in df.collect()}


def test_july_charges_include_zero_and_suspended(t):
    got = charges(billing.monthly_charges(t["subscriptions"], t["services"], 7, 2022))
    assert got == {1: Decimal("89.99"), 2: Decimal("0.00"), 3: Decimal("60.00")}


def test_open_ended_subscription_is_active(t, spark):
    # A made-up subscription without an end date.
    rows = [(9, 4, 1, None, dt.date(2022, 1, 1), None)]
    subs = frame(spark, "subscriptions", rows)
    assert charges(billing.monthly_charges(subs, t["services"], 7, 2022)) == {4: Decimal("29.99")}


def test_month_outside_one_to_twelve_fails(t):
    with pytest.raises(ValueError):
        billing.monthly_charges(t["subscriptions"], t["services"], 13, 2022)


def test_bill_all_balances_and_ledger_agree(t):
    run = billing.bill(t["subscribers"], t["subscriptions"], t["services"], t["payments"], 7, 2022, "job", AT)
    before = {r["id"]: r["balance"] for r in t["subscribers"].collect()}
    after = {r["id"]: r["balance"] for r in run.subscribers.collect()}
    ledger = run.ledger_rows.collect()
    assert sum(after.values()) - sum(before.values()) == sum(r["amount"] for r in ledger)
    assert sorted(r["id"] for r in ledger) == [6, 7, 8]
    assert {r["payment_date"] for r in ledger} == {dt.date(2022, 7, 1)}
    assert {r["ucr"] for r in ledger} == {"job"}
    report = {r["id"]: (r["balance"], r["charge"]) for r in run.report().collect()}
    assert report[4] == (Decimal("-5.00"), None)
    assert report[1] == (Decimal("1089.99"), Decimal("89.99"))


def test_bill_one_equals_bill_all_for_that_subscriber(t):
    everyone = billing.bill(t["subscribers"], t["subscriptions"], t["services"], t["payments"], 7, 2022, "j", AT)
    one = billing.bill(t["subscribers"], t["subscriptions"], t["services"], t["payments"], 7, 2022, "j", AT,
                       subscriber_id=3)
    assert one.report().collect() == everyone.report().where(F.col("id") == 3).collect()
    assert billing.bill(t["subscribers"], t["subscriptions"], t["services"], t["payments"], 7, 2022, "j", AT,
                        subscriber_id=99).report().count() == 0


def test_overflowing_balance_fails_the_job(t, spark):
    # A made-up subscriber whose balance is at the DECIMAL(10,2) limit.
    rows = [(1, "Rich", "x", "+1", Decimal("99999999.99"), None, False, None)]
    subscribers = frame(spark, "subscribers", rows)
    run = billing.bill(subscribers, t["subscriptions"], t["services"], t["payments"], 7, 2022, "j", AT)
    with pytest.raises(Exception):
        run.subscribers.collect()


def test_restart_guard_is_idempotent(t):
    first = billing.resume_billing(t["subscribers"], t["subscriptions"], t["services"], t["payments"], 7, 2022, "j", AT)
    assert first.charges.count() == 3
    ledger = t["payments"].unionByName(first.ledger_rows.select(*t["payments"].columns))
    again = billing.resume_billing(first.subscribers, t["subscriptions"], t["services"], ledger, 7, 2022, "j", AT)
    assert again.charges.count() == 0


def test_backfill_equals_twelve_monthly_runs(t):
    year = billing.backfill_year(t["subscribers"], t["subscriptions"], t["services"], t["payments"], 2022, "j", AT)
    subscribers, payments = t["subscribers"], t["payments"]
    for month in range(1, 13):
        run = billing.bill(subscribers, t["subscriptions"], t["services"], payments, month, 2022, "j", AT)
        subscribers = run.subscribers
        payments = payments.unionByName(run.ledger_rows.select(*payments.columns))
    assert sorted(map(tuple, year.subscribers.select("id", "balance").collect())) == sorted(
        map(tuple, subscribers.select("id", "balance").collect()))
    assert year.ledger_rows.count() == payments.count() - t["payments"].count()
    report = {r["id"]: r for r in billing.year_report(year.subscribers, year.charges).collect()}
    assert report[1]["months_billed"] == 12 and report[5]["months_billed"] == 0


def test_revenue_by_service_sums_to_monthly_charges(t):
    revenue = billing.revenue_by_service(t["subscriptions"], t["services"], 2022)
    for month in range(1, 13):
        day = dt.date(2022, month, 1)
        total = sum(r["revenue"] for r in revenue.where(F.col("month") == F.lit(day)).collect())
        expected = sum(charges(billing.monthly_charges(t["subscriptions"], t["services"], month, 2022)).values())
        assert total == expected


def test_absent_subscribers_are_not_billed(spark):
    import datetime as dt

    from subledger.operators import billing

    # Made-up rows: subscriber 2 has a subscription but no account.
    day = dt.date(2022, 1, 1)
    subscribers = spark.createDataFrame([(1, 5)], "id long, balance long").selectExpr("id", "CAST(balance AS DECIMAL(10,2)) balance")
    subscriptions = spark.createDataFrame([(1, 1, 9, day, day), (2, 2, 9, day, day)],
                                          "id long, subscriber_id long, service_id long, start_date date, end_date date")
    services = spark.createDataFrame([(9, 3)], "id long, p long").selectExpr("id", "CAST(p AS DECIMAL(10,2)) monthly_price")
    payments = spark.createDataFrame([], "id long, subscriber_id long, amount decimal(10,2), payment_date date")
    at = dt.datetime(2022, 1, 2, tzinfo=dt.timezone.utc)
    run = billing.bill(subscribers, subscriptions, services, payments, 1, 2022, "test", at)
    assert [r["subscriber_id"] for r in run.ledger_rows.collect()] == [1]


def test_job_clock_is_right_in_any_time_zone(monkeypatch, spark):
    import datetime as dt
    import time

    from pyspark.sql import functions as F

    from subledger.operators.audit import job_clock

    monkeypatch.setenv("TZ", "America/New_York")
    time.tzset()
    try:
        stamped = spark.range(1).select(F.lit(job_clock()).cast("timestamp").cast("double")).first()[0]
        assert abs(stamped - dt.datetime.now(dt.timezone.utc).timestamp()) < 60
    finally:
        monkeypatch.undo()
        time.tzset()
