"""Screening rules on the edge fixture."""

import datetime as dt
from decimal import Decimal

import pytest

from subledger.operators import screening
from tests.fixtures import tables

AS_OF = dt.date(2023, 9, 1)


@pytest.fixture(scope="module")
def t(spark):
    return tables(spark)


def test_payment_summary(t):
    got = {r["id"]: (r["last_payment_date"], r["total_paid"])
           for r in screening.payment_summary(t["subscribers"], t["payments"]).collect()}
    assert got[5] == (None, Decimal("0.00"))
    assert got[3] == (dt.date(2023, 8, 1), Decimal("200.00"))


def test_underpayment_uses_pairing_arithmetic(t):
    flagged = screening.underpaying_subscribers(t["subscriptions"], t["services"], t["packages"], t["payments"],
                                                AS_OF).collect()
    assert [r["subscriber_id"] for r in flagged] == [3]
    assert flagged[0]["due"] == Decimal("140.00") and flagged[0]["paid"] == Decimal("200.00")


def test_screen_underpayment_marks_batch_rows(t, spark):
    # Made-up sign-ups.
    batch = spark.createDataFrame(
        [(3, "Cy", "+44555", dt.datetime(2023, 8, 1)), (None, "New", "+1", dt.datetime(2023, 8, 1)),
         (1, "Ada", "+1555", dt.datetime(2023, 8, 1))],
        "id long, name string, phone string, received_at timestamp")
    flagged = screening.underpaying_subscribers(t["subscriptions"], t["services"], t["packages"], t["payments"],
                                                AS_OF)
    got = {r["name"]: r["reject_reason"] for r in screening.screen_underpayment(batch, flagged).collect()}
    assert got == {"Cy": "underpaid", "New": None, "Ada": None}


def test_arrears_boundaries(t, spark):
    requests = spark.createDataFrame([(i, i) for i in (1, 2, 4, 5)] + [(9, None)],
                                     "request_id long, subscriber_id long")
    got = {r["request_id"]: r["reject_reason"]
           for r in screening.screen_arrears(requests, t["payments"], AS_OF).collect()}
    assert got == {1: None, 2: "arrears", 4: None, 5: None, 9: None}


def test_age_rule(t, spark):
    orders = t["movie_orders"].withColumn("received_at", t["movie_orders"]["order_date"].cast("timestamp"))
    got = {r["id"]: (r["age"], r["reject_reason"])
           for r in screening.screen_age(orders, t["subscribers"], t["movies"], AS_OF).collect()}
    assert got[3] == (17, "underage")
    assert got[4] == (18, None)
    assert got[5] == (None, None)


def test_leap_day_birthday(spark):
    from pyspark.sql import functions as F

    from subledger.functions.dates import completed_years

    df = spark.createDataFrame([(dt.date(2004, 2, 29),)], "b date")
    assert df.select(completed_years(F.col("b"), dt.date(2022, 2, 28))).first()[0] == 17
    assert df.select(completed_years(F.col("b"), dt.date(2022, 3, 1))).first()[0] == 18


def test_suspend_never_unsuspends(t):
    flagged = screening.flagged_subscribers(t["subscriptions"], t["services"], t["packages"], t["payments"], AS_OF)
    got = {r["id"]: (r["suspended"], r["newly_suspended"])
           for r in screening.suspend(t["subscribers"], flagged).collect()}
    assert got[3] == (True, False)
    assert got[2] == (True, True)
    assert got[1] == (False, False)
    assert got[4] == (False, False)


def test_months_before_clamps_to_month_end():
    from subledger.functions.dates import months_before

    assert months_before(dt.date(2021, 5, 31), 3) == dt.date(2021, 2, 28)
    assert months_before(dt.date(2023, 9, 1), 3) == dt.date(2023, 6, 1)


def test_key_restriction_keeps_the_same_rows_however_it_is_joined(t, spark):
    keys = spark.createDataFrame([(1,), (3,)], "subscriber_id long")
    assert screening.only_keys(t["payments"], "subscriber_id", keys).count() == 3
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        assert screening.only_keys(t["payments"], "subscriber_id", keys).count() == 3
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


def test_arrears_aging_buckets(t):
    got = {r["bucket"]: (r["subscribers"], r["total_balance"], r["suspended"])
           for r in screening.arrears_aging(t["subscribers"], t["payments"], AS_OF).collect()}
    # Last payments: 1 and 2 are 92 and 93 days old, 3 is 31 days old, 4 is 608 days old, 5 never paid.
    assert got == {"91-180": (2, Decimal("2000.01"), 0), "31-60": (1, Decimal("60.00"), 1),
                   "181+": (1, Decimal("-5.00"), 0), "never": (1, Decimal("59.99"), 0)}
