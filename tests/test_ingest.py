"""Ingest pipelines: every distinct batch row gets one verdict, ids are fresh and distinct."""

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from subledger.operators import ingest, screening
from tests.fixtures import tables

AT = dt.datetime(2024, 1, 1, 12, 0, 0)
AS_OF = dt.date(2023, 9, 1)
RECEIVED = dt.datetime(2023, 8, 20, 10, 0, 0)


@pytest.fixture(scope="module")
def t(spark):
    return tables(spark)


def test_subscriber_ingest_reasons_and_ids(spark, t):
    # Made-up sign-ups: an underpaid existing id, a missing address, a taken id, a shared phone, a clean row twice.
    batch = spark.createDataFrame([
        (3, "Cy", "x", "+9001", None, None, None, None, RECEIVED),
        (None, "No Address", None, "+9002", None, None, None, None, RECEIVED),
        (1, "Taken", "x", "+9003", None, None, None, None, RECEIVED),
        (None, "P1", "x", "+9004", Decimal("5.00"), None, None, None, RECEIVED),
        (None, "P2", "x", "+9004", None, None, True, None, RECEIVED),
        (None, "Fine", "x", "+9005", None, None, None, None, RECEIVED),
        (None, "Fine", "x", "+9005", None, None, None, None, RECEIVED),
    ], "id long, name string, address string, phone string, balance decimal(10,2), last_payment_date date, "
       "suspended boolean, date_of_birth date, received_at timestamp")
    under = screening.underpaying_subscribers(t["subscriptions"], t["services"], t["packages"], t["payments"], AS_OF)
    result = ingest.ingest_subscribers(batch, t["subscribers"], under)
    got = {r["name"]: r for r in result.verdicts.collect()}
    assert len(got) == 6
    assert got["Cy"]["reject_reason"] == "underpaid"
    assert got["No Address"]["reject_reason"] == "null_required" and got["No Address"]["id"] is None
    assert got["Taken"]["reject_reason"] == "duplicate_key"
    assert got["P1"]["reject_reason"] == got["P2"]["reject_reason"] == "duplicate_phone"
    assert got["Fine"]["accepted"] and got["Fine"]["id"] == 6
    assert got["Fine"]["balance"] == Decimal("0.00") and got["Fine"]["suspended"] is False
    assert result.accepted.count() == 1


def test_movie_order_ingest(spark, t):
    # Made-up orders: a minor ordering the restricted genre, a missing subscriber, a reused id, unknown movie.
    batch = spark.createDataFrame([
        (None, 3, 3, dt.date(2023, 8, 1), None, RECEIVED),
        (None, None, 1, dt.date(2023, 8, 1), Decimal("1.00"), RECEIVED),
        (2, 1, 1, dt.date(2023, 8, 1), Decimal("1.00"), RECEIVED),
        (None, 1, 99, dt.date(2023, 8, 1), Decimal("1.00"), RECEIVED),
        (None, 2, 3, dt.date(2023, 8, 1), None, RECEIVED),
        (None, 2, 3, dt.date(2023, 8, 1), None, RECEIVED),
    ], "id long, subscriber_id long, movie_id long, order_date date, price decimal(10,2), received_at timestamp")
    result = ingest.ingest_movie_orders(batch, t["movie_orders"], t["subscribers"], t["movies"], AS_OF, "me", AT)
    rows = result.verdicts.collect()
    assert len(rows) == 5
    reasons = sorted(r["reject_reason"] or "" for r in rows)
    assert reasons == ["", "duplicate_key", "null_required", "orphan", "underage"]
    fine = [r for r in rows if r["accepted"]][0]
    assert fine["id"] == 6 and fine["price"] == Decimal("0.00")
    stamped = result.accepted.collect()
    assert [(r["ucr"], r["dcr"]) for r in stamped] == [("me", AT)]


def test_subscription_request_ingest(spark, t):
    # Made-up requests by name: a clean one, an unknown service, an arrears subscriber, missing dates, unknown person.
    requests = spark.createDataFrame([
        (1, 1, "Fibre", "tv", dt.date(2023, 9, 1), dt.date(2024, 9, 1), None, RECEIVED),
        (1, 1, "Fibre", "tv", dt.date(2023, 9, 1), dt.date(2024, 9, 1), None, RECEIVED),
        (2, 1, "fibre", None, dt.date(2023, 9, 1), dt.date(2024, 9, 1), None, RECEIVED),
        (3, 2, "Trial", None, dt.date(2023, 9, 1), dt.date(2024, 9, 1), None, RECEIVED),
        (4, 1, "Trial", None, None, dt.date(2024, 9, 1), 77, RECEIVED),
        (5, 42, "Trial", "Sport", dt.date(2023, 9, 1), dt.date(2024, 9, 1), None, RECEIVED),
    ], "request_id long, subscriber_id long, service_name string, package_name string, start_date date, "
       "end_date date, subscription_id long, received_at timestamp")
    subs = t["subscriptions"].withColumn("subscription_id", F.col("id") + 10)
    result = ingest.ingest_subscription_requests(requests, subs, t["subscribers"], t["services"], t["packages"],
                                                 t["payments"], AS_OF, "me", AT)
    got = {r["request_id"]: r for r in result.verdicts.collect()}
    assert got[1]["accepted"] and got[1]["package_id"] == 1 and got[1]["subscription_id"] == 78
    assert got[2]["reject_reason"] == "unknown_service" and got[2]["service_id"] is None
    assert got[3]["reject_reason"] == "arrears"
    assert got[4]["reject_reason"] == "null_required"
    assert got[5]["reject_reason"] == "orphan"
    appended = result.accepted.collect()
    assert [(r["id"], r["ucr"]) for r in appended] == [(6, "me")]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_ingest_jobs_cover_every_distinct_row_once(spark, scale):
    import os

    from subledger.plans import ingest as jobs
    from subledger.plans.common import open_snapshot

    root = os.path.join(os.environ["TEST_DATA_DIR"], scale)
    snap = open_snapshot(spark, root)

    verdicts = jobs.subscriber_ingest(spark, root)
    assert verdicts.count() == snap.table("subscriber_batch").distinct().count()
    accepted = verdicts.where("accepted")
    assert accepted.where(F.col("id").isNull() | F.col("reject_reason").isNotNull()).count() == 0
    assert accepted.select("id").distinct().count() == accepted.count()
    clash = accepted.join(snap.table("subscribers").select("id"), "id", "left_semi")
    assert clash.count() == 0

    orders = jobs.movie_order_ingest(spark, root)
    assert orders.count() == snap.table("order_batch").distinct().count()
    kept = orders.where("accepted")
    assert kept.select("id").distinct().count() == kept.count()
    assert kept.join(snap.table("movie_orders").select("id"), "id", "left_semi").count() == 0

    requests = jobs.subscription_request_ingest(spark, root)
    distinct_requests = snap.table("subscription_requests").select("request_id").distinct().count()
    assert requests.select("request_id").distinct().count() == distinct_requests
    good = requests.where("accepted")
    assert good.where(F.col("subscription_id").isNull()).count() == 0


def test_raise_mode_refuses_the_whole_batch(spark):
    import os

    from subledger.operators.changes import ConstraintViolation
    from subledger.plans import ingest as jobs

    root = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    with pytest.raises(ConstraintViolation):
        jobs.movie_order_ingest(spark, root, on_error="raise")
