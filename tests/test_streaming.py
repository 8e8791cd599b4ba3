"""Streaming aggregates: a restarted stream over growing input gives the batch answer, ids once."""

import datetime as dt
import os
import tempfile
from decimal import Decimal

from pyspark.sql import functions as F

from subledger.streaming import ledger


def test_ledger_stream_survives_restart_and_redelivery(spark):
    folder = tempfile.mkdtemp(prefix="ledger-")
    source, sink, checkpoint = (os.path.join(folder, p) for p in ("in", "sink", "ckpt"))
    schema = "id long, subscriber_id long, amount decimal(10,2), payment_date date, ucr string, " \
             "dcr timestamp, ulc string, dlc timestamp"
    # Made-up ledger entries.
    first = [(1, 1, Decimal("10.00"), dt.date(2023, 1, 1), None, None, None, None),
             (2, 1, Decimal("-2.00"), dt.date(2023, 3, 1), None, None, None, None),
             (3, 2, Decimal("0.00"), dt.date(2022, 1, 1), None, None, None, None)]
    # A late entry, an equal entry with a new id, and a redelivered id.
    second = [(4, 1, Decimal("5.00"), dt.date(2022, 12, 1), None, None, None, None),
              (5, 1, Decimal("5.00"), dt.date(2022, 12, 1), None, None, None, None),
              (1, 1, Decimal("10.00"), dt.date(2023, 1, 1), None, None, None, None)]
    spark.createDataFrame(first, schema).write.parquet(os.path.join(source, "part=1"))
    out = ledger.payment_ledger_stream(spark, [source], sink, checkpoint)
    assert {r["subscriber_id"]: r["entries"] for r in out.collect()} == {1: 2, 2: 1}
    spark.createDataFrame(second, schema).write.parquet(os.path.join(source, "part=2"))
    out = ledger.payment_ledger_stream(spark, [source], sink, checkpoint)
    got = {r["subscriber_id"]: (r["last_payment_date"], r["total_paid"], r["entries"]) for r in out.collect()}
    assert got == {1: (dt.date(2023, 3, 1), Decimal("18.00"), 4), 2: (dt.date(2022, 1, 1), Decimal("0.00"), 1)}


def test_latest_rows_are_ranked_only_among_several_batches(spark, tmp_path):
    sink = str(tmp_path / "sink")

    def emit(rows, batch):
        spark.createDataFrame(rows, "subscriber_id long, entries long").write.parquet(f"{sink}/{ledger.BATCH}={batch}")
        return ledger.latest_rows(spark, sink, ["subscriber_id"])

    plan = lambda found: found._jdf.queryExecution().executedPlan().toString()
    one = emit([(1, 2), (2, 5), (None, 1)], 9)
    assert one.columns == ["subscriber_id", "entries"] and "Exchange" not in plan(one)
    assert sorted(map(str, map(tuple, one.collect()))) == ["(1, 2)", "(2, 5)", "(None, 1)"]
    several = emit([(1, 3), (None, 4), (7, 1)], 10)
    assert several.columns == one.columns and "Exchange" in plan(several)
    assert sorted(map(str, map(tuple, several.collect()))) == ["(1, 3)", "(2, 5)", "(7, 1)", "(None, 4)"]


def test_order_revenue_stream_hot_share(spark):
    folder = tempfile.mkdtemp(prefix="orders-")
    source, sink, checkpoint = (os.path.join(folder, p) for p in ("in", "sink", "ckpt"))
    # Made-up orders.
    rows = [(1, 1, 5, dt.date(2023, 1, 1), Decimal("2.00")), (2, 2, 5, dt.date(2023, 1, 1), Decimal("3.00")),
            (3, 1, 6, dt.date(2023, 1, 2), Decimal("1.00"))]
    df = spark.createDataFrame(rows, "id long, subscriber_id long, movie_id long, order_date date, "
                                     "price decimal(10,2)")
    for c in ("ucr", "ulc"):
        df = df.withColumn(c, F.lit(None).cast("string"))
    for c in ("dcr", "dlc"):
        df = df.withColumn(c, F.lit(None).cast("timestamp"))
    df.write.parquet(source)
    out = {r["order_date"]: (r["orders"], r["revenue"], r["hot_share"])
           for r in ledger.order_revenue_stream(spark, [source], sink, checkpoint).collect()}
    assert out == {dt.date(2023, 1, 1): (2, Decimal("5.00"), 0.5), dt.date(2023, 1, 2): (1, Decimal("1.00"), 1.0)}
