"""Jobs chained through published snapshots."""

import os
import tempfile

from subledger.plans import billing
from subledger.session import SNAPSHOT_DIR_CONF
from subledger.sources.snapshots import Snapshot, latest_snapshot


def test_billing_then_restart_guard_charges_nobody(spark):
    root = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    folder = tempfile.mkdtemp(prefix="chain-")
    spark.conf.set(SNAPSHOT_DIR_CONF, folder)
    try:
        report = billing.monthly_billing_run(spark, root)
        charged = report.where("charge IS NOT NULL").count()
        after_run = latest_snapshot(spark)
        assert after_run is not None
        assert after_run.table("payments").count() == Snapshot.open(spark, root).table("payments").count() + charged
        assert billing.billing_restart_guard(spark, after_run.root).count() == 0
        after_guard = latest_snapshot(spark)
        assert after_guard.root == after_run.root  # nothing was due, so nothing was published
        assert after_guard.table("payments").count() == after_run.table("payments").count()
    finally:
        spark.conf.unset(SNAPSHOT_DIR_CONF)


def test_ledger_stream_reads_an_appended_ledger(spark):
    from subledger.plans import streams
    from subledger.plans.screening import payment_summary

    root = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    folder = tempfile.mkdtemp(prefix="chain-")
    spark.conf.set(SNAPSHOT_DIR_CONF, folder)
    try:
        billing.monthly_billing_run(spark, root)
        snapshot = latest_snapshot(spark)
        assert len(snapshot.path("payments")) == 2
        streamed = {r["subscriber_id"]: (r["total_paid"], r["entries"])
                    for r in streams.payment_ledger_stream(spark, snapshot.root).collect()}
        batch = {r["id"]: r["total_paid"] for r in payment_summary(spark, snapshot.root).collect()
                 if r["last_payment_date"] is not None}
        assert {k: v[0] for k, v in streamed.items()} == batch
        assert sum(v[1] for v in streamed.values()) == snapshot.table("payments").count()
    finally:
        spark.conf.unset(SNAPSHOT_DIR_CONF)


def test_quarantine_is_readable_from_the_snapshot(spark):
    from subledger.plans import ingest

    root = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    folder = tempfile.mkdtemp(prefix="chain-")
    spark.conf.set(SNAPSHOT_DIR_CONF, folder)
    try:
        verdicts = ingest.movie_order_ingest(spark, root)
        snapshot = latest_snapshot(spark)
        quarantined = snapshot.table("order_quarantine")
        assert quarantined.count() == verdicts.where("NOT accepted").count() > 0
        accepted = verdicts.where("accepted").count()
        base = Snapshot.open(spark, root).table("movie_orders").count()
        assert snapshot.table("movie_orders").count() == base + accepted
    finally:
        spark.conf.unset(SNAPSHOT_DIR_CONF)


def test_jobs_keep_added_columns_and_earlier_quarantined_rows(spark):
    from pyspark.sql import functions as F
    from pyspark.sql import types as T

    from subledger.plans import changes, ingest, screening
    from subledger.sources.snapshots import add_column, publish

    root = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    spark.conf.set(SNAPSHOT_DIR_CONF, tempfile.mkdtemp(prefix="chain-"))
    try:
        widened = add_column(Snapshot.open(spark, root), "subscribers", "tier", T.StringType())
        filled = publish(spark, {"subscribers": widened.table("subscribers").withColumn("tier", F.lit("gold"))}, base=widened)
        n = filled.table("subscribers").count()
        for job in (changes.credit_balance, changes.insert_literal_rows, billing.monthly_billing_run, screening.suspend_flagged):
            job(spark, latest_snapshot(spark).root)
            assert latest_snapshot(spark).table("subscribers").where("tier = 'gold'").count() == n, job
        ingest.subscriber_ingest(spark, latest_snapshot(spark).root)
        first = latest_snapshot(spark)
        held = first.table("subscriber_quarantine")
        assert {"address", "date_of_birth", "reject_reason"} <= set(held.columns)
        clean = publish(spark, {"subscriber_batch": first.table("subscriber_batch").limit(0)}, base=first)
        ingest.subscriber_ingest(spark, clean.root)
        assert latest_snapshot(spark).table("subscriber_quarantine").count() == held.count() > 0
    finally:
        spark.conf.unset(SNAPSHOT_DIR_CONF)
