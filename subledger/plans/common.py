"""Defaults shared by the jobs."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import SparkSession

from subledger.sources.snapshots import Snapshot

# The business date the screening and statement jobs evaluate at.
AS_OF = dt.date(2023, 9, 1)
# The billing month of the monthly run.
BILLING_MONTH, BILLING_YEAR = 7, 2022
# The creator recorded on ledger rows written by billing.
BILLING_ACTOR = "billing_job"


def open_snapshot(spark: SparkSession, root: str) -> Snapshot:
    return Snapshot.open(spark, root)


def job_actor(spark: SparkSession) -> str:
    """The user a job stamps on the rows it writes."""
    return spark.sparkContext.sparkUser()
