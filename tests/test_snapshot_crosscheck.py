"""Jobs read published snapshots exactly like plain table folders.

A chain of jobs produces a snapshot whose ledger spans two folders, whose
subscribers were rewritten and whose movies gained a column without a rewrite;
every job with a SQL statement of its result must still match that SQL run by
DuckDB over the snapshot's files.
"""

import importlib
import os
import tempfile

import pytest

from subledger.plans import billing, changes
from subledger.session import SNAPSHOT_DIR_CONF
from subledger.sources.snapshots import latest_snapshot
from tests.oracle import assert_same
from tests.test_sql_crosscheck import CASES


@pytest.fixture(scope="module")
def chained(spark):
    root = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    folder = tempfile.mkdtemp(prefix="chained-")
    spark.conf.set(SNAPSHOT_DIR_CONF, folder)
    try:
        billing.monthly_billing_run(spark, root)
        changes.add_nullable_column(spark, latest_snapshot(spark).root)
        snapshot = latest_snapshot(spark)
    finally:
        spark.conf.unset(SNAPSHOT_DIR_CONF)
    local = {name: [p.replace("file:", "") for p in paths] for name, paths in snapshot.paths.items()}
    return snapshot, local


# The snapshot already carries the added column, so adding it again must be refused (checked below).
SNAPSHOT_CASES = [(m, j) for m, j in CASES if j != "add_nullable_column"]


def test_chain_shape(spark, chained):
    snapshot, local = chained
    assert len(local["payments"]) == 2
    assert "age_rating" in snapshot.schema("movies").fieldNames()
    with pytest.raises(ValueError):
        changes.add_nullable_column(spark, snapshot.root)


@pytest.mark.parametrize("module_name,job", SNAPSHOT_CASES, ids=[j for _, j in SNAPSHOT_CASES])
def test_job_matches_sql_on_a_snapshot(spark, chained, module_name, job):
    snapshot, local = chained
    module = importlib.import_module(f"subledger.plans.{module_name}")
    sql = getattr(module, job.upper() + "_SQL")
    ordered = "ORDER BY" in sql.upper().split(")")[-1]
    assert_same(getattr(module, job)(spark, snapshot.root), snapshot.root, sql, ordered=ordered, tables=local)
