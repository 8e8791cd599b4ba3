import os
import tempfile

import pytest
from pyspark.sql import SparkSession

from subledger.session import SNAPSHOT_DIR_CONF
from tests.fixtures import tables

# Spark's Python workers import the library too.
ROOT = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
os.environ["PYTHONPATH"] = os.pathsep.join(filter(None, [ROOT, os.environ.get("PYTHONPATH")]))


def data_dir(scale: str) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="subledger-tests-")
    session = (
        SparkSession.builder.master("local[8]")
        .appName("subledger-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.ansi.enabled", "true")
        .config("spark.driver.memory", "8g")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    # Use the cluster's shared checkpoint folder when the session names one; otherwise a scratch one.
    if not session.conf.get("spark.checkpoint.dir", None):
        session.sparkContext.setCheckpointDir(os.path.join(scratch, "checkpoints"))
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sf001() -> str:
    return data_dir("sf0.01")


@pytest.fixture
def root(spark, tmp_path) -> str:
    """The hand-made tables, each stored in several files; new snapshots go to a folder of their own."""
    for name, rows in tables(spark).items():
        rows.repartitionByRange(3, "id").write.parquet(f"{tmp_path}/{name}.parquet")
    spark.conf.set(SNAPSHOT_DIR_CONF, f"{tmp_path}/snapshots")
    yield str(tmp_path)
    spark.conf.unset(SNAPSHOT_DIR_CONF)
