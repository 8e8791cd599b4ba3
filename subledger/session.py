"""Session settings and shared folders.

Jobs never pick machine-local folders on their own. Lineage cuts and published
snapshots go under the folder the cluster names in ``spark.checkpoint.dir``. In
local mode, and only when that setting is absent, a fresh folder is created so
that single-machine runs work out of the box.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

SNAPSHOT_DIR_CONF = "spark.subledger.snapshot.dir"

# Settings a job relies on; builders may add them, existing sessions keep their own.
RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.ansi.enabled": "true",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.parquet.filterPushdown": "true",
    "spark.ui.enabled": "false",
}


def build_session(master: str | None = None, app_name: str = "subledger", **conf: str) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs expect.

    Without ``master`` the cluster's own setting applies (as under spark-submit).
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **conf}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def shared_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder of the cluster.

    Reads ``spark.checkpoint.dir``. When it is unset and the session runs in
    local mode, a new private folder is made and registered as the checkpoint
    folder; on a cluster an unset value is an error, because a machine-local
    folder is not visible to other executors.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        configured = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    if configured:
        if spark.sparkContext.getCheckpointDir() is None:
            spark.sparkContext.setCheckpointDir(configured)
        return configured.rstrip("/")
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current.rstrip("/")
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError("spark.checkpoint.dir must name a shared folder on a cluster")
    folder = tempfile.mkdtemp(prefix="subledger-")
    spark.sparkContext.setCheckpointDir(folder)
    return folder


def snapshot_root(spark: SparkSession) -> str:
    """Folder under which jobs publish new table snapshots."""
    configured = spark.conf.get(SNAPSHOT_DIR_CONF, None)
    if configured:
        return configured.rstrip("/")
    return shared_dir(spark) + "/snapshots"


def cut_lineage(df: DataFrame) -> DataFrame:
    """Write ``df`` once as Parquet in the shared checkpoint folder and return a DataFrame over it.

    Used by iterative jobs (recursive walks), by key assignment, whose numbering
    must not change if a task is recomputed after an executor loss, and where
    several outputs read one expensive intermediate result. Unlike an RDD
    checkpoint, the write computes the input once, and the re-read table has
    real size statistics, so later joins can still be planned as broadcasts
    when (and only when) it is small.
    """
    spark = df.sparkSession
    path = f"{shared_dir(spark)}/lineage/{new_run_id()}"
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def new_run_id() -> str:
    return uuid.uuid4().hex[:12]
