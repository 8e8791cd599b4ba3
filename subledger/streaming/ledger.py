"""Running ledger and revenue aggregates maintained from arriving rows.

Rows may arrive in any order and months late, so no watermark drops them:
every aggregate keeps its state per key for as long as the key exists, and
redelivered rows are recognised by id. Each trigger emits only the keys it
changed ("update" mode); ``foreachBatch`` writes them under their batch id,
overwriting on a replay, so a restarted query that re-runs a batch writes the
same files again instead of adding to them. The current result is the latest
emitted row of every key. Progress, state and the file source's record of
processed files live in the checkpoint folder, so a restart resumes without
counting anything twice.
"""

from __future__ import annotations

import hashlib
import json
import re
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from subledger.schema import SPECS
from subledger.session import shared_dir

BATCH = "__batch_id"


def _sink_writer(sink: str) -> Callable[[DataFrame, int], None]:
    def write(updates: DataFrame, batch_id: int) -> None:
        updates.withColumn(BATCH, F.lit(batch_id).cast("bigint")).write.mode("overwrite").parquet(
            f"{sink}/{BATCH}={batch_id}")

    return write


ROCKSDB_PROVIDER = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def run_update_stream(aggregated: DataFrame, sink: str, checkpoint: str, available_now: bool = True,
                      processing_time: str | None = None):
    """Start ``aggregated`` in update mode into ``sink``; with ``available_now`` wait until caught up.

    State (one entry per key and per seen id) grows with the tables, so it is
    kept in RocksDB on local disk rather than on the executors' heap.
    """
    aggregated.sparkSession.conf.set("spark.sql.streaming.stateStore.providerClass", ROCKSDB_PROVIDER)
    writer = aggregated.writeStream.outputMode("update").foreachBatch(_sink_writer(sink)).option(
        "checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(
        processingTime=processing_time or "1 minute")
    query = writer.start()
    if available_now:
        query.awaitTermination()
    return query


def latest_rows(spark: SparkSession, sink: str, key: list[str]) -> DataFrame:
    """The latest emitted row of every key in ``sink``.

    A batch has each key once, so the rows of a single one are the latest as they are and needn't be shuffled.
    """
    emitted = spark.read.parquet(sink)
    batches = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{sink}/{BATCH}=*")
    if len(batches.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).globStatus(batches)) == 1:
        return emitted.drop(BATCH)
    ranked = emitted.withColumn("__rank", F.row_number().over(
        Window.partitionBy(*key).orderBy(F.col(BATCH).desc())))
    return ranked.where(F.col("__rank") == 1).drop("__rank", BATCH)


def _stored(spark: SparkSession, path: str) -> tuple[str, int]:
    """A path with the name of its file system, and the length of a single file."""
    hadoop_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    status = fs.getFileStatus(hadoop_path)
    return fs.makeQualified(hadoop_path).toString(), status.getLen() if status.isFile() else 0


def read_stream(spark: SparkSession, paths: list[str], table: str, max_files: int | None = None) -> DataFrame:
    """Stream the files of a table stored at one or more paths of a file system.

    All paths belong to a single file source. It remembers single files, so a restarted query may be given more
    paths than before, such as those of rows appended since, and reads only files that it hasn't seen.
    """
    roots, inside = zip(*[re.fullmatch(r"([\w+.-]+:(?://[^/]*)?/)(.*)", _stored(spark, p)[0]).groups() for p in paths])
    if len(set(roots)) > 1:
        raise ValueError(f"{table} is spread over several file systems: {', '.join(sorted(set(roots)))}")
    # Names of subfolders are not columns.
    reader = spark.readStream.schema(SPECS[table].struct()).option("recursiveFileLookup", True)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.parquet(f"{roots[0]}{{{','.join(inside)}}}")


def ledger_totals(payments: DataFrame) -> DataFrame:
    """Per subscriber: latest payment date, lifetime total and number of entries (each id once)."""
    return payments.dropDuplicates(["id"]).groupBy("subscriber_id").agg(
        F.max("payment_date").alias("last_payment_date"),
        F.sum("amount").cast("decimal(20,2)").alias("total_paid"),
        F.count(F.lit(1)).alias("entries"))


def daily_revenue(orders: DataFrame, hot_subscriber: int = 1) -> DataFrame:
    """Per order date: orders, revenue and orders of one subscriber (each id once)."""
    return orders.dropDuplicates(["id"]).groupBy("order_date").agg(
        F.count(F.lit(1)).alias("orders"),
        F.sum("price").cast("decimal(20,2)").alias("revenue"),
        F.count(F.when(F.col("subscriber_id") == F.lit(hot_subscriber), F.lit(1))).alias("hot_orders"))


def hot_share(daily: DataFrame) -> Column:
    return (F.col("hot_orders") / F.col("orders")).cast("double")


def stream_folders(spark: SparkSession, table: str, paths: list[str], name: str | None = None) -> tuple[str, str]:
    """The sink and checkpoint of a stream over a table, in the shared folder.

    By default a stream belongs to exactly these ``paths``: running it again after a stop resumes it, and its result
    is always that of these rows. A stream with a ``name`` follows a growing table: give the same name for each of
    its snapshots, and only rows appended since the last run are read.
    """
    key = name or hashlib.sha256(json.dumps(sorted(_stored(spark, p) for p in paths)).encode()).hexdigest()[:16]
    base = f"{shared_dir(spark)}/streams/{table}-{key}"
    return f"{base}/sink", f"{base}/checkpoint"


def payment_ledger_stream(spark: SparkSession, payment_paths: list[str], sink: str, checkpoint: str) -> DataFrame:
    """Run the ledger totals stream until caught up and return the current totals."""
    run_update_stream(ledger_totals(read_stream(spark, payment_paths, "payments")), sink, checkpoint)
    return latest_rows(spark, sink, ["subscriber_id"]).select(
        "subscriber_id", "last_payment_date", "total_paid", "entries")


def order_revenue_stream(spark: SparkSession, order_paths: list[str], sink: str, checkpoint: str) -> DataFrame:
    """Run the daily revenue stream until caught up and return the current per-day figures."""
    run_update_stream(daily_revenue(read_stream(spark, order_paths, "movie_orders")), sink, checkpoint)
    latest = latest_rows(spark, sink, ["order_date"])
    return latest.select("order_date", "orders", "revenue", hot_share(latest).alias("hot_share"))
