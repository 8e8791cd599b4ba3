"""Comparing snapshots, sizing them up, and copying them for others to use."""

from __future__ import annotations

import secrets
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from subledger.operators.diff import row_changes
from subledger.operators.pseudonyms import pseudonymise
from subledger.plans.common import open_snapshot
from subledger.schema import OPERATIONAL_TABLES
from subledger.session import snapshot_root
from subledger.sources.snapshots import Snapshot, publish, published_snapshots, qualified
from subledger.sources.tables import read_table


def compare_snapshots(old: Snapshot, new: Snapshot) -> DataFrame:
    """Rows that ``new`` added to, removed from and changed in each of the seven tables, and how many it left.

    Returns table_name, added_rows, removed_rows, changed_rows, unchanged_rows. The changes themselves are published
    beside the tables of ``new``, as its table ``row_changes``: table_name, id, change, old_row, new_row.

    Files that both snapshots share hold only unchanged rows and are not read, so comparing the snapshots before and
    after a small change costs little. A table whose columns changed is compared as a whole.
    """
    changes = [new.spark.createDataFrame([], "table_name string, id bigint, change string, old_row string, new_row string")]
    for name in OPERATIONAL_TABLES:
        same_columns = old.schema(name) == new.schema(name)
        if same_columns and old.path(name) == new.path(name):
            continue
        before, after = old.files(name), new.files(name)
        shared = before & after if same_columns else set()
        old_rows, new_rows = _rows_of(old, name, before - shared), _rows_of(new, name, after - shared)
        changes.append(row_changes(old_rows, new_rows).select(F.lit(name).alias("table_name"), "id", "change", "old_row", "new_row"))
    stored = publish(new.spark, {"row_changes": reduce(DataFrame.unionByName, changes)}, base=new)
    kinds = [F.count_if(F.col("change") == kind).alias(f"{kind}_rows") for kind in ("added", "removed", "changed")]
    found = stored.table("row_changes").groupBy("table_name").agg(*kinds)
    sizes = reduce(DataFrame.unionByName, [new.table(name).agg(F.count(F.lit(1)).alias("n")).select(
        F.lit(name).alias("table_name"), "n") for name in OPERATIONAL_TABLES])
    return sizes.join(found, "table_name", "left").na.fill(0).select(
        "table_name", "added_rows", "removed_rows", "changed_rows",
        (F.col("n") - F.col("added_rows") - F.col("changed_rows")).alias("unchanged_rows"))


def _rows_of(snapshot: Snapshot, name: str, files: set[str]) -> DataFrame:
    if not files:
        return snapshot.spark.createDataFrame([], snapshot.schema(name))
    return read_table(snapshot.spark, sorted(files), name, schema=snapshot.schema(name))


def storage_report(spark: SparkSession, folder: str | None = None, keep: int = 2) -> DataFrame:
    """What each published snapshot in ``folder`` takes up, and what would be free without all but the newest ``keep``.

    Returns snapshot (1 is the oldest), table_name, kept, files, bytes, removable_files and removable_bytes. Snapshots
    share files, so a file is removable only if no kept snapshot uses it, and it counts once, for the last one that does.
    Files outside ``folder``, such as the tables that the first snapshot was made from, are never removable. Nothing is
    deleted, and only names and sizes of files are read.
    """
    folder = folder or snapshot_root(spark)
    snapshots = [Snapshot.open(spark, path) for path in published_snapshots(spark, folder)]
    newest_removed = len(snapshots) - keep
    uses = [(n, name, qualified(spark, path)) for n, snap in enumerate(snapshots, 1) for name in snap.paths for path in snap.path(name)]
    used = spark.createDataFrame(uses, "snapshot int, table_name string, location string")
    tables = used.select("snapshot", "table_name").distinct()
    if not uses:
        sizes = spark.createDataFrame([], "path string, length bigint")
    else:
        sizes = spark.read.format("binaryFile").option("recursiveFileLookup", True).load(
            sorted({location for *_, location in uses})).select("path", "length").distinct()
    # A snapshot names single files or folders, so each file is looked up by its own path and by all folders around it.
    parts = F.split("path", "/")
    around = F.transform(F.sequence(F.lit(1), F.size(parts)), lambda n: F.array_join(F.slice(parts, F.lit(1), n), "/"))
    files = sizes.withColumn("location", F.explode(around)).join(used, "location").select(
        "snapshot", "table_name", "path", "length").distinct()
    last_use = F.max("snapshot").over(Window.partitionBy("path"))
    removable = (F.col("snapshot") == F.col("last_use")) & (F.col("last_use") <= newest_removed) & F.col("path").startswith(
        qualified(spark, folder) + "/")
    totals = files.withColumn("last_use", last_use).groupBy("snapshot", "table_name").agg(
        F.count("*").alias("files"), F.sum("length").alias("bytes"), F.count_if(removable).alias("removable_files"),
        F.sum(F.when(removable, F.col("length")).otherwise(0)).alias("removable_bytes"))
    return tables.join(totals, ["snapshot", "table_name"], "left").na.fill(0).select(
        "snapshot", "table_name", (F.col("snapshot") > newest_removed).alias("kept"), "files", "bytes", "removable_files", "removable_bytes")


def pseudonymised_copy(spark: SparkSession, root: str, secret: bytes | None = None) -> DataFrame:
    """Copy the seven tables to a place of their own, without names, addresses, phone numbers and birthdays.

    The same ``secret`` gives the same stand-ins in every run; without one, a new secret is made and forgotten.
    Tables other than these seven are left out, as they may hold personal data. Returns the copied subscribers.
    """
    snap = open_snapshot(spark, root)
    copy = {name: snap.table(name) for name in OPERATIONAL_TABLES}
    copy["subscribers"] = pseudonymise(copy["subscribers"], secret or secrets.token_bytes(32))
    return publish(spark, copy, root=f"{snapshot_root(spark)}/pseudonymised").business("subscribers")
