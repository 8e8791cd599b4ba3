"""Snapshots: a consistent set of table locations that jobs read and publish.

Parquet has no transactions, so a change never rewrites a table in place. A job
writes every changed table under a brand-new snapshot folder and then writes a
small manifest naming the location and schema of every table. The manifest is
written last, and Spark's ``_SUCCESS`` marker on it is what makes the snapshot
visible: a job that stops half-way leaves an unpublished folder that no reader
opens, the snapshot being read is never touched, and a retry from the old
snapshot is safe. Unchanged tables are not copied; the manifest keeps pointing
at their existing files. A change to few rows of a large table rewrites only the
files that hold them (``rewrite_touched``), and the manifest names the others.

A plain folder holding ``<table>.parquet`` entries (no manifest) opens as a
read-only base snapshot.
"""

from __future__ import annotations

import datetime as dt
import json
import re
from collections.abc import Callable
from dataclasses import dataclass, field
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from subledger.schema import SPECS
from subledger.session import new_run_id, snapshot_root
from subledger.sources.tables import read_table, scan_table, table_path

MANIFEST = "_manifest"
MANIFEST_SCHEMA = "table_name string, paths string, schema string"


def _path_exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hadoop_path))


def write_table(df: DataFrame, path: str, partition_by: list[str] | None = None) -> str:
    """Write a table to a path that must not exist yet."""
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return path


@dataclass
class Snapshot:
    spark: SparkSession
    root: str
    paths: dict[str, list[str]] = field(default_factory=dict)
    schemas: dict[str, T.StructType] = field(default_factory=dict)
    published: bool = False

    @classmethod
    def open(cls, spark: SparkSession, root: str) -> "Snapshot":
        root = root.rstrip("/")
        manifest = f"{root}/{MANIFEST}"
        if _path_exists(spark, manifest):
            if not _path_exists(spark, f"{manifest}/_SUCCESS"):
                raise RuntimeError(f"snapshot {root} was never published")
            paths, schemas = {}, {}
            for row in spark.read.schema(MANIFEST_SCHEMA).json(manifest).collect():
                paths[row["table_name"]] = json.loads(row["paths"])
                schemas[row["table_name"]] = T.StructType.fromJson(json.loads(row["schema"]))
            return cls(spark, root, paths, schemas, published=True)
        return cls(spark, root)

    def path(self, name: str) -> list[str]:
        return self.paths.get(name) or [table_path(self.root, name)]

    def schema(self, name: str) -> T.StructType:
        """The recorded schema of a table, else its declared one."""
        if name in self.schemas:
            return self.schemas[name]
        if name not in SPECS:
            raise KeyError(f"snapshot {self.root} has no table {name}")
        return SPECS[name].struct()

    def table(self, name: str, columns: list[str] | None = None) -> DataFrame:
        """The table with its declared schema (or the schema this snapshot recorded)."""
        return read_table(self.spark, self.path(name), name, columns=columns, schema=self.schema(name))

    def business(self, name: str) -> DataFrame:
        """The table without audit columns."""
        return self.table(name, SPECS[name].business_columns)

    def files(self, name: str) -> set[str]:
        """The single files of a table."""
        return {_plain_path(f) for f in self.spark.read.schema(self.schema(name)).parquet(*self.path(name)).inputFiles()}

    def scan(self, name: str) -> DataFrame:
        """Strict read: fails when a file stores a declared column with another type."""
        return scan_table(self.spark, self.path(name), name, schema=self.schema(name))

    def tables(self, *names: str) -> list[DataFrame]:
        return [self.table(n) for n in names]


@dataclass
class TouchedFiles:
    """A change to some files of a table: the paths that stay, and all rows of the others after the change."""

    kept: list[str]
    rows: DataFrame | None


def _plain_path(url: str) -> str:
    """A file's path as the readers take it; Spark reports file names as URLs, with or without an empty host."""
    return re.sub(r"^([\w+.-]+):///", r"\1:/", unquote(url))


def rewrite_touched(snapshot: Snapshot, name: str, touched: Callable[[DataFrame], DataFrame],
                    change: Callable[[DataFrame], DataFrame]) -> TouchedFiles:
    """Change few rows of a large table without rewriting the files that hold none of them.

    ``touched`` picks the rows to change out of the table (a filter or a semi-join), which finds their files;
    ``change`` gets all rows of these files and returns what they hold afterwards. Only the columns that ``touched``
    needs are read from the whole table, and only names of files come to the driver.
    """
    file = F.col("_metadata.file_path")
    # The file name is added first, as a join would hide it.
    hits = touched(snapshot.table(name).withColumn("__file", file)).select("__file").distinct()
    found = {_plain_path(r["__file"]) for r in hits.toLocalIterator()}
    if not found:
        return TouchedFiles(snapshot.path(name), None)
    kept = []
    for path in snapshot.path(name):
        inside = {_plain_path(f) for f in snapshot.spark.read.schema(snapshot.schema(name)).parquet(path).inputFiles()}
        kept += sorted(inside - found) if inside & found else [path]
    rows = read_table(snapshot.spark, sorted(found), name, schema=snapshot.schema(name))
    return TouchedFiles(kept, change(rows))


def publish(spark: SparkSession, changed: dict[str, DataFrame], base: Snapshot | None = None,
            schemas: dict[str, T.StructType] | None = None, root: str | None = None,
            appended: dict[str, DataFrame] | None = None,
            rewritten: dict[str, TouchedFiles] | None = None) -> Snapshot:
    """Write ``changed`` tables under a new snapshot folder and publish it.

    Tables of ``base`` that are not changed are referenced, not copied.
    ``appended`` rows are written as one more folder of the table, so appending
    to a large ledger costs only the new rows. ``rewritten`` tables keep the files
    that no change touched. ``schemas`` records a schema
    change without rewriting data (a widened table whose old files read NULL
    for the new column).
    """
    stamp = dt.datetime.now(dt.timezone.utc).strftime("%Y%m%dT%H%M%S%f")
    folder = f"{(root or snapshot_root(spark)).rstrip('/')}/snap-{stamp}-{new_run_id()}"
    entries: dict[str, tuple[list[str], T.StructType]] = {}
    if base is not None:
        names = set(base.paths) | {n for n in SPECS if _is_base_table(base, n)}
        for name in names:
            entries[name] = (base.path(name), base.schema(name))
    for name, df in changed.items():
        entries[name] = ([write_table(_clustered(name, df), table_path(folder, name))], df.schema)
    for name, change in (rewritten or {}).items():
        struct, new = entries[name][1], []
        if change.rows is not None:
            new = [write_table(_clustered(name, change.rows.select(*struct.fieldNames())), f"{folder}/{name}.rewrite.parquet")]
        entries[name] = (change.kept + new, struct)
    for name, df in (appended or {}).items():
        old_paths, struct = entries[name] if name in entries else ([], SPECS[name].struct())
        rows_df = df.select(*[df[f.name].cast(f.dataType) if f.name in df.columns else
                              _null_of(f.dataType).alias(f.name) for f in struct.fields])
        entries[name] = (old_paths + [write_table(_clustered(name, rows_df), f"{folder}/{name}.append.parquet")],
                         struct)
    for name, struct in (schemas or {}).items():
        paths = entries[name][0] if name in entries else base.path(name)
        entries[name] = (paths, struct)
    rows = [(name, json.dumps(paths), json.dumps(struct.jsonValue()))
            for name, (paths, struct) in sorted(entries.items())]
    manifest = spark.createDataFrame(rows, MANIFEST_SCHEMA)
    manifest.coalesce(1).write.mode("errorifexists").json(f"{folder}/{MANIFEST}")
    return Snapshot(spark, folder, {n: p for n, (p, _) in entries.items()},
                    {n: st for n, (_, st) in entries.items()}, published=True)


def _clustered(name: str, df: DataFrame) -> DataFrame:
    """Sort each output file of a fact table by its business date (a per-task sort, no shuffle)."""
    spec = SPECS.get(name)
    if spec is not None and spec.cluster_by and spec.cluster_by in df.columns:
        return df.sortWithinPartitions(spec.cluster_by)
    return df


def _null_of(data_type: T.DataType):
    return F.lit(None).cast(data_type)


def _is_base_table(base: Snapshot, name: str) -> bool:
    if base.published:
        return name in base.paths
    return _path_exists(base.spark, table_path(base.root, name))


def qualified(spark: SparkSession, path: str) -> str:
    """A path with the name of its file system, as Spark reports the files it reads."""
    hadoop_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.makeQualified(hadoop_path).toString()


def published_snapshots(spark: SparkSession, root: str | None = None) -> list[str]:
    """The folders of all published snapshots under ``root`` (default: the session's snapshot folder), oldest first.

    Folders without a complete manifest (a job that stopped before publishing)
    are skipped.
    """
    base = (root or snapshot_root(spark)).rstrip("/")
    jvm = spark.sparkContext._jvm
    pattern = jvm.org.apache.hadoop.fs.Path(f"{base}/snap-*/{MANIFEST}/_SUCCESS")
    fs = pattern.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    statuses = fs.globStatus(pattern) or []
    names = sorted(str(st.getPath().getParent().getParent().getName()) for st in statuses)
    return [f"{base}/{name}" for name in names]


def latest_snapshot(spark: SparkSession, root: str | None = None) -> Snapshot | None:
    """The most recently published snapshot under ``root``, as in ``published_snapshots``."""
    folders = published_snapshots(spark, root)
    return Snapshot.open(spark, folders[-1]) if folders else None


def add_column(snapshot: Snapshot, table: str, column: str, data_type: T.DataType) -> Snapshot:
    """Publish a snapshot where ``table`` has one more nullable column.

    Existing files are not rewritten: Parquet reads the missing column as NULL,
    so this is a metadata change however large the table is.
    """
    current = snapshot.schema(table)
    if column in current.fieldNames():
        raise ValueError(f"{table} already has a column {column}")
    widened = T.StructType(current.fields + [T.StructField(column, data_type, True)])
    return publish(snapshot.spark, {}, base=snapshot, schemas={table: widened})
