"""Table reads with the declared schema.

Reading with an explicit schema skips schema inference, prunes to the declared
columns (audit and other undeclared columns are never loaded unless asked for)
and reads NULL for a declared nullable column that older files lack. The strict
variant also compares every file's physical types with the declaration and
fails instead of converting.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from subledger.schema import SPECS, TableSpec

FOOTERS_AT_ONCE = 16


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def _paths(path: str | list[str]) -> list[str]:
    return [path] if isinstance(path, str) else list(path)


def read_table(spark: SparkSession, path: str | list[str], spec: TableSpec | str,
               columns: list[str] | None = None, schema: T.StructType | None = None) -> DataFrame:
    """Read a parquet table stored at one or more paths with its declared (or given) schema."""
    if schema is None:
        spec = SPECS[spec] if isinstance(spec, str) else spec
    struct = schema or spec.struct()
    df = spark.read.schema(struct).parquet(*_paths(path))
    return df.select(*columns) if columns else df


def _misfit(spec: TableSpec, declared: dict[str, T.DataType], stored: T.StructType) -> str | None:
    """Why a file with the ``stored`` columns can't be part of the table, if it can't."""
    absent = [c for c in spec.required if c not in stored.names]
    if absent:
        return f"has no column {', '.join(absent)}"
    for field in stored.fields:
        want = declared.get(field.name)
        if want is not None and field.dataType != want:
            return f"stores {field.name} as {field.dataType.simpleString()}, not {want.simpleString()}"
    return None


def verify_file_schema(spark: SparkSession, path: str | list[str], spec: TableSpec | str,
                       schema: T.StructType | None = None) -> None:
    """Fail when any file under ``path`` stores a declared column with another type or lacks a required one.

    Each file is judged by its own footer, since merging the footers would hide a narrower decimal, or a column that
    only some files have. Executors read the footers, many at a time. Optional columns may be absent.
    """
    spec = SPECS[spec] if isinstance(spec, str) else spec
    struct = schema or spec.struct()
    declared = {f.name: f.dataType for f in struct.fields}
    files = spark.read.schema(struct).parquet(*_paths(path)).inputFiles()

    def check(file: str) -> str | None:
        return _misfit(spec, declared, spark.read.parquet(unquote(file)).schema)

    with ThreadPoolExecutor(FOOTERS_AT_ONCE) as pool:
        for file, misfit in zip(files, pool.map(check, files)):
            if misfit:
                raise TypeError(f"{spec.name}: {file} {misfit}")


def scan_table(spark: SparkSession, path: str | list[str], spec: TableSpec | str,
               schema: T.StructType | None = None) -> DataFrame:
    """Read the declared columns in declared order, failing on a type mismatch."""
    verify_file_schema(spark, path, spec, schema)
    return read_table(spark, path, spec, schema=schema)
