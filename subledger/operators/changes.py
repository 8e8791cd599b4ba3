"""Row changes over Parquet snapshots: updates, inserts and deletes.

Spark cannot ``UPDATE`` or ``DELETE`` Parquet tables, so each operator returns
the next version of the table and the jobs publish it as a new snapshot.
Updates are one projection, so every assignment sees the row's old values; a
NULL condition changes nothing, as in SQL. Inserts conform literal or selected
rows to the declared schema and refuse key or uniqueness clashes before any
write. Deletes are refused while other tables reference a deleted row, since
no foreign key cascades.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable, Iterable, Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from subledger.operators.audit import stamp_inserted
from subledger.operators.constraints import conform, missing_required, present_values, reference_counts, repeated_values
from subledger.operators.keys import fill_surrogate_keys, max_key, number_rows
from subledger.schema import SPECS, TableSpec, referencing
from subledger.session import cut_lineage


class ConstraintViolation(RuntimeError):
    """A change would break a declared key, uniqueness or reference constraint."""


def update_where(table: DataFrame, condition: Column, assignments: Mapping[str, Column]) -> DataFrame:
    """``UPDATE table SET ... WHERE condition`` as one projection.

    Values are cast back to the column type, so an overflowing DECIMAL(10,2)
    fails the job instead of being written.
    """
    hit = F.coalesce(condition, F.lit(False))
    return table.withColumns({
        name: F.when(hit, value.cast(table.schema[name].dataType)).otherwise(F.col(name))
        for name, value in assignments.items()})


def update_from(target: DataFrame, source: DataFrame, target_key: str, source_key: str, pick_by: str,
                assignments: Mapping[str, Column]) -> DataFrame:
    """Joined update: each target row matched by ``source`` rows is updated once.

    When several source rows match, the one with the lowest ``pick_by`` is used
    (a joined update applies one match, not the sum). ``assignments`` may refer
    to source columns by name.
    """
    value_cols = [c for c in source.columns if c not in (source_key, pick_by)]
    picked = source.groupBy(F.col(source_key).alias("__key")).agg(
        *[F.min_by(c, pick_by).alias(f"__src_{c}") for c in value_cols], F.lit(True).alias("__matched"))
    joined = target.join(picked, target[target_key] == picked["__key"], "left")
    resolved = {}
    for name, value in assignments.items():
        resolved[name] = F.when(F.col("__matched"), value.cast(target.schema[name].dataType)).otherwise(F.col(name))
    renamed = joined
    for c in value_cols:
        renamed = renamed.withColumnRenamed(f"__src_{c}", f"src_{c}")
    return renamed.withColumns(resolved).select(*target.columns)


def clashes(table: DataFrame, new_rows: DataFrame, columns: Iterable[str]) -> DataFrame:
    """column_name, value of new-row values that exist in ``table`` or repeat among ``new_rows``."""
    parts = []
    for column in columns:
        existing = present_values(table, column, new_rows, column)
        repeated = repeated_values(new_rows, column)
        parts.append(existing.unionByName(repeated).distinct().select(
            F.lit(column).alias("column_name"), F.col("__v").cast("string").alias("value")))
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def checked_rows(table: DataFrame, rows: DataFrame, spec: TableSpec | str) -> DataFrame:
    """``rows`` in the declared schema, ready to append to ``table``.

    Rows without a key get the next ones. Raises ConstraintViolation, before anything is written, when a
    required value is missing, or when a key or a unique column clashes with the table or repeats among the
    new rows.
    """
    spec = SPECS[spec] if isinstance(spec, str) else spec
    new_rows = conform(rows, spec)
    if spec.key:
        new_rows = fill_surrogate_keys(new_rows, table, [c for c in new_rows.columns if c != spec.key], spec.key)
    required = [c for c in spec.required if c != spec.key]
    missing = new_rows.select(F.explode(missing_required(required)).alias("column_name")).groupBy("column_name").count()
    found = [f"{r['column_name']} missing in {r['count']} rows" for r in missing.collect()]
    clashing = clashes(table, new_rows, ([spec.key] if spec.key else []) + list(spec.unique))
    if n := clashing.count():
        examples = ", ".join(f"{r['column_name']}={r['value']}" for r in clashing.limit(20).collect())
        found.append(f"{n} clashing values, such as {examples}")
    if found:
        raise ConstraintViolation(f"insert into {spec.name} refused: " + "; ".join(found))
    return new_rows


def insert_rows(table: DataFrame, rows: DataFrame, spec: TableSpec | str, actor: str | None = None,
                at: dt.datetime | None = None) -> DataFrame:
    """``table`` with ``rows`` appended, checked and numbered as by ``checked_rows``.

    With ``actor`` and ``at``, the new rows carry them as creator and last editor; else their stamps are NULL.
    """
    new_rows = checked_rows(table, rows, spec)
    if actor is not None:
        new_rows = stamp_inserted(new_rows, spec, actor, at)
    return table.unionByName(new_rows, allowMissingColumns=True).select(*table.columns)


def literal_rows(spark: SparkSession, rows: Iterable[Mapping], spec: TableSpec | str) -> DataFrame:
    """A DataFrame of literal rows (dicts) with the table's declared types for the given columns."""
    spec = SPECS[spec] if isinstance(spec, str) else spec
    rows = list(rows)
    given = sorted({k for r in rows for k in r}, key=spec.column_names.index)
    return spark.createDataFrame([tuple(r.get(c) for c in given) for r in rows], spec.struct(given))


def services_from_packages(packages: DataFrame, name: str = "tv", service_id: int = 8,
                           service_name: str = "premium tv series", description="60") -> DataFrame:
    """One service row per package named exactly ``name``, with constant values.

    The number given after the name lands in ``description``, so the price
    takes its default of 0.00.
    """
    matches = packages.where(F.col("name") == F.lit(name))
    return conform(matches.select(F.lit(service_id).cast("bigint").alias("id"),
                                  F.lit(service_name).alias("name"),
                                  F.lit(str(description)).alias("description")), "services")


def unique_package_id(packages: DataFrame, package_name: str) -> Column:
    """Scalar lookup of the single package named ``package_name``: NULL if none, an error if several."""
    matches = packages.where(F.col("name") == F.lit(package_name))
    return matches.agg(
        F.when(F.count(F.lit(1)) > 1, F.raise_error(F.lit(f"more than one package named {package_name!r}")))
        .otherwise(F.min("id")).cast("bigint")).scalar()


def subscribe_by_name(subscriptions: DataFrame, services: DataFrame, packages: DataFrame, subscriber_id: int,
                      service_name: str, package_name: str, start: dt.date, end: dt.date) -> DataFrame:
    """New subscriptions of one subscriber to every service named ``service_name``.

    ids continue above every existing subscription id, in service id order.
    """
    matched = services.where(F.col("name") == F.lit(service_name)).select(
        F.lit(subscriber_id).cast("bigint").alias("subscriber_id"), F.col("id").alias("service_id"),
        unique_package_id(packages, package_name).alias("package_id"),
        F.lit(start).alias("start_date"), F.lit(end).alias("end_date"))
    numbered = number_rows(matched, ["service_id"], max_key(subscriptions), "id")
    return numbered.select("id", "subscriber_id", "service_id", "package_id", "start_date", "end_date")


def delete_all(table: DataFrame) -> DataFrame:
    """The table emptied, with the same columns and types."""
    return table.where(F.lit(False))


def delete_where(table: DataFrame, condition: Column) -> DataFrame:
    """Rows where ``condition`` is false or NULL."""
    return table.where(~F.coalesce(condition, F.lit(False)))


def matching(rows: DataFrame, keys: DataFrame) -> DataFrame:
    """Rows that agree with a row of ``keys`` in all columns of ``keys``."""
    return rows.join(keys, keys.columns, "left_semi")


def without_matching(rows: DataFrame, keys: DataFrame) -> DataFrame:
    """Rows that agree with no row of ``keys``; rows with a NULL in such a column stay."""
    return rows.join(keys, keys.columns, "left_anti")


def dependent_keys(table: Callable[[str], DataFrame], parent: str, deleted: DataFrame) -> dict[str, DataFrame]:
    """What else a cascading delete removes: for each table, one column whose values mark the rows to go.

    ``deleted`` holds the ids that go from ``parent``. Foreign keys are followed from table to table, so rows that
    refer to a removed row go too, whatever table they are in.
    """
    # Every table is compared with the same keys, so they are read from the parent once.
    deleted = cut_lineage(deleted.where(F.col("id").isNotNull()).distinct())
    removed = {}
    for child, fk in referencing(parent):
        removed[child] = deleted.withColumnRenamed("id", fk.column)
        if referencing(child):
            removed |= dependent_keys(table, child, matching(table(child), removed[child]).select("id"))
    return removed


def referencing_children(tables: Mapping[str, DataFrame], parent: str) -> dict[str, tuple[DataFrame, str]]:
    """Child tables (among ``tables``) with a foreign key to ``parent``, with the key column."""
    return {child: (tables[child], fk.column) for child, fk in referencing(parent) if child in tables}


def delete_blockers(deleted: DataFrame, tables: Mapping[str, DataFrame], parent: str) -> DataFrame:
    """subscriber_id-style report: key, table_name, referencing_rows for deleted rows still referenced."""
    children = referencing_children(tables, parent)
    if not children:
        spark = deleted.sparkSession
        return spark.createDataFrame([], "id bigint, table_name string, referencing_rows bigint")
    return reference_counts(children, deleted)


def blocking_rows(deleted: DataFrame, tables: Mapping[str, DataFrame], parent: str) -> Column:
    """Number of ``deleted`` rows referenced by any child table, as a scalar Column."""
    children = referencing_children(tables, parent)
    if not children:
        return F.lit(0).cast("bigint")
    keys = None
    for child, column in children.values():
        part = child.where(F.col(column).isNotNull()).select(F.col(column).alias("id")).distinct()
        keys = part if keys is None else keys.unionByName(part)
    referenced = deleted.select("id").join(keys.distinct(), "id", "left_semi")
    return referenced.agg(F.count(F.lit(1))).scalar()
