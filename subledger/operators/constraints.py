"""Declared constraints, checked for whole batches and snapshots.

Parquet enforces no key, uniqueness, NOT NULL or foreign key, so these
operators find violating rows. Lookups against a large existing table go
"big side semi-joined to the batch's distinct keys": the batch keys are the
small side that Spark may broadcast after checking its size, and only the hits
come back to be joined to the batch.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from subledger.schema import SPECS, TableSpec
from subledger.session import cut_lineage


def _spec(spec: TableSpec | str) -> TableSpec:
    return SPECS[spec] if isinstance(spec, str) else spec


def conform(batch: DataFrame, spec: TableSpec | str, keep: list[str] | None = None) -> DataFrame:
    """Bring rows to the table's columns and types; NULL means "not supplied" and takes the default.

    Columns the batch lacks are filled with their default or NULL. ``keep`` lists
    extra batch columns to carry along (such as ``received_at``).
    """
    spec = _spec(spec)
    out = []
    for name in spec.business_columns:
        data_type = spec.type_of(name)
        value = F.col(name).cast(data_type) if name in batch.columns else F.lit(None).cast(data_type)
        if name in spec.defaults:
            value = F.coalesce(value, F.lit(spec.defaults[name]).cast(data_type))
        out.append(value.alias(name))
    return batch.select(*out, *(keep or []))


def add_column(table: DataFrame, name: str, data_type) -> DataFrame:
    """A new nullable column; existing rows read NULL."""
    return table.withColumn(name, F.lit(None).cast(data_type))


def missing_required(columns: list[str]) -> Column:
    """Array of the names of ``columns`` that are NULL in the row."""
    flags = F.array(*[F.when(F.col(c).isNull(), F.lit(c)) for c in columns])
    return F.filter(flags, lambda x: x.isNotNull())


def null_violations(batch: DataFrame, required: list[str], keep: list[str]) -> DataFrame:
    """One row per batch row and required column that is NULL: ``keep`` columns plus column_name."""
    return batch.select(*keep, F.explode(missing_required(required)).alias("column_name"))


def present_values(table: DataFrame, column: str, values: DataFrame, value_column: str) -> DataFrame:
    """Distinct ``values.value_column`` that occur in ``table.column`` (NULLs never match)."""
    keys = values.select(F.col(value_column).alias("__v")).where(F.col("__v").isNotNull()).distinct()
    return table.select(F.col(column).alias("__v")).join(keys, "__v", "left_semi").distinct()


def with_flag(batch: DataFrame, column: str, hits: DataFrame, flag: str) -> DataFrame:
    """Adds boolean ``flag``: the row's ``column`` is among ``hits.__v``."""
    marked = hits.select("__v").distinct().withColumn(flag, F.lit(True))
    return batch.join(marked, batch[column] == marked["__v"], "left").drop("__v").withColumn(
        flag, F.coalesce(F.col(flag), F.lit(False)))


def repeated_values(batch: DataFrame, column: str) -> DataFrame:
    """Values of ``column`` that occur on two or more batch rows (as ``__v``)."""
    return batch.where(F.col(column).isNotNull()).groupBy(F.col(column).alias("__v")).count().where(
        F.col("count") > 1).select("__v")


def unique_violations(batch: DataFrame, existing: DataFrame, columns: list[str], keep: list[str]) -> DataFrame:
    """One row per batch row and clashing column: ``keep``, column_name, reason.

    A value clashes when it already exists (``already_exists``, which wins) or
    occurs on two or more batch rows (``repeated_in_batch``). NULLs never clash.
    """
    parts = []
    for column in columns:
        flagged = with_flag(batch.select(*keep, *[c for c in [column] if c not in keep]), column,
                            present_values(existing, column, batch, column), "__exists")
        flagged = with_flag(flagged, column, repeated_values(batch, column), "__repeated")
        parts.append(flagged.where(F.col("__exists") | F.col("__repeated")).select(
            *keep, F.lit(column).alias("column_name"),
            F.when(F.col("__exists"), F.lit("already_exists")).otherwise(F.lit("repeated_in_batch")).alias("reason")))
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def orphan_violations(batch: DataFrame, references: dict[str, DataFrame], keep: list[str]) -> DataFrame:
    """One row per batch row and non-NULL reference without a parent: ``keep`` plus column_name.

    ``references`` maps a batch column to the parent table (keyed by ``id``).
    """
    marked = batch.select(*keep, *[c for c in references if c not in keep])
    for column, parent in references.items():
        marked = with_flag(marked, column, present_values(parent, "id", batch, column), f"__ok_{column}")
    bad = F.array(*[F.when(F.col(c).isNotNull() & ~F.col(f"__ok_{c}"), F.lit(c)) for c in references])
    return marked.select(*keep, F.explode(F.filter(bad, lambda x: x.isNotNull())).alias("column_name"))


def reference_counts(children: dict[str, tuple[DataFrame, str]], keys: DataFrame, key: str = "id") -> DataFrame:
    """key, table_name, referencing_rows for every key of ``keys`` referenced by a child table.

    ``children`` maps a table name to (table, foreign key column). Children are
    counted per key before the join, so a key holding a third of a table costs
    one partial count per task.
    """
    wanted = keys.select(F.col(key).alias("__k")).distinct()
    parts = []
    for name, (child, column) in children.items():
        counts = child.where(F.col(column).isNotNull()).groupBy(F.col(column).alias("__k")).agg(
            F.count(F.lit(1)).alias("referencing_rows"))
        parts.append(counts.join(wanted, "__k", "left_semi").select(
            F.col("__k").alias(key), F.lit(name).alias("table_name"), "referencing_rows"))
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def _keys(spec: TableSpec) -> list[tuple[str, str, str, str]]:
    """(rule, column, domain, owner) of every value of a row that other values must differ from or must match.

    Values share a domain when they are compared with each other: a unique column, and all columns that refer to it.
    """
    own = [("duplicate_key", spec.key, f"{spec.name}.{spec.key}", "own")]
    own += [(f"duplicate_{c}", c, f"{spec.name}.{c}", "own") for c in spec.unique]
    return own + [("orphan", fk.column, f"{fk.parent}.{fk.parent_column}", "reference") for fk in spec.foreign_keys]


def snapshot_violations(tables: dict[str, DataFrame], specs: list[TableSpec] | None = None) -> DataFrame:
    """table_name, row_id, rule, column_name for every broken declared constraint.

    Rules: null_required (a required column, the key included, is NULL),
    duplicate_key, duplicate_phone (subscribers), orphan (a non-NULL foreign key
    without a parent).

    Each table is read twice. The first pass counts the keys of all tables and the references to them in a single
    grouping, which leaves the values that repeat or that nothing has; the second picks the rows with such values.
    """
    specs = specs or [SPECS[n] for n in tables]

    def values(spec: TableSpec) -> Column:
        entries = F.array(*[F.struct(F.lit(rule).alias("rule"), F.lit(column).alias("column_name"), F.lit(domain).alias("domain"),
                                     F.col(column).cast("string").alias("value"), F.lit(owner == "own").alias("own"))
                            for rule, column, domain, owner in _keys(spec)])
        return F.filter(entries, lambda x: x["value"].isNotNull())

    def every(select) -> DataFrame:
        return reduce(DataFrame.unionByName, [select(spec, tables[spec.name]) for spec in specs])

    counted = every(lambda spec, df: df.select(F.inline(values(spec)))).groupBy("domain", "value").agg(
        F.count_if("own").alias("owners"), F.count_if(~F.col("own")).alias("references"))
    broken = cut_lineage(counted.where("owners > 1 OR owners = 0 AND references > 0").select("domain", "value", "owners"))

    def suspects(spec: TableSpec, df: DataFrame) -> DataFrame:
        missing = F.transform(missing_required(list(spec.required)), lambda c: F.struct(
            F.lit("null_required").alias("rule"), c.alias("column_name"), F.lit(None).cast("string").alias("domain"),
            F.lit(None).cast("string").alias("value"), F.lit(False).alias("own")))
        return df.select(F.lit(spec.name).alias("table_name"), F.col(spec.key).alias("row_id"), F.inline(F.concat(values(spec), missing)))

    # Usually few values are broken, and Spark then sends them to the rows instead of shuffling all rows.
    found = every(suspects).join(broken, ["domain", "value"], "left").where(
        (F.col("rule") == "null_required") | F.when(F.col("own"), F.col("owners") > 1).otherwise(F.col("owners") == 0))
    return found.select("table_name", "row_id", "rule", "column_name").distinct()
