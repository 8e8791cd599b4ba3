"""Audit stamps: who created a row and when, who last changed it and when.

Each table keeps its own audit column names (``services`` uses
created_by/created_at/modified_by/modified_at, the others ucr/dcr/ulc/dlc).
``actor`` and ``at`` are resolved once per job and passed as literals, so every
row of a job carries the same stamp and validation and writing cannot disagree
about the clock.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from subledger.schema import SPECS, TableSpec


def job_clock() -> dt.datetime:
    """The job's time, taken once on the driver. It has a time zone, so it is right wherever the driver runs."""
    return dt.datetime.now(dt.timezone.utc)


def _spec(table: str | TableSpec) -> TableSpec:
    spec = SPECS[table] if isinstance(table, str) else table
    if spec.audit is None:
        raise ValueError(f"{spec.name} has no audit columns")
    return spec


def _actor(actor: str | Column) -> Column:
    return actor if isinstance(actor, Column) else F.lit(actor).cast("string")


def stamp_inserted(batch: DataFrame, table: str | TableSpec, actor: str | Column, at: dt.datetime) -> DataFrame:
    """Set creator, creation time, last editor and last edit time, overwriting supplied values."""
    audit = _spec(table).audit
    when = F.lit(at).cast("timestamp")
    return batch.withColumns({audit.creator: _actor(actor), audit.created: when,
                              audit.editor: _actor(actor), audit.edited: when})


def stamp_updated(table_df: DataFrame, condition: Column, table: str | TableSpec, actor: str | Column,
                  at: dt.datetime, assignments: dict[str, Column] | None = None) -> DataFrame:
    """Apply ``assignments`` where ``condition`` holds and stamp the last editor and edit time.

    Matched rows are stamped even if no value changes; tables whose spec keeps
    no update stamps (the service catalogue) only get the assignments. Every assignment sees
    the row's old values (one projection), and a NULL condition leaves the row
    unchanged. Creator and creation time are kept.
    """
    spec = _spec(table)
    hit = F.coalesce(condition, F.lit(False))
    changes = dict(assignments or {})
    if spec.stamp_on_update:
        changes[spec.audit.editor] = _actor(actor)
        changes[spec.audit.edited] = F.lit(at).cast("timestamp")
    return table_df.withColumns({
        name: F.when(hit, value.cast(table_df.schema[name].dataType) if name in table_df.columns else value)
        .otherwise(F.col(name))
        for name, value in changes.items()
    })


def utc_month(moment: Column) -> Column:
    """First day of the month of a timestamp in UTC, whatever the session's time zone."""
    return F.trunc(F.to_utc_timestamp(moment, F.current_timezone()), "month")


def activity(table_df: DataFrame, table: str | TableSpec) -> DataFrame:
    """table_name, user_name, month, created_rows, edited_rows from the stamps of one table, in one scan.

    A row counts as created for its creator in the month of its creation time, and as edited for its last editor in
    the month of its last edit, unless both times are equal, as a new row carries the same time twice. A NULL user or
    time leaves out that count.
    """
    spec = _spec(table)
    creator, created, editor, edited = (F.col(c) for c in spec.audit.names)
    one, none = F.lit(1).cast("long"), F.lit(0).cast("long")

    def stamp(user: Column, at: Column, is_created: Column, is_edited: Column) -> Column:
        return F.when(user.isNotNull() & at.isNotNull(), F.struct(
            user.alias("user_name"), utc_month(at).alias("month"), is_created.alias("created"), is_edited.alias("edited")))

    stamps = F.array(stamp(creator, created, one, none), F.when(~edited.eqNullSafe(created), stamp(editor, edited, none, one)))
    rows = table_df.select(F.inline(F.filter(stamps, lambda x: x.isNotNull())))
    return rows.groupBy(F.lit(spec.name).alias("table_name"), "user_name", "month").agg(
        F.sum("created").alias("created_rows"), F.sum("edited").alias("edited_rows"))
