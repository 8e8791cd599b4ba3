"""Sequential keys without a single-partition window.

``SERIAL`` columns hand out consecutive numbers in arrival order. A global
``row_number()`` would pull every row into one task, and
``monotonically_increasing_id`` alone leaves gaps. Instead rows are range
partitioned and sorted on the ordering key, each row gets its partition number
and position, and the result is frozen in the shared checkpoint folder so that
a recomputed task can never renumber rows. The per-partition row counts (one
row per partition, a size fixed by the plan and not by the data) are turned
into offsets with a prefix sum and joined back.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from subledger.session import cut_lineage

_PART, _POS, _OFFSET, _FIRST = "__seq_part", "__seq_pos", "__seq_offset", "__seq_first"


def _order_cols(order_by: Sequence[Column | str]) -> list[Column]:
    return [F.col(c).asc_nulls_first() if isinstance(c, str) else c for c in order_by]


def number_rows(df: DataFrame, order_by: Sequence[Column | str], base: Column | int = 0,
                column: str = "id") -> DataFrame:
    """Add ``column`` = base + 1, base + 2, ... in ``order_by`` order, without gaps.

    ``base`` may be a literal or a scalar Column such as
    ``table.agg(F.max("id")).scalar()``. Rows equal on every ordering column get
    consecutive numbers in either order; include enough columns to make the
    order total where that matters.
    """
    ordered = df.orderBy(*_order_cols(order_by))
    tagged = cut_lineage(
        ordered.withColumn(_PART, F.spark_partition_id()).withColumn(_POS, F.monotonically_increasing_id()))
    per_part = tagged.groupBy(_PART).agg(F.count(F.lit(1)).alias("__n"), F.min(_POS).alias(_FIRST))
    # One row per partition: a prefix sum over this tiny table is cheap.
    offsets = per_part.withColumn(
        _OFFSET,
        F.coalesce(F.sum("__n").over(Window.orderBy(_PART).rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)),
    ).select(_PART, _OFFSET, _FIRST)
    base_col = base if isinstance(base, Column) else F.lit(int(base))
    numbered = tagged.join(F.broadcast(offsets), _PART).withColumn(
        column, (base_col + F.col(_OFFSET) + (F.col(_POS) - F.col(_FIRST)) + F.lit(1)).cast("bigint"))
    return numbered.drop(_PART, _POS, _OFFSET, _FIRST)


def max_key(table: DataFrame, column: str = "id") -> Column:
    """The largest value of ``column`` (0 for an empty table) as a scalar Column."""
    return table.agg(F.coalesce(F.max(column), F.lit(0)).cast("bigint")).scalar()


def assign_serial_ids(batch: DataFrame, last_id: Column | int, order_by: Sequence[Column | str],
                      column: str = "id") -> DataFrame:
    """Give ``last_id + 1, ...`` to rows whose ``column`` is NULL; keep given values.

    Columns keep their order; numbered rows follow ``order_by``.
    """
    given = batch.where(F.col(column).isNotNull())
    missing = batch.where(F.col(column).isNull()).drop(column)
    numbered = number_rows(missing, order_by, last_id, column)
    return given.unionByName(numbered.select(*batch.columns))


def fill_surrogate_keys(batch: DataFrame, existing: DataFrame, order_by: Sequence[Column | str],
                        column: str = "subscription_id") -> DataFrame:
    """Fill NULL ``column`` values from one above the highest value in use.

    The highest value considers ``existing`` and the values given in the batch,
    so generated numbers never collide with supplied ones. Given values are
    kept, even if they repeat.
    """
    in_use = existing.select(column).unionByName(batch.select(column))
    return assign_serial_ids(batch, max_key(in_use, column), order_by, column)
