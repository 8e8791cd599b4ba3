"""Row-by-row differences between two versions of a table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def widened(rows: DataFrame, struct: T.StructType) -> DataFrame:
    """``rows`` with the columns of ``struct``; those they lack are NULL."""
    return rows.select(*[(F.col(f.name) if f.name in rows.columns else F.lit(None).cast(f.dataType)).alias(f.name)
                         for f in struct.fields])


def row_changes(old: DataFrame, new: DataFrame, key: str = "id") -> DataFrame:
    """``key``, change, old_row and new_row for every row that is added, removed or changed.

    Rows are matched by ``key`` and compared as a whole: NULL equals only NULL, and a column that one side lacks is
    NULL there. Both rows are given as JSON, so that changes of several tables fit into one. Equal rows are left out.
    """
    struct = T.StructType(old.schema.fields + [f for f in new.schema.fields if f.name not in old.columns])
    sides = [widened(rows, struct).select(F.col(key).alias(f"{name}_key"), F.struct(*struct.fieldNames()).alias(f"{name}_row"))
             for rows, name in ((old, "old"), (new, "new"))]
    joined = sides[0].join(sides[1], F.col("old_key").eqNullSafe(F.col("new_key")), "full_outer")
    change = F.when(F.col("old_row").isNull(), "added").when(F.col("new_row").isNull(), "removed").when(
        ~F.col("old_row").eqNullSafe(F.col("new_row")), "changed")
    return joined.withColumn("change", change).where(F.col("change").isNotNull()).select(
        F.coalesce("old_key", "new_key").alias(key), "change", F.to_json("old_row").alias("old_row"),
        F.to_json("new_row").alias("new_row"))
