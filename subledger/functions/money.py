"""Money stays in DECIMAL(10,2). Casting back after arithmetic fails the job on
overflow (ANSI mode), which is how an impossible balance stops a change."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

from subledger.schema import MONEY


def to_money(col: Column) -> Column:
    return col.cast(MONEY)


def zero_money() -> Column:
    return F.lit(Decimal("0.00")).cast(MONEY)
