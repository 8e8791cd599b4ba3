"""Column-level helpers built from Spark's own functions (no Python UDFs)."""

from subledger.functions.dates import completed_years, date_plus_days_utc, first_of_month, month_of, months_before
from subledger.functions.money import to_money, zero_money

__all__ = [
    "completed_years", "date_plus_days_utc", "first_of_month", "month_of", "months_before", "to_money", "zero_money",
]
