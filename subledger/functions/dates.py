"""Date helpers.

Dates are plain ``DateType`` values. Month arithmetic is calendar based
(``add_months``), so 31 May minus three months is 28 February, never "90 days".
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F


def first_of_month(year: int, month: int) -> dt.date:
    """The first day of a month, checked on the driver so a bad month fails early."""
    if not 1 <= int(month) <= 12:
        raise ValueError(f"month must be 1..12, got {month}")
    return dt.date(int(year), int(month), 1)


def as_date(value: dt.date | str) -> dt.date:
    return value if isinstance(value, dt.date) else dt.date.fromisoformat(str(value))


def months_before(day: dt.date | str, months: int) -> dt.date:
    """Calendar months back from ``day``, clamping to the month's last day."""
    day = as_date(day)
    total = day.year * 12 + (day.month - 1) - months
    year, month0 = divmod(total, 12)
    last_day = (dt.date(year + (month0 + 1) // 12, (month0 + 1) % 12 + 1, 1) - dt.timedelta(days=1)).day
    return dt.date(year, month0 + 1, min(day.day, last_day))


def month_of(date_col: Column | str) -> Column:
    """First day of the month containing the date."""
    return F.trunc(F.col(date_col) if isinstance(date_col, str) else date_col, "month")


def completed_years(birth: Column | str, as_of: dt.date | str) -> Column:
    """Whole years from ``birth`` to ``as_of``: a birthday on ``as_of`` counts, and
    29 February birthdays complete on 1 March in non-leap years."""
    birth_col = F.col(birth) if isinstance(birth, str) else birth
    return F.timestamp_diff("YEAR", birth_col.cast("timestamp"), F.lit(as_date(as_of)).cast("timestamp")).cast("int")


def date_plus_days_utc(date_col: Column | str, days: int) -> Column:
    """Midnight UTC of ``date + days`` as a timestamp, independent of the session time zone."""
    d = F.col(date_col) if isinstance(date_col, str) else date_col
    return F.timestamp_seconds((F.unix_date(d) + F.lit(days)) * F.lit(86400))
