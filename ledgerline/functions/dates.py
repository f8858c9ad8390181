"""Calendar helpers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def us_week(d) -> Column:
    """US week number (1-54): weeks start on Sunday and the week holding 1 January is week 1.

    Not ISO ``weekofyear``. ``dayofweek`` numbers Sunday 1, so the offset of 1 January
    inside its week is ``dayofweek(trunc(d, 'year')) - 1``.
    """
    d = _col(d)
    return ((F.dayofyear(d) + F.dayofweek(F.trunc(d, "year")) - 2) / 7).cast("int") + 1


def day_name(d) -> Column:
    """Full English weekday name ('Monday'); NULL for NULL."""
    return F.date_format(_col(d), "EEEE")


def month_name(d) -> Column:
    """Full English month name ('January'); NULL for NULL."""
    return F.date_format(_col(d), "MMMM")


def year_month(d) -> Column:
    """'yyyy-MM' label of a date."""
    return F.date_format(_col(d), "yyyy-MM")


def add_months_keep_time(ts, months: int) -> Column:
    """Add calendar months to a timestamp, keeping the time of day and clamping to month end.

    ``add_months`` works on dates and would drop the time.
    """
    return F.timestamp_add("MONTH", F.lit(months), _col(ts))
