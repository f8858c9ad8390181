"""Numeric parsing and integer arithmetic."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

from ledgerline.functions.text import fold

_WHOLE = r"^[+-]?\d+$"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_whole_number(c, type_name: str = "int") -> Column:
    """Trimmed text that is an optional sign plus digits, as an integer; else NULL.

    The pattern rejects text such as '3.5' or 'n/a'; ``try_cast`` turns values
    outside the type's range into NULL instead of failing under ANSI mode.
    """
    s = F.regexp_replace(_col(c), r"^\s+|\s+$", "")
    return F.when(s.rlike(_WHOLE), s.try_cast(type_name)).otherwise(F.lit(None).cast(type_name))


def rounded_mean(c, digits: int) -> Column:
    """Mean of a decimal column, rounded once to ``digits`` decimals with halves away from zero.

    Spark rounds a decimal mean to a few more digits first, which can turn a value just below a half
    into one above it. Here the exact sum is divided as a whole number of last digits.
    """
    total, count = F.sum(_col(c)), F.count(_col(c))
    doubled = F.abs(total) * F.lit(2 * 10**digits) + count
    units = F.call_function("div", doubled, F.when(count > 0, 2 * count)).cast("decimal(19,0)")
    return F.when(total < 0, -units).otherwise(units) * F.lit(Decimal(1).scaleb(-digits))


def int_percent(part, whole) -> Column:
    """(100 * part) integer-divided by whole, truncated toward zero; NULL for a zero whole."""
    num = F.lit(100) * _col(part).cast("long")
    den = _col(whole).cast("long")
    return F.when(den == 0, F.lit(None).cast("long")).otherwise(F.call_function("div", num, den))


def is_yes(c) -> Column:
    """Text equal to 'yes' ignoring case and trailing spaces; NULL never matches."""
    return F.coalesce(fold(c) == "yes", F.lit(False))
