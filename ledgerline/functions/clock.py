"""Clock times stored as text.

Accepted forms, surrounding spaces ignored: ``H:mm``, ``H:mm:ss`` with an optional
fraction (24-hour clock), and ``h:mm[:ss] AM|PM`` (12-hour clock). Anything else,
including out-of-range fields such as ``25:61:00``, parses to NULL. All parsing is
built-in regular expressions, so it stays inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_H24 = r"^(\d{1,2}):(\d{2})(?::(\d{2})(?:\.\d+)?)?$"
_H12 = r"^(\d{1,2}):(\d{2})(?::(\d{2}))?\s*([AaPp])[Mm]$"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _int(c: Column) -> Column:
    return F.when(c == "", F.lit(0)).otherwise(c.cast("int"))


def clock_seconds(t) -> Column:
    """Seconds since midnight of a text clock time, or NULL when it does not parse."""
    s = F.trim(_col(t))
    h24 = F.regexp_extract(s, _H24, 1).cast("int")
    m24 = F.regexp_extract(s, _H24, 2).cast("int")
    s24 = _int(F.regexp_extract(s, _H24, 3))
    ok24 = s.rlike(_H24) & (h24 <= 23) & (m24 <= 59) & (s24 <= 59)
    h12 = F.regexp_extract(s, _H12, 1).cast("int")
    m12 = F.regexp_extract(s, _H12, 2).cast("int")
    s12 = _int(F.regexp_extract(s, _H12, 3))
    pm = F.upper(F.regexp_extract(s, _H12, 4)) == "P"
    ok12 = s.rlike(_H12) & (h12 >= 1) & (h12 <= 12) & (m12 <= 59) & (s12 <= 59)
    hour12 = (h12 % 12) + F.when(pm, F.lit(12)).otherwise(F.lit(0))
    return (
        F.when(ok24, h24 * 3600 + m24 * 60 + s24)
        .when(ok12, hour12 * 3600 + m12 * 60 + s12)
        .otherwise(F.lit(None).cast("int"))
    )


def clock_hour(t) -> Column:
    """Hour (0-23) of a text clock time, or NULL."""
    return (clock_seconds(t) / 3600).cast("int")


def hour_of_24(t) -> Column:
    """Hour of a text time on the 24-hour clock; NULL for others, those with AM or PM included."""
    return F.when(F.trim(_col(t)).rlike(_H24), clock_hour(t))


def time_of_day(t) -> Column:
    """'Morning' before 12:00, 'Afternoon' before 16:00, else 'Evening'.

    A NULL or unparseable time falls to 'Evening', the default branch, so every
    row gets a time of day.
    """
    secs = clock_seconds(t)
    return (
        F.when(secs < 12 * 3600, F.lit("Morning"))
        .when(secs < 16 * 3600, F.lit("Afternoon"))
        .otherwise(F.lit("Evening"))
    )


def clock_text(t) -> Column:
    """The time as HH:mm:ss; NULL unless it is written H:mm, H:mm:ss or h:mm with AM or PM."""
    plain = F.trim(_col(t)).rlike(r"^\d{1,2}:\d{2}(:\d{2}| *[AaPp][Mm])?$")
    secs = F.when(plain, clock_seconds(t))
    parts = [F.lpad(n.cast("int").cast("string"), 2, "0") for n in (F.floor(secs / 3600), F.floor(secs / 60) % 60, secs % 60)]
    return F.concat(parts[0], F.lit(":"), parts[1], F.lit(":"), parts[2])
