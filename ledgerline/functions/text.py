"""Case- and space-insensitive text comparison.

Business text often differs only in case and trailing spaces; Spark compares bytes.
Comparisons go through a folded key; grouped output shows the smallest stored
spelling of each folded group, so results do not depend on which spelling came first.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def fold(c) -> Column:
    """lower(rtrim(c)): the key under which case and trailing spaces are ignored."""
    return F.lower(F.rtrim(_col(c)))


def fold_trim(c) -> Column:
    """lower(trim(c)): also ignores leading spaces."""
    return F.lower(F.trim(_col(c)))


def canonical_label(c, labels: list[str]) -> Column:
    """Map text to the listed label it equals ignoring case and surrounding spaces, else NULL."""
    key = fold_trim(c)
    out = F.lit(None).cast("string")
    for label in reversed(labels):
        out = F.when(key == label.lower(), F.lit(label)).otherwise(out)
    return out
